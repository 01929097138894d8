-- Each final minute's most frequent text, kept if it has three copies and a fifth of the records.
WITH counted AS (
    SELECT date_trunc('minute', event_time) AS window_start, event_time, text, sentiment
    FROM finite_records
    WHERE text IS NOT NULL
), top AS (
    SELECT DISTINCT ON (window_start) window_start, text, count(*) AS copies
    FROM counted
    GROUP BY window_start, text
    ORDER BY copies DESC, text
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, top.text, copies,
       copies / count(*) AS share, avg(sentiment) AS avg_sentiment,
       avg(sentiment) FILTER (counted.text <> top.text) AS avg_without
FROM top JOIN counted USING (window_start)
WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM counted)
GROUP BY window_start, top.text, copies
HAVING copies >= 3 AND share >= 0.2
