-- Closed minutes of stand-in scores, with each record scored in the second of its arrival.
WITH scored AS (
    SELECT date_trunc('second', arrived) AS scored_at, date_trunc('minute', arrived) AS window_start,
           coalesce(@stand_in_number(text), 0) AS sentiment
    FROM raw_records WHERE id IS NOT NULL AND text IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, avg(sentiment) AS avg_sentiment,
       window_start::DATE AS "date"
FROM scored
WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(scored_at) FROM scored)
GROUP BY window_start
