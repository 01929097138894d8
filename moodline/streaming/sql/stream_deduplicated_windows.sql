-- Closed minutes over the distinct combinations of id, instant and score.
WITH scorings AS (
    SELECT DISTINCT id, event_time, sentiment, date_trunc('minute', event_time) AS window_start
    FROM finite_records WHERE id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS scoring_count, avg(sentiment) AS avg_sentiment
FROM scorings
WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM scorings)
GROUP BY window_start
