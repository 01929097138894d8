-- Closed runs of three or more uses of a hashtag with no pause over five minutes.
WITH uses AS (
    SELECT unnest(@hashtags(text)) AS hashtag, event_time, sentiment FROM finite_records
), pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY hashtag ORDER BY event_time) AS pause FROM uses
), runs AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 300 SECOND)
              OVER (PARTITION BY hashtag ORDER BY event_time) AS run
    FROM pauses
)
SELECT hashtag, min(event_time) AS first_at, max(event_time) AS last_at,
       count(*) AS record_count, avg(sentiment) AS avg_sentiment
FROM runs
GROUP BY hashtag, run
HAVING count(*) >= 3 AND max(event_time) + INTERVAL 330 SECOND <= (SELECT max(event_time) FROM finite_records)
