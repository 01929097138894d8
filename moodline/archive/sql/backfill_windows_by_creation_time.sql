-- Hourly means by creation time over the latest finite scoring of each id.
WITH latest AS (
    SELECT sentiment, date_trunc('hour', created_at) AS hour
    FROM finite_scores
    WHERE id IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, sentiment DESC, created_at DESC) = 1
)
SELECT strftime(hour, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(hour + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end,
       strftime(hour, '%Y-%m-%d') AS "date", count(*) AS post_count, avg(sentiment) AS avg_sentiment
FROM latest
GROUP BY hour
