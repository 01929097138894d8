-- A sixty-row frame over a grid of all minutes.
WITH minutes AS (
    SELECT date_trunc('minute', event_time) AS minute_start, count(*) AS n, sum(sentiment) AS total
    FROM finite_scores GROUP BY 1
), grid AS (
    SELECT unnest(range(min(minute_start), max(minute_start) + INTERVAL 1 HOUR,
                        INTERVAL 1 MINUTE)) AS minute_start
    FROM minutes
)
SELECT minute_start, coalesce(n, 0) AS post_count, total / n AS avg_sentiment,
       (sum(n) OVER last_hour)::BIGINT AS trailing_count,
       sum(total) OVER last_hour / sum(n) OVER last_hour AS trailing_avg
FROM grid LEFT JOIN minutes USING (minute_start)
WINDOW last_hour AS (ORDER BY minute_start ROWS 59 PRECEDING)
QUALIFY trailing_count > 0
