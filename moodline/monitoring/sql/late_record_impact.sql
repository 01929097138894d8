-- The minutes with a late finite score, averaged without and with the late ones.
WITH judged AS (
    SELECT date_trunc('minute', event_time) AS window_start, sentiment,
           coalesce(window_start + INTERVAL 90 SECOND <= max(event_time) OVER earlier, false) AS late
    FROM scored_records
    WHERE event_time IS NOT NULL
    WINDOW earlier AS (ORDER BY arrived, sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT window_start, count(*) FILTER (NOT late) AS on_time_count, count(*) FILTER (late) AS late_count,
       avg(sentiment) FILTER (NOT late) AS on_time_avg, avg(sentiment) AS complete_avg,
       on_time_avg - complete_avg AS error
FROM judged
WHERE isfinite(sentiment)
GROUP BY window_start
HAVING late_count > 0
