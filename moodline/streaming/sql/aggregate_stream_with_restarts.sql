-- Closed minutes, without the records whose minute an earlier hour's delivery had already closed.
WITH records AS (
    SELECT *, date_trunc('hour', arrived) AS delivery, date_trunc('minute', event_time) AS window_start
    FROM scored_records WHERE event_time IS NOT NULL
), progress AS (
    SELECT delivery,
           max(max(event_time)) OVER (ORDER BY delivery
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM records GROUP BY delivery
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS record_count, avg(sentiment) AS avg_sentiment
FROM records JOIN progress USING (delivery)
WHERE (seen IS NULL OR window_start + INTERVAL 90 SECOND > seen)
  AND window_start + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM records)
GROUP BY window_start
