-- Late records and the minutes they belong to, under each candidate delay.
WITH records AS (
    SELECT date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           max(event_time) OVER (
               ORDER BY arrived, sequence_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM scored_records WHERE event_time IS NOT NULL
)
SELECT delay_seconds, (SELECT count(*) FROM records) AS record_count, count(window_end) AS late_count,
       count(DISTINCT window_end) AS windows_hit,
       count(window_end) / (SELECT nullif(count(*), 0) FROM records) AS late_share
FROM unnest([0, 30, 120, 600, 3600]) AS delays(delay_seconds)
LEFT JOIN records ON epoch_us(seen) - epoch_us(window_end) >= delay_seconds::BIGINT * 1000000
GROUP BY delay_seconds
