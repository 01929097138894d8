-- Length-weighted hourly means of the distinct stored windows of one week.
SELECT date_trunc('hour', window_start) AS hour_start, count(*) AS window_count,
       sum(mean * epoch(window_end - window_start)) / sum(epoch(window_end - window_start)) AS avg_sentiment,
       min(mean) AS lowest_avg, max(mean) AS highest_avg
FROM (SELECT DISTINCT window_start, window_end, avg_sentiment AS mean FROM typed_windows)
WHERE isfinite(mean) AND window_start < window_end
  AND window_start >= TIMESTAMP '2024-02-20 12:00:00' AND window_start < TIMESTAMP '2024-02-27 12:00:00'
GROUP BY 1
ORDER BY 1
