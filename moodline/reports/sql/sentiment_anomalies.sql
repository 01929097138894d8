-- Hours that lie three standard deviations or more from the 24 hours before.
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS post_count,
           avg(sentiment) AS avg_sentiment
    FROM finite_scores GROUP BY 1
)
SELECT h.*, avg(b.avg_sentiment) AS baseline_avg, stddev_samp(b.avg_sentiment) AS baseline_stddev,
       (h.avg_sentiment - avg(b.avg_sentiment)) / stddev_samp(b.avg_sentiment) AS z_score
FROM hours h JOIN hours b ON b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
GROUP BY h.hour_start, h.post_count, h.avg_sentiment
HAVING count(*) >= 12 AND count(DISTINCT b.avg_sentiment) > 1 AND abs(z_score) >= 3
