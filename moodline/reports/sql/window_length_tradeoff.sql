-- Windows of each length straight from the rows, then their number, gaps and sampling error.
WITH windows AS (
    SELECT window_seconds, epoch_us(event_time) // (1000000::BIGINT * window_seconds) AS number,
           count(*) AS posts, var_samp(sentiment) / count(*) AS variance_of_mean
    FROM (SELECT *, unnest([60, 300, 900, 3600, 86400]) AS window_seconds FROM finite_scores)
    GROUP BY 1, 2
)
SELECT window_seconds, count(*) AS window_count,
       1 - count(*) / (max(number) - min(number) + 1) AS empty_share,
       avg(posts) AS avg_posts, sqrt(avg(variance_of_mean)) AS standard_error
FROM windows
GROUP BY window_seconds
