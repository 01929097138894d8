-- Runs of adjacent ten-minute windows that hold mostly the fallback text.
WITH down AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, created_at, TIMESTAMP '1970-01-01') AS opens, count(*) AS posts,
           count(*) FILTER (text = 'Watching the coin today!') AS fallbacks
    FROM raw_archive WHERE created_at IS NOT NULL GROUP BY 1 HAVING 2 * fallbacks > posts
)
SELECT min(opens) AS outage_start, max(opens) + INTERVAL 10 MINUTE AS outage_end,
       sum(posts)::BIGINT AS post_count, sum(fallbacks)::BIGINT AS fallback_count
FROM (SELECT *, opens - to_minutes(10 * row_number() OVER (ORDER BY opens)) AS run FROM down)
GROUP BY run
