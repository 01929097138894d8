-- Each day's share per bucket against that of all rows of earlier days.
WITH counts AS (
    SELECT event_time::DATE AS "day", least(floor(sentiment), 9) AS bucket, count(*) AS n
    FROM finite_scores WHERE abs(sentiment) <= 10 GROUP BY ALL
), grid AS (
    SELECT "day", unnest(range(-10, 10))::INTEGER AS bucket FROM (SELECT DISTINCT "day" FROM counts)
), shares AS (
    SELECT g.day, g.bucket,
           coalesce(sum(n) FILTER (c.day = g.day AND c.bucket = g.bucket), 0)::BIGINT AS post_count,
           coalesce(sum(n) FILTER (c.day = g.day AND c.bucket = g.bucket), 0)
               / sum(n) FILTER (c.day = g.day) AS "share",
           coalesce(sum(n) FILTER (c.day < g.day AND c.bucket = g.bucket), 0)
               / sum(n) FILTER (c.day < g.day) AS earlier_share
    FROM grid g JOIN counts c ON c.day <= g.day
    GROUP BY g.day, g.bucket
)
SELECT *, sum(abs("share" - earlier_share)) OVER (PARTITION BY "day") / 2 AS day_distance FROM shares
