-- Links from every pair of hashtags in a post, and themes as their transitive closure.
WITH RECURSIVE tagged AS MATERIALIZED (
    SELECT post, sentiment, unnest(@hashtags(text)) AS hashtag
    FROM (SELECT *, row_number() OVER () AS post FROM scored_posts WHERE isfinite(sentiment))
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY hashtag) AS uses FROM tagged
), links AS MATERIALIZED (
    SELECT x.hashtag AS a, y.hashtag AS b
    FROM counted x JOIN counted y ON x.post = y.post AND x.hashtag <> y.hashtag
    GROUP BY x.hashtag, y.hashtag, x.uses, y.uses
    HAVING count(*) >= 2 AND 5 * count(*) >= x.uses + y.uses - count(*)
), reachable AS (
    SELECT a AS hashtag, a AS other FROM links
    UNION
    SELECT hashtag, b FROM reachable JOIN links ON a = other
), members AS (
    SELECT hashtag, min(other) AS theme FROM reachable GROUP BY hashtag
), totals AS (
    SELECT theme, count(*) AS post_count, avg(sentiment) AS avg_sentiment
    FROM (SELECT DISTINCT theme, post, sentiment FROM tagged JOIN members USING (hashtag)) GROUP BY theme
)
SELECT hashtag, theme, count(*) OVER (PARTITION BY theme) AS theme_size, post_count, avg_sentiment
FROM members JOIN totals USING (theme)
