-- A hashtag's share times its distance from yesterday's average, today minus yesterday.
WITH posts AS (
    SELECT event_time::DATE AS day, sentiment, coalesce(nullif(@hashtags(text), []), ['(none)']) AS tags
    FROM finite_scores
), days AS (
    SELECT day, count(*) AS post_count, avg(sentiment) AS mean FROM posts GROUP BY day
), tagged AS (
    SELECT day, hashtag, sum(part) / post_count AS share, sum(part * sentiment) / sum(part) AS mean
    FROM (SELECT day, sentiment, 1 / len(tags) AS part, unnest(tags) AS hashtag FROM posts)
    JOIN days USING (day)
    GROUP BY day, hashtag, post_count
), paired AS (
    SELECT day, hashtag, coalesce(today.share, 0) AS share, coalesce(yesterday.share, 0) AS previous_share,
           today.mean AS avg_sentiment, yesterday.mean AS previous_avg
    FROM tagged today
    FULL JOIN (SELECT * REPLACE (day + 1 AS day) FROM tagged) yesterday USING (day, hashtag)
), contributions AS (
    SELECT paired.*,
           coalesce(share * (avg_sentiment - yesterday.mean), 0)
               - coalesce(previous_share * (previous_avg - yesterday.mean), 0) AS contribution,
           today.mean - yesterday.mean AS day_shift
    FROM paired
    JOIN days today ON today.day = paired.day
    JOIN days yesterday ON yesterday.day = paired.day - 1
)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY round(abs(contribution), 9) DESC, hashtag) AS rank,
       * EXCLUDE (day)
FROM contributions
QUALIFY rank <= 5
