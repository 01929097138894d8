-- Each day's ten hashtags that grew most over the day before.
WITH daily AS (
    SELECT event_time::DATE AS "day", hashtag, count(*) AS post_count, avg(sentiment) AS avg_sentiment
    FROM (SELECT *, unnest(@hashtags(text)) AS hashtag FROM finite_scores) GROUP BY 1, 2
), compared AS (
    SELECT a.*, coalesce(b.post_count, 0) AS previous_count,
           (a.post_count + 1) / (coalesce(b.post_count, 0) + 1) AS growth
    FROM daily a LEFT JOIN daily b ON b.hashtag = a.hashtag AND b.day = a.day - 1
)
SELECT "day",
       (row_number() OVER (PARTITION BY "day"
                           ORDER BY growth DESC, post_count DESC, hashtag))::INTEGER AS "rank",
       hashtag, post_count, previous_count, growth, avg_sentiment
FROM compared
WHERE post_count > previous_count
QUALIFY "rank" <= 10
