-- The spread of finite scores per text, over distinct rows.
SELECT text, count(*) AS scoring_count, min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment,
       avg(sentiment) AS avg_sentiment, stddev_samp(sentiment) AS stddev_sentiment,
       bool_or(sentiment > 0) AND bool_or(sentiment < 0) AS sign_flips
FROM (SELECT DISTINCT * FROM scored_posts WHERE text IS NOT NULL AND isfinite(sentiment))
GROUP BY text
HAVING count(*) >= 2
