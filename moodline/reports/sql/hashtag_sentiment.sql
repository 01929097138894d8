-- Count, mean and sign shares per hashtag.
SELECT hashtag, count(*) AS post_count, avg(sentiment) AS avg_sentiment,
       count(*) FILTER (sentiment > 0) / count(*) AS positive_share,
       count(*) FILTER (sentiment < 0) / count(*) AS negative_share
FROM (SELECT sentiment, unnest(@hashtags(text)) AS hashtag FROM scored_posts WHERE isfinite(sentiment))
GROUP BY hashtag
