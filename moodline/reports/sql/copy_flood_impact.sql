-- Each hour's mean over rows, and its mean with every row weighing one over its text's copies.
WITH counted AS (
    SELECT date_trunc('hour', event_time) AS window_start, text, sentiment,
           count(*) OVER (PARTITION BY date_trunc('hour', event_time), text) AS copies
    FROM finite_scores
    WHERE text IS NOT NULL
)
SELECT window_start, count(*) AS post_count, count(DISTINCT text) AS text_count,
       max(copies) / count(*) AS top_text_share, avg(sentiment) AS avg_sentiment,
       sum(sentiment / copies) / text_count AS avg_per_text, avg_sentiment - avg_per_text AS copy_bias
FROM counted
GROUP BY window_start
