-- Each day's five texts with the highest and the lowest mean.
WITH texts AS (
    SELECT event_time::DATE AS "day", text, count(*) AS post_count, avg(sentiment) AS avg_sentiment
    FROM finite_scores WHERE text IS NOT NULL AND abs(sentiment) <= 10 GROUP BY 1, 2
)
SELECT "day", CASE WHEN avg_sentiment > 0 THEN 'positive' ELSE 'negative' END AS side,
       (row_number() OVER (PARTITION BY "day", sign(avg_sentiment)
                           ORDER BY abs(avg_sentiment) DESC, post_count DESC, text))::INTEGER AS "rank",
       text, post_count, avg_sentiment
FROM texts
WHERE avg_sentiment <> 0
QUALIFY "rank" <= 5
