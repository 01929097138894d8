-- The mean score with and without each word that five or more posts hold.
WITH posts AS (
    SELECT sentiment, @words(text) AS words, count(*) OVER () AS n, sum(sentiment) OVER () AS total
    FROM scored_posts WHERE text IS NOT NULL AND abs(sentiment) <= 10
)
SELECT word, count(*) AS post_count, avg(sentiment) AS avg_with,
       (total - sum(sentiment)) / nullif(n - count(*), 0) AS avg_without, avg_with - avg_without AS lift
FROM (SELECT *, unnest(list_distinct(words)) AS word FROM posts)
GROUP BY word, n, total
HAVING count(*) >= 5
