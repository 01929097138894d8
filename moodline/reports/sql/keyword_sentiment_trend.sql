-- Posts per day that hold each watched word, or the two words of a phrase in a row.
WITH posts AS (
    SELECT event_time::DATE AS "day", sentiment, @words(text) AS words,
           count(*) OVER (PARTITION BY event_time::DATE) AS day_total
    FROM finite_scores
), matches AS (
    SELECT *, unnest(list_intersect(
               words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))],
               ['price', 'wallet', 'café', 'hash rate', 'network fee'])) AS keyword
    FROM posts
)
SELECT keyword, "day", count(*) AS post_count, avg(sentiment) AS avg_sentiment,
       count(*) / day_total AS "share"
FROM matches
GROUP BY keyword, "day", day_total
