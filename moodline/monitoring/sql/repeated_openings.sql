-- First three words that at least two written posts share.
WITH posts AS (
    SELECT text, @words(text) AS words FROM raw_posts WHERE text <> 'Watching the coin today!'
), used AS (
    SELECT text, array_to_string(words[1:3], ' ') AS opening FROM posts WHERE len(words) >= 3
)
SELECT opening, count(*) AS post_count, count(DISTINCT text) AS text_count,
       count(*) / (SELECT count(*) FROM used) AS "share"
FROM used
GROUP BY opening
HAVING count(*) >= 2
