-- The prompt and settings for each post that can be scored.
SELECT id,
       'Rate the mood of this post with one number from -10.0 (very negative) through 0 (neutral)'
           || e' to 10.0 (very positive).\n\nPost: ' || text || e'\n\nScore:' AS prompt,
       20 AS max_tokens, 0.2::DOUBLE AS temperature, 1::DOUBLE AS top_p,
       0::DOUBLE AS frequency_penalty, 0::DOUBLE AS presence_penalty, chr(10) AS stop
FROM raw_posts
WHERE id IS NOT NULL AND text IS NOT NULL
