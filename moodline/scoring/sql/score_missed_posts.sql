-- The latest version of each raw post that was never scored, with its stand-in score.
SELECT id, created_at, text, coalesce(@stand_in_number(text), 0) AS sentiment
FROM raw_archive ANTI JOIN (SELECT id FROM scored_posts) USING (id)
WHERE id IS NOT NULL AND text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, text) = 1
