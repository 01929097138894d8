-- The latest trusted archive score of each valid record's text, or else its stand-in score.
WITH known AS (
    SELECT text, sentiment AS cached
    FROM scored_archive
    WHERE sentiment BETWEEN -10 AND 10 AND sentiment <> 0
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY event_time DESC NULLS LAST, sentiment DESC) = 1
)
SELECT sequence_number, id, coalesce(cached, @stand_in_number(text), 0) AS sentiment,
       cached IS NOT NULL AS from_cache
FROM raw_records LEFT JOIN known USING (text)
WHERE id IS NOT NULL AND text IS NOT NULL
