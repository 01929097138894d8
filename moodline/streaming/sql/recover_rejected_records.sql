-- JSON objects without id or text that have both once other spellings and the record's key are allowed.
WITH mended AS (
    SELECT sequence_number, coalesce(id, doc ->> 'ID', nullif(partition_key, 'None')) AS id,
           coalesce("timestamp", doc ->> 'created_at') AS "timestamp", coalesce(text, doc ->> 'Text') AS text
    FROM raw_records record
    WHERE doc IS NOT NULL AND (record.id IS NULL OR record.text IS NULL)
)
SELECT sequence_number, id AS partition_key, id, "timestamp", text
FROM mended
WHERE id IS NOT NULL AND text IS NOT NULL
