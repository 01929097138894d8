-- Each raw record with the first reason that keeps it from being scored.
SELECT sequence_number, id, "timestamp", text,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN id IS NULL THEN 'missing_id'
            WHEN text IS NULL THEN 'missing_text' END AS reject_reason
FROM raw_records
