-- The raw fields of every payload that is one JSON object.
SELECT id, "timestamp", text FROM raw_records WHERE doc IS NOT NULL
