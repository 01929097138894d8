-- The scored fields of every payload that is one JSON object.
SELECT id, "timestamp", text, sentiment, processed_timestamp FROM scored_records WHERE doc IS NOT NULL
