-- The first object of each line of the landed scored files.
SELECT doc ->> 'id' AS id, doc ->> 'timestamp' AS "timestamp", doc ->> 'text' AS text,
       @json_score(doc) AS sentiment, doc ->> 'processed_timestamp' AS processed_timestamp
FROM landed_objects
WHERE stream_name = 'scored' AND doc IS NOT NULL
