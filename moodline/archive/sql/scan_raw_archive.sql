-- The first object of each line of the landed raw files.
SELECT doc ->> 'id' AS id, doc ->> 'timestamp' AS "timestamp", doc ->> 'text' AS text
FROM landed_objects
WHERE stream_name = 'raw' AND doc IS NOT NULL
