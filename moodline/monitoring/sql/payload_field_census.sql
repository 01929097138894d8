-- The last value of each top-level name in every object payload, counted by its JSON type.
WITH objects AS (
    SELECT 'raw' AS stream_name, sequence_number, arrived, doc FROM raw_records
    UNION ALL
    SELECT 'scored', sequence_number, arrived, doc FROM scored_records
), fields AS (
    SELECT stream_name, arrived, entry.key AS field_name,
           CASE WHEN entry.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(doc) AS entry
    QUALIFY row_number() OVER (PARTITION BY stream_name, sequence_number, entry.key
                               ORDER BY entry.id DESC) = 1
)
SELECT stream_name, field_name, json_type,
       field_name IN ('id', 'timestamp', 'text')
           OR (stream_name = 'scored' AND field_name IN ('sentiment', 'processed_timestamp')) AS declared,
       count(*) AS record_count, min(arrived) AS first_seen, max(arrived) AS last_seen
FROM fields
GROUP BY stream_name, field_name, json_type
