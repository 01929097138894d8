-- Stand-in scores of the valid records that arrived from the first start on.
SELECT sequence_number, id, coalesce(@stand_in_number(text), 0) AS sentiment
FROM raw_records
WHERE id IS NOT NULL AND text IS NOT NULL AND arrived >= TIMESTAMP '2024-03-14 00:00:00'
