-- Records, bytes, valid records and scored ones per shard and hour.
SELECT shard_id, date_trunc('hour', arrived) AS hour_start, count(*) AS record_count,
       coalesce(sum(octet_length(data)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (is_valid) AS valid_count, count(*) FILTER (is_valid AND is_scored) AS scored_count,
       count(*) FILTER (is_valid AND is_scored) / nullif(count(*) FILTER (is_valid), 0) AS coverage
FROM (SELECT *, id IS NOT NULL AND text IS NOT NULL AS is_valid,
             id IN (SELECT id FROM scored_records) AS is_scored
      FROM raw_records)
GROUP BY 1, 2
