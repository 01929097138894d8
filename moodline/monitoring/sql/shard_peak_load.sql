-- Every record with the load of its second and of its key, then the greatest of each per shard and hour.
WITH loaded AS (
    SELECT stream_name, shard_id, date_trunc('hour', arrived) AS hour_start, partition_key,
           count(*) OVER same_second AS second_records,
           sum(coalesce(octet_length(data), 0)) OVER same_second AS second_bytes,
           count(*) OVER same_key AS key_records
    FROM all_envelopes
    WINDOW same_second AS (PARTITION BY stream_name, shard_id, date_trunc('second', arrived)),
           same_key AS (PARTITION BY stream_name, shard_id, date_trunc('hour', arrived), partition_key)
)
SELECT stream_name, shard_id, hour_start, count(*) AS record_count,
       max(second_records) AS peak_records_per_second, max(second_bytes)::BIGINT AS peak_bytes_per_second,
       first(partition_key ORDER BY key_records DESC, partition_key) AS top_key,
       max(key_records) / count(*) AS top_key_share
FROM loaded
GROUP BY stream_name, shard_id, hour_start
