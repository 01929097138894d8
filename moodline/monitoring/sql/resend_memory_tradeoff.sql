-- Every copy after the first with its delay, counted against each length of memory.
WITH resends AS (
    SELECT stream_name, arrived - first(arrived) OVER copies AS delay
    FROM all_envelopes
    WHERE octet_length(data) > 0
    WINDOW copies AS (PARTITION BY stream_name, partition_key, data ORDER BY arrived)
    QUALIFY row_number() OVER copies > 1
), choices AS (
    SELECT stream_name, unnest([10, 60, 600, 3600, 86400]) AS memory_seconds
    FROM (SELECT unnest(['raw', 'scored']) AS stream_name)
)
SELECT stream_name, memory_seconds, count(delay) AS resend_count,
       count(*) FILTER (delay <= to_seconds(memory_seconds)) AS caught_count,
       caught_count / nullif(resend_count, 0) AS caught_share
FROM choices LEFT JOIN resends USING (stream_name)
GROUP BY stream_name, memory_seconds
