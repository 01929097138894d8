-- Each id's first raw and first scored record give four instants, and the stages lie between them.
WITH first_raw AS (
    SELECT DISTINCT ON (id) id, @instant("timestamp") AS created_at, arrived AS published_at
    FROM raw_records WHERE id IS NOT NULL ORDER BY arrived, sequence_number
), first_scored AS (
    SELECT DISTINCT ON (id) id, event_time AS scored_at, arrived AS delivered_at
    FROM scored_records ORDER BY arrived, sequence_number
), waits AS (
    SELECT date_trunc('hour', published_at) AS hour_start,
           unnest(['publishing', 'scoring', 'delivery']) AS stage,
           epoch_us(unnest([published_at - created_at, scored_at - published_at, delivered_at - scored_at]))
               / 1e6 AS seconds
    FROM first_raw LEFT JOIN first_scored USING (id)
)
SELECT hour_start, stage, count(*) AS post_count, count(*) FILTER (seconds < 0) AS negative_count,
       list(seconds ORDER BY seconds)[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_seconds,
       max(seconds) AS max_seconds
FROM waits
WHERE seconds IS NOT NULL
GROUP BY hour_start, stage
