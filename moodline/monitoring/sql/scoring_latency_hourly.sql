-- Each hour's waits, sorted and picked by rank.
WITH hours AS (
    SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS post_count,
           count(*) FILTER (event_time < created_at) AS negative_count,
           list_sort(list((epoch_us(event_time) - epoch_us(created_at)) / 1e6)) AS waits
    FROM scored_archive WHERE event_time IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
)
SELECT * EXCLUDE (waits), waits[(50 * post_count + 99) // 100] AS p50_seconds,
       waits[(95 * post_count + 99) // 100] AS p95_seconds, waits[-1] AS max_seconds
FROM hours
