-- Entries into and exits from the backlog per minute, and their running difference.
WITH entries AS (
    SELECT id, min(created_at) AS entered
    FROM raw_archive WHERE id IS NOT NULL AND created_at IS NOT NULL GROUP BY id
), moves AS (
    SELECT entered AS moment, 1 AS change FROM entries
    UNION ALL
    SELECT greatest(entered, min(event_time)), -1
    FROM entries JOIN scored_archive USING (id) WHERE event_time IS NOT NULL GROUP BY id, entered
)
SELECT minute_start, count(*) FILTER (change > 0) AS entered_count,
       count(*) FILTER (change < 0) AS left_count,
       (sum(sum(change)) OVER (ORDER BY minute_start))::BIGINT AS backlog
FROM (SELECT *, date_trunc('minute', moment) AS minute_start FROM moves)
GROUP BY minute_start
