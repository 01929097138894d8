-- From each window end that no window covers to the next window start.
WITH spans AS (
    SELECT * FROM typed_windows WHERE window_start < window_end
), gaps AS (
    SELECT DISTINCT window_end AS gap_start,
           (SELECT min(b.window_start) FROM spans b WHERE b.window_start > a.window_end) AS gap_end
    FROM spans a
    WHERE NOT EXISTS (SELECT 1 FROM spans b
                      WHERE b.window_start <= a.window_end AND a.window_end < b.window_end)
)
SELECT gap_start, gap_end, date_sub('second', gap_start, gap_end) AS gap_seconds,
       (SELECT count(*) FROM scored_archive
        WHERE event_time >= gap_start AND event_time < gap_end) AS scored_rows
FROM gaps
WHERE gap_end IS NOT NULL
