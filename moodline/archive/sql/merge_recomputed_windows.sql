-- Recomputed minutes, and the stored rows that none of them matches.
WITH fresh AS (
    SELECT date_trunc('minute', event_time) AS window_start,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, avg(sentiment) AS avg_sentiment
    FROM scored_archive WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT *, 'replaced' AS "action" FROM fresh SEMI JOIN typed_windows USING (window_start, window_end)
UNION ALL
SELECT *, 'inserted' FROM fresh ANTI JOIN typed_windows USING (window_start, window_end)
UNION ALL
SELECT * EXCLUDE ("date"), 'kept' FROM typed_windows ANTI JOIN fresh USING (window_start, window_end)
