-- Each distinct scored row with typed times and its number of copies.
SELECT id, created_at, text, sentiment, event_time AS processed_at, event_time::DATE AS "date",
       count(*) AS copies
FROM scored_archive
GROUP BY id, "timestamp", text, sentiment, processed_timestamp, created_at, event_time
