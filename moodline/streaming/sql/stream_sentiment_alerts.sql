-- Walk through the closed minutes one by one and list those at which the alert flips.
WITH RECURSIVE minutes AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY window_start) AS step, window_start,
           count(*) AS record_count, avg(sentiment) AS avg_sentiment
    FROM (SELECT *, date_trunc('minute', event_time) AS window_start FROM finite_records)
    WHERE window_start + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM finite_records)
    GROUP BY window_start
), walk AS (
    SELECT 0::BIGINT AS step, false AS was_active, false AS active
    UNION ALL
    SELECT m.step, w.active, CASE WHEN w.active THEN m.avg_sentiment < 0 ELSE m.avg_sentiment <= -3 END
    FROM walk w JOIN minutes m ON m.step = w.step + 1
)
SELECT window_start, CASE WHEN active THEN 'raised' ELSE 'cleared' END AS event, record_count, avg_sentiment
FROM walk JOIN minutes USING (step)
WHERE active <> was_active
