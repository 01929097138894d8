-- Every minute of the scored stream, however late its records came.
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS record_count, avg(sentiment) AS avg_sentiment, max(arrived) AS last_arrival_ts
FROM finite_records
GROUP BY ALL
