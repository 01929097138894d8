-- Closed five-minute windows that start at every minute.
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS record_count,
       avg(sentiment) AS avg_sentiment, min(sentiment) AS min_sentiment, max(sentiment) AS max_sentiment
FROM (SELECT sentiment, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
      FROM finite_records)
WHERE window_start + INTERVAL 330 SECOND <= (SELECT max(event_time) FROM finite_records)
GROUP BY window_start
