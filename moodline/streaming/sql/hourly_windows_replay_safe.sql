-- Hourly means of the scored stream, for the hours that a 30-second watermark has closed.
SELECT avg(sentiment) AS avg_sentiment,
       strftime(hour, '%Y-%m-%d') AS "date",
       strftime(hour, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(hour + INTERVAL 1 HOUR, '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT *, date_trunc('hour', event_time) AS hour FROM scored_records)
WHERE hour + INTERVAL 3630 SECOND <= (SELECT max(event_time) FROM scored_records)
GROUP BY hour
