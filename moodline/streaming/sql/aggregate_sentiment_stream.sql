-- Minute means of the scored stream, for the minutes that a 30-second watermark has closed.
SELECT avg(sentiment) AS avg_sentiment,
       strftime(minute, '%Y-%m-%d') AS "date",
       strftime(minute, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT *, date_trunc('minute', event_time) AS minute FROM scored_records)
WHERE minute + INTERVAL 90 SECOND <= (SELECT max(event_time) FROM scored_records)
GROUP BY minute
