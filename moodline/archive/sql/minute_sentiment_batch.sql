-- Minute means of the whole scored archive.
SELECT avg(sentiment) AS avg_sentiment,
       strftime(minute, '%Y-%m-%d') AS "date",
       strftime(minute, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(minute + INTERVAL 1 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end
FROM (SELECT *, date_trunc('minute', event_time) AS minute FROM scored_archive WHERE event_time IS NOT NULL)
GROUP BY minute
