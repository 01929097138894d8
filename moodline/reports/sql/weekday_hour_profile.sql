-- Rows by weekday and hour of day, against the overall mean.
SELECT isodow(event_time)::INTEGER AS weekday, hour(event_time)::INTEGER AS hour_of_day,
       count(*) AS post_count,
       count(DISTINCT event_time::DATE) AS day_count, avg(sentiment) AS avg_sentiment,
       avg(sentiment) - (SELECT avg(sentiment) FROM finite_scores) AS lift
FROM finite_scores
GROUP BY 1, 2
