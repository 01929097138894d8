-- Each model's mean with unusable answers as zero, and without them.
SELECT model_name, count(*) AS call_count, count(score) AS usable_count,
       count(*) FILTER (score = 0) AS true_zero_count, avg(coalesce(score, 0)) AS avg_with_fallback,
       avg(score) AS avg_usable, avg(coalesce(score, 0)) - avg(score) AS bias
FROM logged_calls
GROUP BY model_name
