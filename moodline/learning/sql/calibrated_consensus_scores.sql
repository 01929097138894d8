-- The weighted mean and the range of each post's calibrated scores.
SELECT post_id, count(*) AS model_count,
       weighted_avg(slope * x + intercept, 1 / greatest(rmse, 0.25) ** 2) AS consensus,
       max(slope * x + intercept) - min(slope * x + intercept) AS spread
FROM candidate_scores JOIN fitted_lines USING (model_name)
WHERE slope IS NOT NULL
GROUP BY post_id
