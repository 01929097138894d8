-- Each model's least-squares line onto the scores in service, with the error taken from the residuals.
SELECT model_name, post_count, slope, intercept, rmse FROM fitted_lines
