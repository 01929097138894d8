-- Calls, errors, tokens and times per model and hour.
SELECT model_name, date_trunc('hour', requested_at) AS hour_start, count(*) AS call_count,
       count(error_code) AS error_count,
       coalesce(sum(token_usage.prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(token_usage.completion_tokens), 0)::BIGINT AS completion_tokens,
       avg(epoch_us(completed_at) - epoch_us(requested_at)) / 1e6 AS avg_seconds,
       max(in_minute) AS peak_calls_per_minute
FROM (SELECT *, count(*) OVER (PARTITION BY model_name, date_trunc('minute', requested_at)) AS in_minute
      FROM logged_calls)
GROUP BY 1, 2
