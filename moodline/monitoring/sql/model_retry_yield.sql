-- Calls numbered per model and post; a post's attempts end at its first usable call.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, post_id ORDER BY requested_at, call_id) AS turn
    FROM logged_calls
    WHERE post_id IS NOT NULL
), posts AS (
    SELECT model_name, coalesce(min(turn) FILTER (score IS NOT NULL), count(*)) AS attempts,
           count(score) > 0 AS answered, count(*) AS calls
    FROM numbered
    GROUP BY model_name, post_id
)
SELECT model_name, attempts, answered, count(*) AS post_count, sum(calls - attempts)::BIGINT AS surplus_calls
FROM posts
GROUP BY model_name, attempts, answered
