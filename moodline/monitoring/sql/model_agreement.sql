-- The latest usable scores of each two models on the same posts.
WITH latest AS (
    SELECT * FROM logged_calls
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, post_id ORDER BY requested_at DESC, call_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS post_count,
       avg(a.score - b.score) AS mean_difference, avg(abs(a.score - b.score)) AS mean_abs_difference,
       count(*) FILTER (sign(a.score) = sign(b.score)) / count(*) AS same_sign_share,
       CASE WHEN count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1
            THEN corr(a.score, b.score) END AS correlation
FROM latest a JOIN latest b ON a.post_id = b.post_id AND a.model_name < b.model_name
GROUP BY 1, 2
