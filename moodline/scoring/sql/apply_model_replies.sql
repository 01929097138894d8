-- The scored rows, with the large model's latest usable answer where there is one.
WITH winners AS (
    SELECT post_id, score, strftime(coalesce(completed_at, requested_at), '%Y-%m-%dT%H:%M:%SZ') AS stamp
    FROM logged_calls
    WHERE model_name = 'scorer-large' AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY requested_at DESC, call_id DESC) = 1
)
SELECT id, "timestamp", text, coalesce(score, sentiment) AS sentiment,
       coalesce(stamp, processed_timestamp) AS processed_timestamp, score IS NOT NULL AS updated
FROM scored_posts LEFT JOIN winners ON id = post_id
