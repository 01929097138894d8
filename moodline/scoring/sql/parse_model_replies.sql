-- Each logged call's answer and the score it gives.
SELECT call_id, post_id,
       CASE WHEN answer IS NULL THEN 'failed' WHEN score IS NULL THEN 'unparsed' ELSE 'ok' END AS status,
       answer, coalesce(score, 0) AS sentiment
FROM logged_calls
