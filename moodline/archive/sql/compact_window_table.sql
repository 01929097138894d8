-- Each version of a window once, marked if the window has others.
SELECT window_start, window_end, avg_sentiment, window_start::DATE AS "date", count(*) AS copies,
       count(*) OVER (PARTITION BY window_start, window_end) > 1 AS "conflict"
FROM typed_windows
WHERE window_start IS NOT NULL AND window_end IS NOT NULL
GROUP BY window_start, window_end, avg_sentiment
