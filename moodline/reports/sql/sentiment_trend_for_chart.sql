-- The distinct points that come first or last in their pixel column, by time or by height.
WITH points AS (
    SELECT DISTINCT window_start, avg_sentiment, epoch_us(window_start) AS micros
    FROM typed_windows
    WHERE window_start IS NOT NULL AND isfinite(avg_sentiment)
), placed AS (
    SELECT (micros - min(micros) OVER ()) * 400 // (max(micros) OVER () - min(micros) OVER () + 1) AS pixel,
           window_start, avg_sentiment
    FROM points
)
SELECT pixel::INTEGER AS pixel, window_start, avg_sentiment
FROM placed
WINDOW same_pixel AS (PARTITION BY pixel)
QUALIFY row_number() OVER (same_pixel ORDER BY window_start, avg_sentiment) IN (1, count(*) OVER same_pixel)
     OR row_number() OVER (same_pixel ORDER BY avg_sentiment, window_start) IN (1, count(*) OVER same_pixel)
