-- The stored windows with a readable start, in time order.
SELECT * FROM typed_windows WHERE window_start IS NOT NULL ORDER BY window_start
