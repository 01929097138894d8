-- Records whose minute had ended 30 seconds or more before the greatest event time that preceded them.
SELECT sequence_number, id, event_time, date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       max(event_time) OVER (ORDER BY arrived, sequence_number
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30 SECOND AS watermark
FROM scored_records
WHERE event_time IS NOT NULL
QUALIFY window_end <= watermark
