-- The latest scoring of each id in the archive and the stream together.
SELECT id, sentiment, event_time AS processed_at, source
FROM (SELECT id, sentiment, event_time, 'archive' AS source, NULL AS sequence_number FROM scored_archive
      UNION ALL
      SELECT id, sentiment, event_time, 'stream', sequence_number FROM scored_records)
WHERE id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY event_time DESC, sequence_number DESC NULLS LAST, sentiment DESC NULLS LAST) = 1
