-- Valid raw records, old enough to be due, with no scored record of their id near their arrival.
SELECT sequence_number, shard_id, id, arrived AS arrival_ts
FROM raw_records post
WHERE id IS NOT NULL AND text IS NOT NULL
  AND arrived + INTERVAL 600 SECOND < (SELECT max(arrived) FROM raw_records)
  AND arrived + INTERVAL 600 SECOND < (SELECT max(arrived) FROM scored_records)
  AND NOT EXISTS (
      SELECT 1 FROM scored_records score
      WHERE score.id = post.id
        AND score.arrived BETWEEN post.arrived - INTERVAL 30 SECOND AND post.arrived + INTERVAL 300 SECOND)
