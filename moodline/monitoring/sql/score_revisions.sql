-- Each id's scorings in time order, kept where the score differs from the one before.
SELECT id, scored_at, sentiment, lag(scored_at) OVER history AS previous_scored_at,
       lag(sentiment) OVER history AS previous_sentiment
FROM (SELECT id, event_time AS scored_at, max(sentiment) AS sentiment
      FROM finite_scores WHERE id IS NOT NULL GROUP BY id, event_time)
WINDOW history AS (PARTITION BY id ORDER BY scored_at)
QUALIFY previous_sentiment <> sentiment
