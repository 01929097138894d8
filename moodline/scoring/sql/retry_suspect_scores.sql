-- Suspect texts after three attempts with a stand-in that fails the first (length mod 4) of them.
WITH texts AS (
    SELECT text, count(*) AS row_count, length(text) % 4 + 1 AS needed, @stand_in_number(text) AS answer
    FROM scored_posts
    WHERE text IS NOT NULL AND (sentiment IS NULL OR isnan(sentiment) OR sentiment = 0 OR abs(sentiment) > 10)
    GROUP BY text
)
SELECT text, row_count, (CASE WHEN answer IS NULL THEN 3 ELSE least(needed, 3) END)::INTEGER AS attempts,
       CASE WHEN needed <= 3 THEN answer END AS sentiment, answer IS NOT NULL AND needed <= 3 AS resolved
FROM texts
