-- The ids on which the two archives disagree.
WITH counts AS (
    SELECT id, coalesce(r.n, 0) AS raw_rows, coalesce(s.n, 0) AS scored_rows
    FROM (SELECT id, count(*) AS n FROM raw_posts GROUP BY id) r
    FULL JOIN (SELECT id, count(*) AS n FROM scored_posts GROUP BY id) s USING (id)
    WHERE id IS NOT NULL
), altered AS (
    SELECT s.id FROM scored_posts s
    ANTI JOIN raw_posts r ON r.id = s.id AND r.text IS NOT DISTINCT FROM s.text
)
SELECT *, CASE WHEN scored_rows = 0 THEN 'unscored'
               WHEN raw_rows = 0 THEN 'no_raw_post'
               WHEN id IN (SELECT id FROM altered) THEN 'text_differs'
               WHEN raw_rows > 1 OR scored_rows > 1 THEN 'repeated' END AS finding
FROM counts
WHERE finding IS NOT NULL
