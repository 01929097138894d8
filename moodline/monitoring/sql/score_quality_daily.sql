-- Each day's rows by kind of score and kind of flaw.
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), 'unknown') AS "day", count(*) AS row_count,
       count(*) - count(sentiment) AS null_scores,
       count(*) FILTER (NOT isfinite(sentiment)) AS non_finite_scores,
       count(*) FILTER (isfinite(sentiment) AND abs(sentiment) > 10) AS off_scale_scores,
       count(*) FILTER (sentiment = 0) AS zero_scores,
       count(*) FILTER (sentiment <> 0 AND abs(sentiment) <= 10) AS other_scores,
       count(*) - count(id) AS missing_ids, count(*) - count(text) AS missing_texts,
       count(id) - count(DISTINCT id) AS surplus_rows
FROM scored_archive
GROUP BY 1
