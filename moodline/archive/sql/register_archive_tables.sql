-- Totals of the three inputs, which storing and declaring them must not change.
SELECT 'raw_posts' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_keys,
       sum(length(text))::BIGINT AS text_chars, NULL::DOUBLE AS score_sum
FROM raw_posts
UNION ALL
SELECT 'scored_posts', count(*), count(DISTINCT id), sum(length(text))::BIGINT,
       sum(sentiment) FILTER (isfinite(sentiment))
FROM scored_posts
UNION ALL
SELECT 'window_aggregates', count(*), count(DISTINCT window_start), NULL,
       sum(avg_sentiment) FILTER (isfinite(avg_sentiment))
FROM typed_windows
