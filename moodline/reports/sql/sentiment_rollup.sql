-- Counts and means straight from the rows, at each grain.
SELECT grain, date_trunc(grain, event_time)::TIMESTAMP AS period_start, count(*) AS post_count,
       count(*) FILTER (sentiment < 0) AS negative_count, count(*) FILTER (sentiment = 0) AS zero_count,
       count(*) FILTER (sentiment > 0) AS positive_count, avg(sentiment) AS avg_sentiment
FROM (SELECT *, unnest(['hour', 'day', 'week']) AS grain FROM finite_scores)
GROUP BY 1, 2
