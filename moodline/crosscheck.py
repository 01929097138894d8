"""DuckDB reference SQL for validating query results.

Each query's reference SQL is stored in `sql/<name>.sql` in the query's package. It reads the dataset's tables
as views, and may use the shared CTEs and `@name(column)` macros below. The SQL is written to be obviously
correct rather than fast, and no job runs it.
"""

import re
from collections.abc import Callable
from importlib import resources

SQL_MACROS = {
    "instant": r"""CASE
        WHEN regexp_full_match($, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast($ AS TIMESTAMPTZ)))
        WHEN regexp_full_match($, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
        THEN try_cast($ AS TIMESTAMP) END""",
    "json_object": r"""CASE WHEN encode(decode($, 'ignore')) = $ AND json_valid(decode($, 'ignore'))
        AND regexp_matches(decode($, 'ignore'), '^\s*\{') THEN decode($, 'ignore') END""",
    "json_score": """CASE WHEN json_type($, 'sentiment') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN ($ ->> 'sentiment')::DOUBLE END""",
    "words": r"[lower(w) FOR w IN regexp_extract_all($, '[\p{L}\p{Nd}_]+')]",
    "hashtags": r"list_distinct([lower(w) FOR w IN regexp_extract_all($, '#([\p{L}\p{Nd}_]+)', 1)])",
    "stand_in_number": """(CASE
        WHEN starts_with($, 'great rally') THEN 8.5
        WHEN starts_with($, 'good start') THEN 4
        WHEN starts_with($, 'awful crash') THEN -9.25
        WHEN starts_with($, 'flat day') OR starts_with($, 'not bad') THEN NULL
        ELSE length($) % 21 - 10 END)::DOUBLE""",
}

# Each CTE may reference those defined above it.
RELATIONS = {
    "all_envelopes": """
        SELECT *, make_timestamp(epoch_us(arrival_ts)) AS arrived
        FROM (SELECT 'raw' AS stream_name, * FROM raw_stream
              UNION ALL SELECT 'scored', * FROM scored_stream)""",
    "raw_records": """
        SELECT *, doc ->> 'id' AS id, doc ->> 'timestamp' AS "timestamp", doc ->> 'text' AS text
        FROM (SELECT sequence_number, shard_id, partition_key, data,
                     make_timestamp(epoch_us(arrival_ts)) AS arrived, @json_object(data) AS doc
              FROM raw_stream)""",
    "scored_records": """
        SELECT *, @instant(processed_timestamp) AS event_time
        FROM (SELECT *, doc ->> 'id' AS id, doc ->> 'timestamp' AS "timestamp", doc ->> 'text' AS text,
                     @json_score(doc) AS sentiment, doc ->> 'processed_timestamp' AS processed_timestamp
              FROM (SELECT sequence_number, make_timestamp(epoch_us(arrival_ts)) AS arrived,
                           @json_object(data) AS doc
                    FROM scored_stream))""",
    "finite_records": "SELECT * FROM scored_records WHERE isfinite(sentiment) AND event_time IS NOT NULL",
    "raw_archive": 'SELECT *, @instant("timestamp") AS created_at FROM raw_posts',
    "scored_archive": """
        SELECT *, @instant("timestamp") AS created_at, @instant(processed_timestamp) AS event_time
        FROM scored_posts""",
    "finite_scores": "SELECT * FROM scored_archive WHERE isfinite(sentiment) AND event_time IS NOT NULL",
    "typed_windows": """
        SELECT @instant(w.window_start) AS window_start, @instant(w.window_end) AS window_end, avg_sentiment,
               try_cast(w.date AS DATE) AS "date"
        FROM stored_windows w""",
    "logged_calls": r"""
        SELECT *, CASE WHEN regexp_full_match(answer, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                        AND isfinite(try_cast(answer AS DOUBLE)) THEN try_cast(answer AS DOUBLE) END AS score
        FROM (SELECT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at,
                                make_timestamp(epoch_us(completed_at)) AS completed_at),
                     CASE WHEN error_code IS NULL AND choices[1] IS NOT NULL THEN regexp_replace(
                         split_part(choices[1], chr(10), 1), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
                     END AS answer
              FROM (SELECT DISTINCT * FROM model_replies))""",
    "candidate_scores": """
        SELECT DISTINCT ON (model_name, post_id) model_name, post_id, score AS x
        FROM logged_calls
        WHERE abs(score) <= 10 AND post_id IS NOT NULL
        ORDER BY requested_at DESC, call_id DESC""",
    "fitted_lines": """
        SELECT model_name, count(*) AS post_count, slope, intercept,
               sqrt(avg((y - slope * x - intercept) ** 2)) AS rmse
        FROM (SELECT *, CASE WHEN min(x) OVER m < max(x) OVER m THEN regr_slope(y, x) OVER m END AS slope,
                     avg(y) OVER m - slope * avg(x) OVER m AS intercept
              FROM candidate_scores
              JOIN (SELECT id AS post_id, avg(sentiment) AS y FROM scored_posts
                    WHERE sentiment <> 0 AND abs(sentiment) <= 10 GROUP BY id) USING (post_id)
              WINDOW m AS (PARTITION BY model_name))
        GROUP BY model_name, slope, intercept""",
    "landed_objects": r"""
        SELECT stream_name, list_filter(
                   [array_to_string(parts[1:n], '}') || '}' FOR n IN range(1, len(parts))],
                   lambda prefix: json_valid(prefix))[1] AS doc
        FROM (SELECT stream_name, string_split(line, '}') AS parts
              FROM archive_files, unnest(string_split(content, chr(10))) AS lines(line)
              WHERE regexp_matches(line, '^[ \t\r]*\{'))""",
}


def build_reference_sql(query: Callable) -> str | None:
    """Build self-contained SQL for a query function, or return None if it has no SQL equivalent."""
    sql_file = (
        resources.files(query.__module__.rpartition(".")[0])
        / "sql"
        / f"{query.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    body = f"SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
    ctes: list[str] = []
    for name, relation in reversed(RELATIONS.items()):
        if re.search(rf"\b{name}\b", " ".join([body, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED ({relation})")
    statement = "WITH " + ",\n".join(ctes) + "\n" + body if ctes else body
    return re.sub(
        r"@(\w+)\(([^()]+)\)",
        lambda match: SQL_MACROS[match[1]].replace("$", match[2]),
        statement,
    )
