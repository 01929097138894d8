"""Batch operations on the window table: compute, backfill, upsert and compact."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodline.functions.times import HOUR, format_bound, parse_time, utc_day
from moodline.operators.windows import (
    WINDOW_SECONDS,
    flatten_window,
    filter_valid_event_time,
    filter_valid_scores,
    window_avg_sentiment,
)
from moodline.plans.ranking import max_per_group
from moodline.plans.workspace import materialize
from moodline.schemas import STORED_WINDOWS_SCHEMA, only
from moodline.sources.catalog import data_folder, rejected_folder
from moodline.sources.mutable import MutableTable
from moodline.sources.tables import (
    repartition_by_date,
    parse_lines,
    replace_partitions,
    scan_window_aggregates,
    write_date_partitioned,
)

_BOUND_COLUMNS = ["window_start", "window_end"]
# Window bounds parsed as timestamps. Used as join keys so that windows match regardless of string format.
_TIMESTAMP_COLUMNS = ["start", "end"]


def compute_batch_windows(
    scored: DataFrame, seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Compute window averages by scoring time in storage format. No watermark drops or delays rows."""
    return flatten_window(
        window_avg_sentiment(filter_valid_event_time(scored), seconds)
    )


def append_batch_windows(
    scored: DataFrame, path: str, seconds: int = WINDOW_SECONDS
) -> None:
    """Aggregate the full scored archive and append the windows in the streaming job's layout."""
    write_date_partitioned(compute_batch_windows(scored, seconds), path)


def compute_creation_time_windows(scored: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Compute window averages by post creation time, using only the latest finite score for each id."""
    posts_with_id = scored.filter(F.col("id").isNotNull())
    valid_scores = filter_valid_event_time(
        filter_valid_scores(posts_with_id).withColumnRenamed("event_time", "scored_at"),
        "timestamp",
    )
    latest_scores = max_per_group(
        valid_scores, ["id"], ["scored_at", "sentiment", "event_time"]
    )
    return flatten_window(
        window_avg_sentiment(latest_scores, seconds, F.count("*").alias("post_count"))
    )


def backfill(scored: DataFrame, path: str, seconds: int = HOUR) -> None:
    """Write creation-time windows, overwriting only the date partitions they cover."""
    replace_partitions(
        repartition_by_date(compute_creation_time_windows(scored, seconds)),
        path,
        ["date"],
        "json",
    )


def merge_windows(recomputed: DataFrame, path: str) -> DataFrame:
    """Upsert windows in storage format into the table at `path` and return it with each row's `action`.

    A recomputed window replaces all stored rows with the same start and end timestamps in any partition
    ("replaced"), or is added if none match ("inserted"). Other rows are preserved verbatim with all their
    fields ("kept"). Only partitions that gain or lose a row are rewritten.
    """
    spark = recomputed.sparkSession
    table = MutableTable(
        spark, path, "line string, date string", partition="date", file_format="text"
    )
    stored = _with_parsed_bounds(
        parse_lines(table.read(), only(STORED_WINDOWS_SCHEMA, *_BOUND_COLUMNS))
    )
    # Wrap the date in a struct so that `collect_set` does not drop the null partition.
    partitions_by_window = stored.groupBy(*_TIMESTAMP_COLUMNS).agg(
        F.collect_set(F.struct("date")).alias("found_in")
    )
    updates = materialize(
        _with_parsed_bounds(recomputed).join(
            partitions_by_window, _TIMESTAMP_COLUMNS, "left"
        )
    )

    affected_dates = (
        updates.select("date").union(updates.select(F.inline("found_in"))).distinct()
    )
    is_affected = F.col("date").eqNullSafe(F.col("folder"))
    unchanged = stored.join(
        affected_dates.toDF("folder"), is_affected, "left_semi"
    ).join(updates, _TIMESTAMP_COLUMNS, "left_anti")
    new_lines = updates.select(
        "date", F.to_json(F.struct(*recomputed.drop("date").columns))
    )
    table.rewrite(
        _build_partition_lines(
            unchanged.select("date", "line").union(new_lines), affected_dates
        )
    )

    action = F.when(F.col("found_in").isNull(), "inserted").otherwise("replaced")
    actions = updates.select(*_TIMESTAMP_COLUMNS, action).toDF(
        *_BOUND_COLUMNS, "action"
    )
    return (
        scan_window_aggregates(spark, path)
        .join(actions, _BOUND_COLUMNS, "left")
        .fillna({"action": "kept"})
    )


def deduplicate_windows(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct window versions and, separately, the stored rows with an unparseable bound.

    `copies` is the row count per version, and `conflict` flags windows stored with more than one average.
    """
    parsed = _with_parsed_bounds(stored)
    has_valid_bounds = F.col("start").isNotNull() & F.col("end").isNotNull()
    versions = (
        parsed.filter(has_valid_bounds)
        .groupBy(
            F.col("start").alias("window_start"),
            F.col("end").alias("window_end"),
            "avg_sentiment",
        )
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "conflict", F.count("*").over(Window.partitionBy(*_BOUND_COLUMNS)) > 1
        )
        .withColumn("date", utc_day("window_start"))
    )
    return versions, parsed.filter(~has_valid_bounds).select(*stored.columns)


def compact(stored: DataFrame, folder: str) -> None:
    """Write the compacted table to `data/` with one file per date, and malformed rows to `rejected/`."""
    versions, malformed = deduplicate_windows(stored)
    formatted = versions.withColumns(
        {bound: format_bound(bound) for bound in _BOUND_COLUMNS}
    )
    repartition_by_date(formatted).write.partitionBy("date").json(data_folder(folder))
    malformed.write.json(rejected_folder(folder))


def _with_parsed_bounds(windows: DataFrame) -> DataFrame:
    return windows.withColumns(
        {
            name: parse_time(bound)
            for name, bound in zip(_TIMESTAMP_COLUMNS, _BOUND_COLUMNS)
        }
    )


def _build_partition_lines(lines: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the JSON lines to write to the given date partitions.

    Spark overwrites only the partitions it writes to, so a partition that would become empty gets a blank
    placeholder line, which JSON readers skip.
    """
    return (
        lines.union(dates.withColumn("line", F.lit("")))
        .withColumn("lines", F.count("*").over(Window.partitionBy("date")))
        .filter((F.col("line") != "") | (F.col("lines") == 1))
        .drop("lines")
    )
