"""Serving tables updated from a stream: provisional window averages and the latest score per post.

Each batch rewrites only the date partitions of changed windows and appends its scores as a delta.
Both writes are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from moodline.functions.times import utc_day
from moodline.operators.windows import (
    WINDOW_SECONDS,
    finite_records,
    filter_valid_event_time,
    decode_with_event_time,
    window_avg_sentiment,
    with_window_bounds,
)
from moodline.plans.ranking import max_per_group
from moodline.schemas import SCORED_SCHEMA, schema_of
from moodline.sources.catalog import data_folder
from moodline.sources.mutable import DeltaTable, MutableTable
from moodline.sources.streams import Stream, batch_limit_options, read_stream_earliest
from moodline.streaming.runner import (
    checkpoint_folder,
    limit_state_partitions,
    write_nonempty_batches,
)

LIVE_WINDOWS_SCHEMA = schema_of(
    window_start=TimestampType(),
    window_end=TimestampType(),
    record_count=LongType(),
    avg_sentiment=DoubleType(),
    last_arrival_ts=TimestampType(),
    date=DateType(),
)
CURRENT_SCORES_SCHEMA = schema_of(
    *SCORED_SCHEMA,
    processed_at=TimestampType(),
    source=StringType(),
    sequence_number=LongType(),
)

# Deduplication keeps each post's highest record in this sort order; "stream" sorts after "archive".
_PRECEDENCE = ["processed_at", "source", "sequence_number", "sentiment"]


def start_live_windows(
    spark: SparkSession,
    source: Stream,
    folder: str,
    window_seconds: int = WINDOW_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of all windows, including the latest, upserting each one as its records arrive.

    Late records are never dropped. State is one small row per window, about 500,000 a year for one-minute windows.
    """
    records = finite_records(read_stream_earliest(spark, source))
    windows = window_avg_sentiment(
        records,
        window_seconds,
        F.count("*").alias("record_count"),
        F.max("arrival_ts").alias("last_arrival_ts"),
    )
    dated_windows = with_window_bounds(windows).withColumn(
        "date", utc_day("window_start")
    )
    table = MutableTable(
        spark, data_folder(folder), LIVE_WINDOWS_SCHEMA, partition="date"
    )

    def upsert_batch(changed_windows: DataFrame, batch_id: int) -> None:
        table.upsert(changed_windows, key="window_start")

    with limit_state_partitions(spark):
        return write_nonempty_batches(
            dated_windows, upsert_batch, checkpoint_folder(folder), interval, "update"
        )


def read_live_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete snapshot of the `start_live_windows` table, even if that job failed mid-rewrite."""
    return MutableTable(
        spark, data_folder(folder), LIVE_WINDOWS_SCHEMA, partition="date"
    ).snapshot()


def start_current_scores(
    archive: DataFrame, source: Stream, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of the latest score per post, seeded from `archive` and updated from the stream.

    Each batch appends its latest record per post without reading the table, so rescored posts cost no
    more than new ones. Records are deduplicated across batches on read and during compaction.
    """
    spark = archive.sparkSession
    table = _current_scores_table(spark, folder)
    seed_df = filter_valid_event_time(archive).withColumn(
        "sequence_number", F.lit(None).cast("long")
    )
    table.append(-1, _to_upsert_candidates(seed_df, "archive"))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch_df)

    envelopes = read_stream_earliest(
        spark, source.in_batches(batch_limit_options(spark))
    )
    records = decode_with_event_time(envelopes, "id", "timestamp", "text", "sentiment")
    return write_nonempty_batches(
        _to_upsert_candidates(records, "stream"),
        append_batch,
        checkpoint_folder(folder),
        interval,
    )


def read_current_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `start_current_scores` table in `folder`, with one complete record per post id.

    Filters on `id` are pushed down to the file scan.
    """
    return _current_scores_table(spark, folder).read()


def _current_scores_table(spark: SparkSession, folder: str) -> DeltaTable:
    return DeltaTable(
        spark, data_folder(folder), CURRENT_SCORES_SCHEMA, _latest_per_post
    )


def _to_upsert_candidates(scored_df: DataFrame, source: str) -> DataFrame:
    return scored_df.filter(F.col("id").isNotNull()).select(
        *SCORED_SCHEMA.names,
        F.col("event_time").alias("processed_at"),
        F.lit(source).alias("source"),
        "sequence_number",
    )


def _latest_per_post(candidates: DataFrame) -> DataFrame:
    return max_per_group(
        candidates, ["id"], [*_PRECEDENCE, "timestamp", "text", "processed_timestamp"]
    )
