"""Aggregate the scored stream into finalized window averages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SECONDS,
    flatten_window,
    stream_window_avg,
    decode_with_event_time,
)
from moodline.sources.files import FilePath
from moodline.sources.streams import Stream, read_stream_earliest
from moodline.sources.tables import repartition_by_date, write_batch
from moodline.streaming.runner import (
    BatchWriter,
    append_by_date,
    checkpoint_folder,
    limit_state_partitions,
    write_nonempty_batches,
)


def start_aggregator(
    spark: SparkSession,
    source: Stream,
    job_dir: str,
    window_seconds: int = WINDOW_SECONDS,
    watermark_delay: str = ALLOWED_LATENESS,
    with_counts: bool = False,
    writer: BatchWriter | None = None,
    interval: str | None = None,
    on_new_date: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Average the scored stream from its earliest record, emitting each window once it is finalized.

    Windows are appended as JSON under `data/date=YYYY-MM-DD` in `job_dir`, with a `record_count` column if
    `with_counts` is set. `on_new_date` is called after a date partition is added. If `writer` is given, each
    non-empty batch of windows is passed to it instead.
    """
    records_df = decode_with_event_time(
        read_stream_earliest(spark, source), "sentiment"
    )
    extra_aggs = [F.count("*").alias("record_count")] if with_counts else []
    windows_df = flatten_window(
        stream_window_avg(records_df, window_seconds, watermark_delay, *extra_aggs)
    )
    with limit_state_partitions(spark):
        if writer is None:
            return append_by_date(
                windows_df, job_dir, interval, on_new_date=on_new_date
            )
        return write_nonempty_batches(
            windows_df, writer, checkpoint_folder(job_dir), interval
        )


def make_idempotent_writer(spark: SparkSession, path: str) -> BatchWriter:
    """Return a writer that stores windows as JSON under `date=YYYY-MM-DD/batch_id=N`, so replays add no duplicates."""
    FilePath(spark, path).make_folder()

    def write_windows(windows_df: DataFrame, batch_id: int) -> None:
        write_batch(repartition_by_date(windows_df), path, batch_id, ["date"], "json")

    return write_windows
