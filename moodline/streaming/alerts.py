"""Live sentiment alerts, raised when the average drops to a threshold and cleared when it recovers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SECONDS,
    finite_records,
    stream_window_avg,
    with_window_bounds,
)
from moodline.plans.prefix import with_series_prefix_aggregate
from moodline.sources.catalog import data_folder
from moodline.sources.streams import Stream, read_stream_earliest
from moodline.sources.tables import open_table, write_batch
from moodline.streaming.runner import (
    checkpoint_folder,
    limit_state_partitions,
    write_nonempty_batches,
)

_ALERT_LOG_SCHEMA = "window_start timestamp, event string, record_count bigint, avg_sentiment double, batch_id bigint"


def start_alerts(
    spark: SparkSession,
    source: Stream,
    job_dir: str,
    raise_at: float = -3.0,
    clear_at: float = 0.0,
    seconds: int = WINDOW_SECONDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Log an alert when a finalized window's average falls to `raise_at`, and clear it when one reaches `clear_at`.

    The alert state is recovered from the log itself. Each batch reads only entries from earlier batches and
    overwrites its own, so restarts and replays create no duplicates.
    """
    if raise_at >= clear_at:
        raise ValueError("raise_at must lie below clear_at.")
    records_df = finite_records(read_stream_earliest(spark, source))
    windows_df = stream_window_avg(
        records_df, seconds, ALLOWED_LATENESS, F.count("*").alias("record_count")
    )

    def log_transitions(batch_df: DataFrame, batch_id: int) -> None:
        history_df = open_table(spark, data_folder(job_dir), _ALERT_LOG_SCHEMA).filter(
            F.col("batch_id") < batch_id
        )
        was_active = (
            history_df.agg(F.max_by("event", "window_start")).first()[0] == "raised"
        )
        write_batch(
            detect_alert_transitions(batch_df, raise_at, clear_at, was_active),
            data_folder(job_dir),
            batch_id,
        )

    with limit_state_partitions(spark):
        return write_nonempty_batches(
            with_window_bounds(windows_df),
            log_transitions,
            checkpoint_folder(job_dir),
            interval,
        )


def detect_alert_transitions(
    windows_df: DataFrame, raise_at: float, clear_at: float, was_active: bool = False
) -> DataFrame:
    """Return the windows where the alert state changes, given the initial state `was_active`.

    A window that breaches a threshold determines the state regardless of history. A window is therefore a
    transition if and only if it breaches one threshold and the previous breach was of the other.
    """
    avg_sentiment = F.col("avg_sentiment")
    event = F.when(avg_sentiment <= raise_at, "raised").when(
        avg_sentiment >= clear_at, "cleared"
    )
    breaches_df = windows_df.withColumn("event", event).filter(
        F.col("event").isNotNull()
    )
    timestamped_event = F.struct("window_start", "event")
    with_previous_df = with_series_prefix_aggregate(
        breaches_df, "last", F.max, timestamped_event, "window_start"
    )
    previous_state = F.coalesce(
        "last.event", F.lit("raised" if was_active else "cleared")
    )
    transitions_df = with_previous_df.filter(F.col("event") != previous_state)
    return transitions_df.select(
        "window_start", "event", "record_count", "avg_sentiment"
    )


def read_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the alert log that `start_alerts` writes to `job_dir`."""
    return open_table(spark, data_folder(job_dir), _ALERT_LOG_SCHEMA).drop("batch_id")
