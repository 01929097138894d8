"""Late data reports: records dropped by the aggregator's watermark and the resulting error in window averages.

A streaming query advances its watermark once per micro-batch. These reports advance it after every record,
which is the worst case and is independent of batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.times import period_start, shift
from moodline.operators.windows import (
    ALLOWED_LATENESS_SECONDS,
    WINDOW_SECONDS,
    decode_with_event_time,
)
from moodline.plans.prefix import with_prefix_aggregate
from moodline.plans.workspace import materialize

CANDIDATE_DELAYS = (0, 30, 120, 600, 3600)


def find_late_records(
    envelopes: DataFrame,
    delay_seconds: int = ALLOWED_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """Return the scored records that arrived after the watermark had closed their window."""
    return (
        _with_event_time_progress(envelopes, window_seconds, "id")
        .filter(_is_late(delay_seconds))
        .withColumn("watermark", shift("progress", -delay_seconds))
        .select("sequence_number", "id", "event_time", "window_end", "watermark")
    )


def compute_late_data_impact(
    envelopes: DataFrame,
    delay_seconds: int = ALLOWED_LATENESS_SECONDS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """For each window that dropped a finite score, compute the mean without and with late scores, and the `error`.

    `on_time_avg` and `error` are null for a window that was never emitted because all its scores were late.
    """
    is_late = _is_late(delay_seconds)
    return (
        _with_event_time_progress(envelopes, window_seconds, "sentiment")
        .filter(is_finite("sentiment"))
        .groupBy(shift("window_end", -window_seconds).alias("window_start"))
        .agg(
            F.count_if(~is_late).alias("on_time_count"),
            F.count_if(is_late).alias("late_count"),
            F.avg(F.when(~is_late, F.col("sentiment"))).alias("on_time_avg"),
            F.avg("sentiment").alias("complete_avg"),
        )
        .filter(F.col("late_count") > 0)
        .withColumn("error", F.col("on_time_avg") - F.col("complete_avg"))
    )


def compare_watermark_delays(
    envelopes: DataFrame,
    delays: Sequence[int] = CANDIDATE_DELAYS,
    window_seconds: int = WINDOW_SECONDS,
) -> DataFrame:
    """For each watermark delay in seconds, count the records it would drop and the windows affected."""
    late_counts = [
        F.count_if(_is_late(delay)).alias(f"late_{delay}") for delay in delays
    ]
    delay_metrics = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.zeroifnull(F.sum("records")).alias("record_count"),
            F.zeroifnull(F.sum(f"late_{delay}")).alias("late_count"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("windows_hit"),
        )
        for delay in delays
    ]
    return (
        _with_event_time_progress(envelopes, window_seconds)
        .groupBy("window_end")
        .agg(F.count("*").alias("records"), *late_counts)
        .agg(F.array(*delay_metrics).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("late_share", F.try_divide("late_count", "record_count"))
    )


def _is_late(delay_seconds: int) -> Column:
    """Check if the watermark has closed a record's window. False, not null, for the first record (no watermark yet)."""
    return F.coalesce(
        F.col("window_end") <= shift("progress", -delay_seconds), F.lit(False)
    )


def _with_event_time_progress(
    envelopes: DataFrame, window_seconds: int, *fields: str
) -> DataFrame:
    """Decode records and add `window_end` and `progress`, the maximum event time among earlier arrivals."""
    order_cols = ["arrival_ts", "sequence_number"]
    # Range partitioning samples its input first, so materialize the decoded columns to avoid parsing twice.
    records = materialize(
        decode_with_event_time(envelopes, *fields).select(
            *order_cols, *fields, "event_time"
        )
    )
    with_progress = with_prefix_aggregate(
        records, "progress", F.max, "event_time", order_cols
    )
    return with_progress.withColumn(
        "window_end", shift(period_start("event_time", window_seconds), window_seconds)
    )
