"""Sentiment time series, computed from the window table only."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    instant,
    micros_between,
    period_start,
    utc_day,
)
from moodline.plans.columns import with_once
from moodline.plans.joins import scalar_aggregate

TimeBound = datetime | str | None


def windows_in_range(
    windows: DataFrame, start: TimeBound, end: TimeBound, trust_folders: bool = False
) -> DataFrame:
    """Filter typed windows to those with `window_start` in [start, end); either bound may be None.

    `trust_folders` enables partition pruning on `date`. This is safe for any table written by this
    library, but would miss rows that another writer placed in the wrong partition.
    """
    in_range = F.col("window_start").isNotNull()
    partition_filter = F.lit(True)
    if start is not None:
        in_range &= F.col("window_start") >= instant(start)
        partition_filter &= F.col("date") >= utc_day(instant(start))
    if end is not None:
        in_range &= F.col("window_start") < instant(end)
        partition_filter &= F.col("date") <= utc_day(instant(end))
    return windows.filter(in_range & partition_filter if trust_folders else in_range)


def sentiment_trend(
    windows: DataFrame,
    start: TimeBound = None,
    end: TimeBound = None,
    trust_folders: bool = False,
) -> DataFrame:
    """Return the stored windows in a range, ordered by time, without deduplicating or filling gaps."""
    return windows_in_range(windows, start, end, trust_folders).orderBy("window_start")


def hourly_trend(
    windows: DataFrame, start: TimeBound, end: TimeBound, trust_folders: bool = False
) -> DataFrame:
    """Aggregate the windows in a range by hour, weighting by duration because they store no post count."""
    is_valid = is_finite("avg_sentiment") & (
        F.col("window_start") < F.col("window_end")
    )
    duration_seconds = micros_between("window_start", "window_end") / MICROS_PER_SECOND
    return (
        windows_in_range(windows, start, end, trust_folders)
        .filter(is_valid)
        .select("window_start", "window_end", F.col("avg_sentiment").alias("mean"))
        .distinct()
        .groupBy(period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("window_count"),
            (F.sum(F.col("mean") * duration_seconds) / F.sum(duration_seconds)).alias(
                "avg_sentiment"
            ),
            F.min("mean").alias("lowest_avg"),
            F.max("mean").alias("highest_avg"),
        )
        .orderBy("hour_start")
    )


def downsample_for_chart(
    windows: DataFrame, width: int, start: TimeBound = None, end: TimeBound = None
) -> DataFrame:
    """Downsample a range of any length for a line chart `width` pixels wide, ordered by time.

    Keeps the first, last, minimum and maximum finite mean in each `pixel` column, which renders the same
    line as the full series (M4; Jugel et al., 2014). Averaging instead would flatten spikes.
    """
    time = F.col("window_start")
    mean = F.col("avg_sentiment")
    series = windows_in_range(windows, start, end).filter(is_finite(mean))
    span = scalar_aggregate(
        series, F.struct(F.min(time).alias("first"), F.max(time).alias("last"))
    )
    point = F.struct(time, mean)
    by_value = F.struct(mean, time)
    extrema = F.array(
        F.min(point), F.max(point), F.min_by(point, by_value), F.max_by(point, by_value)
    )
    position = (
        micros_between("span.first", time)
        * width
        / (micros_between("span.first", "span.last") + 1)
    )
    return (
        with_once(series, "span", span)
        .groupBy(F.floor(position).cast("int").alias("pixel"))
        .agg(F.array_distinct(extrema).alias("corners"))
        .select("pixel", F.inline("corners"))
        .orderBy(time, mean)
    )
