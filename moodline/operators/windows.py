"""Average sentiment over epoch-aligned, half-open event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_finite
from moodline.functions.times import (
    HOUR,
    format_bound,
    format_day,
    parse_day,
    parse_time,
    period_start,
)
from moodline.operators.records import decode_records
from moodline.plans.columns import with_once
from moodline.schemas import SCORED_SCHEMA, only

# Default window duration and watermark delay for out-of-order records, in seconds.
WINDOW_SECONDS = 60
ALLOWED_LATENESS_SECONDS = 30
ALLOWED_LATENESS = f"{ALLOWED_LATENESS_SECONDS} seconds"


def with_event_time(
    posts: DataFrame, timestamp_col: str = "processed_timestamp"
) -> DataFrame:
    """Add `event_time` (null if unparsable). Defaults to scoring time; pass "timestamp" for creation time."""
    return with_once(posts, "event_time", parse_time(timestamp_col))


def filter_valid_event_time(
    posts: DataFrame, timestamp_col: str = "processed_timestamp"
) -> DataFrame:
    """Add `event_time` and drop posts whose timestamp cannot be parsed."""
    return with_event_time(posts, timestamp_col).filter(F.col("event_time").isNotNull())


def filter_valid_scores(scored: DataFrame) -> DataFrame:
    """Return posts with both a finite score and a valid `event_time`."""
    return filter_valid_event_time(scored.filter(is_finite("sentiment")))


def decode_with_event_time(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Decode only `fields` and the scoring time from scored-stream records, keeping those with a valid `event_time`."""
    return filter_valid_event_time(
        decode_records(envelopes, only(SCORED_SCHEMA, *fields, "processed_timestamp"))
    )


def finite_records(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Decode scored-stream records, keeping those with a finite `sentiment` and a valid `event_time`."""
    return decode_with_event_time(envelopes, *fields, "sentiment").filter(
        is_finite("sentiment")
    )


def score_totals(scored: DataFrame, period_seconds: int, start_col: str) -> DataFrame:
    """Compute `post_count` and `score_sum` of finite scores per period, with the period start in `start_col`.

    Longer periods and moving averages are rolled up from these totals. The row count depends only on the
    time span, and partial aggregation means that even a hot period shuffles just one row per map task.
    """
    return (
        filter_valid_scores(scored)
        .groupBy(period_start("event_time", period_seconds).alias(start_col))
        .agg(F.count("*").alias("post_count"), F.sum("sentiment").alias("score_sum"))
    )


def hourly_means(scored: DataFrame) -> DataFrame:
    """Compute the `post_count` and `mean` of finite scores for each non-empty hour, keyed by `hour_start`."""
    hourly_totals = score_totals(scored, HOUR, "hour_start")
    return hourly_totals.withColumn(
        "mean", F.col("score_sum") / F.col("post_count")
    ).drop("score_sum")


def window_avg_sentiment(
    posts: DataFrame, window_seconds: int = WINDOW_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Compute `avg_sentiment` and any extra aggregates for each non-empty tumbling `window`.

    Null scores are ignored, while NaN and infinities propagate to the mean. Rows with a null `event_time`
    are dropped.
    """
    windows = posts.groupBy(F.window("event_time", f"{window_seconds} seconds"))
    return windows.agg(F.avg("sentiment").alias("avg_sentiment"), *extra_aggs)


def apply_watermark(stream: DataFrame, delay: str = ALLOWED_LATENESS) -> DataFrame:
    """Set a watermark on `event_time`.

    A window is finalized once the maximum event time is `delay` past its end. Rows arriving later are dropped.
    """
    return stream.withWatermark("event_time", delay)


def stream_window_avg(
    stream: DataFrame,
    window_seconds: int = WINDOW_SECONDS,
    delay: str = ALLOWED_LATENESS,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute watermarked window averages. Append mode emits each finalized window once and evicts its state."""
    return window_avg_sentiment(
        apply_watermark(stream, delay), window_seconds, *extra_aggs
    )


def with_window_bounds(windows: DataFrame) -> DataFrame:
    """Replace the `window` struct with leading timestamp columns `window_start` and `window_end`."""
    return windows.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *(name for name in windows.columns if name != "window"),
    )


def flatten_window(windows: DataFrame) -> DataFrame:
    """Replace the `window` struct with the string columns `date`, `window_start` and `window_end` for storage."""
    return windows.withColumns(
        {
            "date": format_day("window.start"),
            "window_start": format_bound("window.start"),
            "window_end": format_bound("window.end"),
        }
    ).drop("window")


def parse_windows(stored_windows: DataFrame) -> DataFrame:
    """Parse the stored string columns into timestamps and a date. Unparsable values become null."""
    return stored_windows.withColumns(
        {
            "window_start": parse_time("window_start"),
            "window_end": parse_time("window_end"),
            "date": parse_day("date"),
        }
    )
