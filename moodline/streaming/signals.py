"""Live signals from the scored stream: deduplicated and sliding averages, hashtag bursts and duplicate floods.

Each signal transforms envelopes into a stream of finalized rows for `start_signal` to write. All of them
aggregate before the shuffle, so skew from duplicates, a high-volume minute or a popular hashtag sends only
a few partial aggregates per task to the state partition.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodline.functions.text import hashtags
from moodline.functions.times import MINUTE, utc_day
from moodline.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SECONDS,
    finite_records,
    apply_watermark,
    with_window_bounds,
)
from moodline.streaming.runner import append_by_date, limit_state_partitions


def deduplicated_windows(
    envelopes: DataFrame, seconds: int = WINDOW_SECONDS, delay: str = ALLOWED_LATENESS
) -> DataFrame:
    """Compute window averages after deduplicating records by id, event time and score.

    A first aggregation removes duplicates within each window. Unlike `dropDuplicates`, it retains state
    exactly as long as the window is open and accepts every record that the window would.
    """
    duration = f"{seconds} seconds"
    records = apply_watermark(
        finite_records(envelopes, "id").filter(F.col("id").isNotNull()), delay
    )
    deduplicated_df = records.groupBy(
        F.window("event_time", duration), "id", F.unix_micros("event_time"), "sentiment"
    ).count()
    return with_window_bounds(
        deduplicated_df.groupBy(F.window("window", duration)).agg(
            F.count("*").alias("scoring_count"),
            F.avg("sentiment").alias("avg_sentiment"),
        )
    )


def sliding_windows(
    envelopes: DataFrame,
    seconds: int = 5 * MINUTE,
    slide_seconds: int = MINUTE,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute score count, mean, min and max over windows of `seconds` that slide by `slide_seconds`."""
    records = apply_watermark(finite_records(envelopes), delay)
    return with_window_bounds(
        records.groupBy(
            F.window("event_time", f"{seconds} seconds", f"{slide_seconds} seconds")
        ).agg(
            F.count("*").alias("record_count"),
            F.avg("sentiment").alias("avg_sentiment"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
        )
    )


def hashtag_bursts(
    envelopes: DataFrame,
    gap_seconds: int = 5 * MINUTE,
    min_records: int = 3,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Find per-hashtag session windows with at least `min_records` records and no gap over `gap_seconds`."""
    # Apply the watermark before exploding, so that records without hashtags also advance it.
    records = apply_watermark(finite_records(envelopes, "text"), delay)
    return (
        records.withColumn("hashtag", F.explode(hashtags("text")))
        .groupBy("hashtag", F.session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.count("*").alias("record_count"),
            F.avg("sentiment").alias("avg_sentiment"),
        )
        .filter(F.col("record_count") >= min_records)
        .drop("session_window")
    )


def copy_floods(
    envelopes: DataFrame,
    seconds: int = WINDOW_SECONDS,
    min_copies: int = 3,
    min_share: float = 0.2,
    delay: str = ALLOWED_LATENESS,
) -> DataFrame:
    """Find windows whose most frequent text meets both the `min_copies` and `min_share` thresholds.

    These indicate a campaign or a writer repeatedly emitting its fallback text. `avg_without` is the mean
    sentiment excluding the most frequent text. Ties are broken by ascending text order.
    """
    duration = f"{seconds} seconds"
    records = apply_watermark(
        finite_records(envelopes, "text").filter(F.col("text").isNotNull()), delay
    )
    copy_count = F.col("copies")
    sentiment_sum = F.col("total")
    top_text = F.min(
        F.struct((-copy_count).alias("order"), "text", copy_count, sentiment_sum)
    )
    windows = (
        records.groupBy(F.window("event_time", duration), "text")
        .agg(F.count("*").alias("copies"), F.sum("sentiment").alias("total"))
        .groupBy(F.window("window", duration))
        .agg(
            F.sum(copy_count).alias("records"),
            F.sum(sentiment_sum).alias("total"),
            top_text.alias("top"),
        )
    )
    other_count = F.col("records") - F.col("top.copies")
    window_stats = windows.select(
        "window",
        "top.text",
        "top.copies",
        (F.col("top.copies") / F.col("records")).alias("share"),
        (sentiment_sum / F.col("records")).alias("avg_sentiment"),
        F.try_divide(sentiment_sum - F.col("top.total"), other_count).alias(
            "avg_without"
        ),
    )
    return with_window_bounds(
        window_stats.filter((copy_count >= min_copies) & (F.col("share") >= min_share))
    )


def start_signal(
    signal_df: DataFrame,
    folder: str,
    time: str = "window_start",
    interval: str | None = None,
) -> StreamingQuery:
    """Append finalized rows exactly once to a Parquet table in `folder`, partitioned by the UTC date of `time`."""
    return append_by_date(
        signal_df.withColumn("date", utc_day(time)), folder, interval, "parquet"
    )


def start_window_signal(
    signal_df: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Run `start_signal` with limited state partitions, for state keyed by window rather than post or hashtag."""
    with limit_state_partitions(signal_df.sparkSession):
        return start_signal(signal_df, folder, interval=interval)


# Maps each signal name to its transformation and the function that starts its query.
SIGNALS = {
    "deduplicated": (deduplicated_windows, start_signal),
    "sliding": (sliding_windows, start_window_signal),
    "bursts": (hashtag_bursts, partial(start_signal, time="last_at")),
    "floods": (copy_floods, start_signal),
}
