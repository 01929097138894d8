"""Scoring latency, per-stage latency and backlog metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    parse_time,
    period_start,
)
from moodline.operators.records import decode_records
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.columns import with_once
from moodline.plans.prefix import with_series_prefix_aggregate
from moodline.plans.ranking import exact_percentiles
from moodline.plans.workspace import checkpointed, materialize
from moodline.schemas import SCORED_SCHEMA, only


def compute_hourly_latency(scored: DataFrame) -> DataFrame:
    """Compute the exact p50, p95 and maximum latency from creation to scoring, grouped by scoring hour."""
    latencies = with_once(
        filter_valid_event_time(scored),
        "wait",
        micros_between(parse_time("timestamp"), "event_time"),
    )
    return _aggregate_latency(
        latencies.withColumn("hour_start", period_start("event_time", HOUR)),
        ["hour_start"],
    )


def compute_stage_latency(
    raw_envelopes: DataFrame, scored_envelopes: DataFrame
) -> DataFrame:
    """Compute per-stage latency for each post's first delivery, grouped by hour of arrival on the raw stream.

    "publishing" runs from creation to raw stream arrival, "scoring" from there to scoring, and "delivery" from
    there to scored stream arrival. A post counts in every stage whose start and end times are known. One
    aggregation deduplicates both streams to the first record per id, so resent records cause no join fan-out.
    """
    raw = _extract_arrivals(raw_envelopes, "timestamp", "raw")
    scored = _extract_arrivals(scored_envelopes, "processed_timestamp", "scored")
    stages = {
        "publishing": micros_between("raw.stamp", "raw.arrival_ts"),
        "scoring": micros_between("raw.arrival_ts", "scored.stamp"),
        "delivery": micros_between("scored.stamp", "scored.arrival_ts"),
    }
    latencies = (
        raw.unionByName(scored, allowMissingColumns=True)
        .groupBy("id")
        .agg(F.min("raw").alias("raw"), F.min("scored").alias("scored"))
        .filter(F.col("raw").isNotNull())
        .withColumns({"hour_start": period_start("raw.arrival_ts", HOUR), **stages})
        .unpivot("hour_start", list(stages), "stage", "wait")
    )
    return _aggregate_latency(latencies, ["hour_start", "stage"])


def compute_backlog_by_minute(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Count the posts first created and first scored in each minute, and the backlog at the end of that minute."""
    creation_times = raw.select("id", parse_time("timestamp").alias("written_at"))
    scoring_times = scored.select(
        "id", parse_time("processed_timestamp").alias("scored_at")
    )
    posts = (
        creation_times.unionByName(scoring_times, allowMissingColumns=True)
        .filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min("written_at").alias("written_at"),
            F.min("scored_at").alias("scored_at"),
        )
        .filter(F.col("written_at").isNotNull())
    )
    # Guard against clock skew: a post cannot leave the backlog before it enters.
    left_at = F.when(
        F.col("scored_at").isNotNull(), F.greatest("written_at", "scored_at")
    )
    minute_counts = (
        posts.select(F.col("written_at").alias("entered"), left_at.alias("left"))
        .unpivot([], ["entered", "left"], "move", "at")
        .filter(F.col("at").isNotNull())
        .groupBy(period_start("at", MINUTE).alias("minute_start"))
        .agg(
            F.count_if(F.col("move") == "entered").alias("entered_count"),
            F.count_if(F.col("move") == "left").alias("left_count"),
        )
    )
    net_change = F.col("entered_count") - F.col("left_count")
    running_totals = with_series_prefix_aggregate(
        checkpointed(minute_counts), "backlog", F.sum, net_change, "minute_start"
    )
    return running_totals.withColumn("backlog", F.zeroifnull("backlog") + net_change)


def _extract_arrivals(
    envelopes: DataFrame, time_field: str, output_col: str
) -> DataFrame:
    """Return each record's `id` and a struct that sorts by arrival and holds the payload timestamp as `stamp`."""
    records = decode_records(envelopes, only(SCORED_SCHEMA, "id", time_field)).filter(
        F.col("id").isNotNull()
    )
    arrival = F.struct(
        "arrival_ts", "sequence_number", parse_time(time_field).alias("stamp")
    )
    return records.select("id", arrival.alias(output_col))


def _aggregate_latency(latencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `wait` (microseconds) by `keys` into a count, a negative count, and p50, p95 and max in seconds."""
    latency = F.col("wait")
    counts = materialize(
        latencies.filter(latency.isNotNull()).groupBy(*keys, latency).count()
    )
    totals = counts.groupBy(*keys).agg(
        F.sum("count").alias("post_count"),
        F.sum(F.when(latency < 0, F.col("count")).otherwise(0)).alias("negative_count"),
        F.max(latency).alias("max"),
    )
    return totals.join(
        exact_percentiles(counts, keys, "wait", [50, 95]), list(keys)
    ).select(
        *keys,
        "post_count",
        "negative_count",
        *(
            (F.col(name) / MICROS_PER_SECOND).alias(f"{name}_seconds")
            for name in ("p50", "p95", "max")
        ),
    )
