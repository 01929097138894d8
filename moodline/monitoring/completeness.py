"""Completeness checks between stages: unscored posts, shard coverage and gaps between windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import fingerprint
from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
    period_start,
)
from moodline.operators.records import decode_records, is_scorable
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.prefix import with_series_prefix_aggregate
from moodline.plans.workspace import checkpointed, materialize
from moodline.schemas import RAW_SCHEMA, only


def reconcile(raw: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each id on which the raw and scored archives disagree, with row counts and the most severe `finding`.

    The tables are unioned and aggregated by post version, then by id. There is no join, so an id that is
    duplicated on both sides does not cause a row explosion.
    """

    def select_versions(posts: DataFrame, is_raw: bool) -> DataFrame:
        posts_with_id = posts.filter(F.col("id").isNotNull())
        return posts_with_id.select(
            "id", fingerprint("text").alias("version"), F.lit(is_raw).alias("is_raw")
        )

    raw_rows = F.col("raw_rows")
    scored_rows = F.col("scored_rows")
    finding = (
        F.when(scored_rows == 0, "unscored")
        .when(raw_rows == 0, "no_raw_post")
        .when(F.col("has_unknown_text"), "text_differs")
        .when(F.greatest(raw_rows, scored_rows) > 1, "repeated")
    )
    return (
        select_versions(raw, True)
        .union(select_versions(scored, False))
        .groupBy("id", "version")
        .agg(
            F.count_if("is_raw").alias("in_raw"),
            F.count_if(~F.col("is_raw")).alias("in_scored"),
        )
        .groupBy("id")
        .agg(
            F.sum("in_raw").alias("raw_rows"),
            F.sum("in_scored").alias("scored_rows"),
            (F.min("in_raw") == 0).alias("has_unknown_text"),
        )
        .select("id", "raw_rows", "scored_rows", finding.alias("finding"))
        .filter(F.col("finding").isNotNull())
    )


def compute_shard_coverage(
    raw_envelopes: DataFrame, scored_envelopes: DataFrame
) -> DataFrame:
    """Compute the raw stream's volume and the fraction of valid records that were scored, per shard and hour.

    Both sides are aggregated by id before the join, so a resent id joins once per shard and hour.
    """
    counts_by_id = (
        decode_records(raw_envelopes, only(RAW_SCHEMA, "id", "text"))
        .groupBy(
            "shard_id",
            period_start("arrival_ts", HOUR).alias("hour_start"),
            F.when(is_scorable(), F.col("id")).alias("id"),
        )
        .agg(
            F.count("*").alias("records"),
            F.sum(F.zeroifnull(F.octet_length("data"))).alias("bytes"),
        )
    )
    scored_ids = (
        decode_records(scored_envelopes, only(RAW_SCHEMA, "id")).select("id").distinct()
    )
    record_count = F.col("records")
    return (
        counts_by_id.join(scored_ids.withColumn("is_scored", F.lit(True)), "id", "left")
        .groupBy("shard_id", "hour_start")
        .agg(
            F.sum(record_count).alias("record_count"),
            F.sum("bytes").alias("payload_bytes"),
            F.sum(F.when(F.col("id").isNotNull(), record_count).otherwise(0)).alias(
                "valid_count"
            ),
            F.sum(F.when(F.col("is_scored"), record_count).otherwise(0)).alias(
                "scored_count"
            ),
        )
        .withColumn("coverage", F.try_divide("scored_count", "valid_count"))
    )


def find_window_gaps(windows: DataFrame) -> DataFrame:
    """Return the maximal uncovered intervals between the first and last window of a typed window table."""
    valid_windows = windows.filter(F.col("window_start") < F.col("window_end"))
    longest_windows = checkpointed(
        valid_windows.groupBy("window_start").agg(
            F.max("window_end").alias("window_end")
        )
    )
    return (
        with_series_prefix_aggregate(
            longest_windows, "gap_start", F.max, "window_end", "window_start"
        )
        .filter(F.col("gap_start") < F.col("window_start"))
        .select("gap_start", F.col("window_start").alias("gap_end"))
    )


def find_fillable_gaps(windows: DataFrame, scored: DataFrame) -> DataFrame:
    """Return each gap in the window table with its duration and the number of archived scores within it.

    Gaps are bucketed by clock hour, which turns the range join into an equi-join on the hour.
    """
    hours = F.sequence(period_number("gap_start", HOUR), period_number("gap_end", HOUR))
    gap_hours = materialize(
        find_window_gaps(windows).withColumn("hour", F.explode(hours))
    )
    event_time = F.col("event_time")
    event_counts = (
        filter_valid_event_time(scored)
        .groupBy(event_time)
        .count()
        .withColumn("hour", period_number(event_time, HOUR))
    )
    counts_in_gaps = event_counts.join(gap_hours, "hour").filter(
        (event_time >= F.col("gap_start")) & (event_time < F.col("gap_end"))
    )
    return (
        counts_in_gaps.unionByName(
            gap_hours.withColumn("count", F.lit(0)), allowMissingColumns=True
        )
        .withColumn(
            "gap_seconds",
            F.floor(micros_between("gap_start", "gap_end") / MICROS_PER_SECOND),
        )
        .groupBy("gap_start", "gap_end", "gap_seconds")
        .agg(F.sum("count").alias("scored_rows"))
    )
