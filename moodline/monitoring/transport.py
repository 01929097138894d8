"""Stream transport metrics: shard throughput and duplicate sends from producers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import fingerprint
from moodline.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
)
from moodline.plans.joins import salted_lookup_join, scalar_aggregate
from moodline.plans.workspace import materialize

CANDIDATE_DEDUP_TTLS = (10, MINUTE, 10 * MINUTE, HOUR, DAY)


def peak_load(envelopes: DataFrame) -> DataFrame:
    """Compute peak records and bytes per second and the most frequent partition key for each shard and hour.

    Shard limits apply per second, so hourly totals hide throttling. Adding shards only helps when
    `top_key_share` is small, since a key always maps to a single shard. Payloads are not parsed.
    """
    group_cols = ["shard_id", "hour_start"]
    record_count = F.col("records")
    is_second = F.col("is_second")
    top_key = F.min(
        F.when(~is_second, F.struct((-record_count).alias("order"), "partition_key"))
    )
    return (
        envelopes.withColumns(
            {
                "hour_start": period_start("arrival_ts", HOUR),
                "second": F.unix_seconds("arrival_ts"),
            }
        )
        .groupingSets(
            [[*group_cols, "second"], [*group_cols, "partition_key"]],
            *group_cols,
            "second",
            "partition_key"
        )
        .agg(
            (F.grouping("second") == 0).alias("is_second"),
            F.count("*").alias("records"),
            F.sum(F.zeroifnull(F.octet_length("data"))).alias("bytes"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(is_second, record_count)).alias("record_count"),
            F.max(F.when(is_second, record_count)).alias("peak_records_per_second"),
            F.max(F.when(is_second, F.col("bytes"))).alias("peak_bytes_per_second"),
            top_key["partition_key"].alias("top_key"),
            (
                F.max(F.when(~is_second, record_count))
                / F.sum(F.when(is_second, record_count))
            ).alias("top_key_share"),
        )
    )


def resend_coverage(
    envelopes: DataFrame, dedup_ttls: Sequence[int] = CANDIDATE_DEDUP_TTLS
) -> DataFrame:
    """Count the resent records that a consumer would catch with each deduplication TTL, given in seconds.

    A resend has the same partition key and payload bytes as an earlier record. Its delay is measured from
    the first arrival, not from the previous duplicate.
    """
    keyed_payload = F.concat(
        fingerprint(F.coalesce("partition_key", F.lit(""))), "data"
    )
    non_empty = envelopes.filter(F.octet_length("data") > 0)
    records = materialize(
        non_empty.select(fingerprint(keyed_payload).alias("digest"), "arrival_ts")
    )
    duplicate_digests = materialize(
        records.groupBy("digest")
        .agg(F.min("arrival_ts").alias("first_arrival"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    delay_micros = micros_between("first_arrival", "arrival_ts")
    ttl_counts = [
        F.struct(
            F.lit(ttl).alias("memory_seconds"),
            F.count_if(delay_micros <= ttl * MICROS_PER_SECOND).alias("in_time"),
        )
        for ttl in dedup_ttls
    ]
    original_count = scalar_aggregate(duplicate_digests, F.count("*"))
    return (
        salted_lookup_join(records, duplicate_digests, ["digest"], "inner")
        .agg(F.count("*").alias("copies"), F.array(*ttl_counts).alias("outcomes"))
        .select("copies", F.inline("outcomes"))
        .select(
            "memory_seconds",
            (F.col("copies") - original_count).alias("resend_count"),
            (F.col("in_time") - original_count).alias("caught_count"),
        )
        .withColumn("caught_share", F.try_divide("caught_count", "resend_count"))
    )
