"""Data quality checks for problems the averages do not catch: schema drift, invalid scores and generation outages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moodline.functions.scores import (
    MAX_SCORE,
    MIN_SCORE,
    is_finite,
    is_on_scale,
    is_trusted,
    polarity,
)
from moodline.functions.text import fingerprint, opening
from moodline.functions.times import (
    MINUTE,
    format_day,
    parse_time,
    period_number,
    period_start,
    shift,
    utc_day,
)
from moodline.operators.inference import FALLBACK_TEXT
from moodline.operators.records import explode_fields, is_scorable
from moodline.operators.windows import filter_valid_event_time, filter_valid_scores
from moodline.plans.columns import with_once
from moodline.plans.joins import scalar_aggregate
from moodline.plans.prefix import with_series_prefix_aggregate
from moodline.plans.ranking import top_per_group
from moodline.plans.workspace import checkpointed


def profile_payload_fields(
    envelopes: DataFrame, expected_schema: StructType
) -> DataFrame:
    """Return the record count and first and last arrival time for each top-level field name and JSON type."""
    return (
        explode_fields(envelopes)
        .groupBy(
            "field_name",
            "json_type",
            F.col("field_name").isin(expected_schema.names).alias("declared"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("arrival_ts").alias("first_seen"),
            F.max("arrival_ts").alias("last_seen"),
        )
    )


def daily_score_quality(scored: DataFrame) -> DataFrame:
    """Count scores by category, missing fields and duplicate ids per scoring day ("unknown" if unparsable)."""
    score = F.col("sentiment")
    day = F.coalesce(format_day(parse_time("processed_timestamp")), F.lit("unknown"))
    return scored.groupBy(day.alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_if(score.isNull()).alias("null_scores"),
        F.count_if(~is_finite(score)).alias("non_finite_scores"),
        F.count_if(is_finite(score) & ~is_on_scale(score)).alias("off_scale_scores"),
        F.count_if(score == 0).alias("zero_scores"),
        F.count_if(is_trusted(score)).alias("other_scores"),
        F.count_if(F.col("id").isNull()).alias("missing_ids"),
        F.count_if(F.col("text").isNull()).alias("missing_texts"),
        (F.count("id") - F.count_distinct("id")).alias("surplus_rows"),
    )


def distribution_drift(scored: DataFrame) -> DataFrame:
    """Compute each day's score histogram (bucket width 1) and its total variation distance from all prior days."""
    min_bucket = int(MIN_SCORE)
    max_bucket = int(MAX_SCORE) - 1
    bucket = F.least(F.floor("sentiment"), F.lit(max_bucket))
    bucket_counts = F.array(
        *(F.count_if(F.col("bucket") == b) for b in range(min_bucket, max_bucket + 1))
    )
    histograms = (
        filter_valid_event_time(scored.filter(is_on_scale("sentiment")))
        .select(utc_day("event_time").alias("day"), bucket.alias("bucket"))
        .groupBy("day")
        .agg(bucket_counts.alias("counts"))
        .select("day", F.posexplode("counts").alias("place", "post_count"))
    )
    prior_days_window = (
        Window.partitionBy("place")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    day_window = Window.partitionBy("day")
    return (
        histograms.withColumn("earlier", F.sum("post_count").over(prior_days_window))
        .select(
            "day",
            (F.col("place") + min_bucket).alias("bucket"),
            "post_count",
            (F.col("post_count") / F.sum("post_count").over(day_window)).alias("share"),
            (F.col("earlier") / F.sum("earlier").over(day_window)).alias(
                "earlier_share"
            ),
        )
        .withColumn(
            "day_distance",
            F.sum(F.abs(F.col("share") - F.col("earlier_share"))).over(day_window) / 2,
        )
    )


def spot_check_sample(scored: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` distinct scored posts per day and polarity for manual review.

    Candidates are ranked by a seeded row hash, so the sample is independent of input order and partitioning.
    """
    strata_cols = ["day", "polarity"]
    post_cols = ["id", "text", "sentiment"]
    candidates = (
        filter_valid_scores(scored.filter(is_scorable()))
        .select(
            utc_day("event_time").alias("day"),
            polarity("sentiment").alias("polarity"),
            *post_cols
        )
        .distinct()
    )
    strata_sizes = candidates.groupBy(*strata_cols).agg(
        F.count("*").alias("stratum_size")
    )
    sampled = top_per_group(
        candidates,
        strata_cols,
        [F.xxhash64(F.lit(seed), "day", *post_cols), *post_cols],
        size,
    )
    return sampled.join(strata_sizes, strata_cols).select(
        *strata_cols, "stratum_size", *post_cols
    )


def detect_generation_outages(
    raw: DataFrame, window_seconds: int = 10 * MINUTE, fallback: str = FALLBACK_TEXT
) -> DataFrame:
    """Find runs of consecutive windows in which more than half of the posts are the fallback text."""
    outage_windows = checkpointed(
        filter_valid_event_time(raw, "timestamp")
        .groupBy(period_start("event_time", window_seconds).alias("start"))
        .agg(
            F.count("*").alias("posts"),
            F.count_if(F.col("text") == fallback).alias("fallbacks"),
        )
        .filter(F.col("fallbacks") * 2 > F.col("posts"))
    )
    # Gaps and islands: the window number minus the count of prior outage windows is constant within a run.
    numbered_windows = with_series_prefix_aggregate(
        outage_windows, "down_before", F.sum, F.lit(1), "start"
    )
    return (
        numbered_windows.groupBy(
            (
                period_number("start", window_seconds) - F.zeroifnull("down_before")
            ).alias("run")
        )
        .agg(
            F.min("start").alias("outage_start"),
            shift(F.max("start"), window_seconds).alias("outage_end"),
            F.sum("posts").alias("post_count"),
            F.sum("fallbacks").alias("fallback_count"),
        )
        .drop("run")
    )


def find_common_prefixes(
    raw: DataFrame, num_words: int = 3, fallback: str = FALLBACK_TEXT
) -> DataFrame:
    """Find prefixes of `num_words` words that occur in at least two generated posts.

    `share` is relative to all non-fallback posts with at least that many words.
    """
    posts_with_prefix = with_once(
        raw.filter(F.col("text") != fallback), "opening", opening("text", num_words)
    )
    prefix_counts = (
        posts_with_prefix.filter(F.col("opening") != "")
        .groupBy("opening", fingerprint("text"))
        .count()
        .groupBy("opening")
        .agg(F.sum("count").alias("post_count"), F.count("*").alias("text_count"))
    )
    share = F.col("post_count") / scalar_aggregate(prefix_counts, F.sum("post_count"))
    return prefix_counts.filter(F.col("post_count") >= 2).withColumn("share", share)
