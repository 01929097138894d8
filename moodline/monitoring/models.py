"""Scoring model metrics: usage, failures, inter-model agreement and score consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import FALLBACK_SCORE, is_finite, has_multiple_values
from moodline.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_start,
)
from moodline.operators.replies import latest_scores, with_scores
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.joins import salted_lookup_join, prefiltered_by, with_share
from moodline.plans.prefix import with_prefix_aggregate
from moodline.plans.workspace import Scratch, materialize
from moodline.schemas import SCORED_SCHEMA
from moodline.session import session_settings


def compute_hourly_usage(replies: DataFrame) -> DataFrame:
    """Compute call, error and token counts, mean latency and peak calls per minute for each model and hour."""
    calls = replies.select(
        "call_id",
        "model_name",
        period_start("requested_at", MINUTE).alias("minute"),
        F.col("error_code").isNotNull().alias("failed"),
        F.zeroifnull("token_usage.prompt_tokens").alias("prompt_tokens"),
        F.zeroifnull("token_usage.completion_tokens").alias("completion_tokens"),
        (micros_between("requested_at", "completed_at") / MICROS_PER_SECOND).alias(
            "seconds"
        ),
    ).distinct()
    minute_totals = calls.groupBy("model_name", "minute").agg(
        F.count("*").alias("call_count"),
        F.count_if("failed").alias("error_count"),
        F.count("seconds").alias("completed"),
        *(
            F.sum(name).alias(name)
            for name in ("prompt_tokens", "completion_tokens", "seconds")
        ),
    )
    sum_cols = ("call_count", "error_count", "prompt_tokens", "completion_tokens")
    return minute_totals.groupBy(
        "model_name", period_start("minute", HOUR).alias("hour_start")
    ).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.try_divide(F.sum("seconds"), F.sum("completed")).alias("avg_seconds"),
        F.max("call_count").alias("peak_calls_per_minute"),
    )


def compute_fallback_bias(replies: DataFrame) -> DataFrame:
    """Compute how much each model's mean score shifts when unusable answers count as 0.0 instead of being excluded."""
    calls = with_scores(replies).select("call_id", "model_name", "score").distinct()
    return (
        calls.groupBy("model_name")
        .agg(
            F.count("*").alias("call_count"),
            F.count("score").alias("usable_count"),
            F.count_if(F.col("score") == 0).alias("true_zero_count"),
            F.avg(F.coalesce("score", F.lit(FALLBACK_SCORE))).alias(
                "avg_with_fallback"
            ),
            F.avg("score").alias("avg_usable"),
        )
        .withColumn("bias", F.col("avg_with_fallback") - F.col("avg_usable"))
    )


def summarize_unparsable_answers(replies: DataFrame) -> DataFrame:
    """Count non-numeric answers by model and `shape` to show which formats the prompt should prevent.

    The shape masks each run of digits as "9" and each run of words as "a", so "7/10" and "3/5" both become
    "9/9". `share` is relative to all of the model's answers, and `example` is the lexicographically
    smallest answer with that shape.
    """
    digits_masked = F.regexp_replace("answer", r"\p{Nd}+", "9")
    shape = F.regexp_replace(digits_masked, r"\p{L}++(?: \p{L}++)*+", "a")
    return (
        with_scores(replies)
        .filter(F.col("answer").isNotNull())
        .select(
            "call_id",
            "model_name",
            F.when(F.col("score").isNull(), F.col("answer")).alias("answer"),
        )
        .distinct()
        # Keep usable answers under a null shape so that they count toward the denominator of `share`.
        .groupBy("model_name", shape.alias("shape"))
        .agg(F.count("*").alias("call_count"), F.min("answer").alias("example"))
        .transform(with_share, "call_count", "model_name")
        .filter(F.col("shape").isNotNull())
    )


def summarize_retry_outcomes(replies: DataFrame) -> DataFrame:
    """Count posts per model by number of `attempts` and whether they were eventually `answered`.

    This shows whether another retry is worthwhile. `surplus_calls` counts calls made after the first usable
    one. Each call is compared with its post's first usable call, which avoids sorting heavily retried posts.
    """
    key_cols = ["model_name", "post_id"]
    calls = materialize(
        with_scores(replies.filter(F.col("post_id").isNotNull()))
        .select(
            *key_cols,
            "requested_at",
            "call_id",
            F.col("score").isNotNull().alias("usable"),
        )
        .distinct()
    )
    call_order = F.struct("requested_at", "call_id")
    first_usable = (
        calls.filter("usable")
        .groupBy(*key_cols)
        .agg(F.min(call_order).alias("first_usable"))
    )
    surplus_count = F.count_if(call_order > F.col("first_usable"))
    return (
        salted_lookup_join(calls, first_usable, key_cols)
        .groupBy(*key_cols)
        .agg(
            (F.count("*") - surplus_count).alias("attempts"),
            F.bool_or("usable").alias("answered"),
            surplus_count.alias("surplus_calls"),
        )
        .groupBy("model_name", "attempts", "answered")
        .agg(
            F.count("*").alias("post_count"),
            F.sum("surplus_calls").alias("surplus_calls"),
        )
    )


def compute_model_agreement(replies: DataFrame) -> DataFrame:
    """Compare the latest usable scores of each pair of models on the posts that both scored.

    Calls are first deduplicated to one per model and post, so the number of pairs per post is bounded by
    the number of models, regardless of retries.
    """
    remaining_scores = F.slice("scores", F.col("place") + 2, F.size("scores"))
    a, b = F.col("a.score"), F.col("b.score")
    pearson = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        latest_scores(with_scores(replies))
        .groupBy("post_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "score"))).alias(
                "scores"
            )
        )
        .select("scores", F.posexplode("scores").alias("place", "a"))
        .withColumn("b", F.explode(remaining_scores))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.count("*").alias("post_count"),
            F.avg(a - b).alias("mean_difference"),
            F.avg(F.abs(a - b)).alias("mean_abs_difference"),
            F.avg((F.signum(a) == F.signum(b)).cast("int")).alias("same_sign_share"),
            F.when(has_multiple_values(a) & has_multiple_values(b), pearson).alias(
                "correlation"
            ),
        )
    )


def compute_consistency_by_text(scored: DataFrame) -> DataFrame:
    """Compute score statistics for each exact text scored at least twice. Duplicate rows count once.

    A text whose hash occurs only once cannot qualify, so hashes are counted first and those rows are filtered
    out at the scan. The remaining rows are grouped by full text, so hash collisions do not merge texts.
    """
    valid_scores = scored.filter(
        F.col("text").isNotNull() & is_finite("sentiment")
    ).select(*SCORED_SCHEMA.names)
    text_stats = (
        valid_scores.distinct()
        .groupBy("text")
        .agg(
            F.count("*").alias("scoring_count"),
            F.min("sentiment").alias("min_sentiment"),
            F.max("sentiment").alias("max_sentiment"),
            F.avg("sentiment").alias("avg_sentiment"),
            F.when(has_multiple_values("sentiment"), F.stddev_samp("sentiment"))
            .otherwise(0.0)
            .alias("stddev_sentiment"),
        )
        .filter(F.col("scoring_count") >= 2)
        .withColumn(
            "sign_flips", (F.col("min_sentiment") < 0) & (F.col("max_sentiment") > 0)
        )
    )
    text_hash = F.xxhash64("text")
    with Scratch() as scratch:
        # Disable AQE partition coalescing: hashes are small in the shuffle but large in a task's hash table.
        with session_settings(
            scored.sparkSession,
            {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
        ):
            hash_counts = scratch.keep(
                valid_scores.groupBy(text_hash.alias("text_hash")).count()
            )
        repeated_hashes = hash_counts.filter(F.col("count") > 1)
        # The join's runtime filter is pushed down to the scan. The join itself runs after the aggregation,
        # where even a hot text is a single row.
        with prefiltered_by(repeated_hashes):
            joined = text_stats.join(
                repeated_hashes.hint("shuffle_hash"),
                text_hash == F.col("text_hash"),
                "left_semi",
            )
            return materialize(joined)


def get_score_revisions(scored: DataFrame) -> DataFrame:
    """Return each change to a post's finite score, with the new and previous scores and their timestamps.

    Timestamp ties resolve to the highest score. A row's predecessor is the largest preceding (id, time) in
    the whole table, so a global running maximum replaces a window partitioned by id. This distributes
    heavily rescored posts across tasks.
    """
    valid_scores = scored.filter(F.col("id").isNotNull() & is_finite("sentiment"))
    revised_ids = (
        valid_scores.groupBy("id")
        .agg(has_multiple_values("sentiment").alias("revised"))
        .filter("revised")
        .select("id")
    )
    score_history = materialize(
        filter_valid_event_time(
            salted_lookup_join(valid_scores, revised_ids, ["id"], "left_semi")
        )
        .groupBy("id", "event_time")
        .agg(F.max("sentiment").alias("sentiment"))
    )
    return (
        with_prefix_aggregate(
            score_history,
            "previous",
            F.max,
            F.struct(*score_history.columns),
            ["id", "event_time"],
        )
        .filter(
            (F.col("previous.id") == F.col("id"))
            & (F.col("previous.sentiment") != F.col("sentiment"))
        )
        .select(
            "id",
            F.col("event_time").alias("scored_at"),
            "sentiment",
            F.col("previous.event_time").alias("previous_scored_at"),
            F.col("previous.sentiment").alias("previous_sentiment"),
        )
    )
