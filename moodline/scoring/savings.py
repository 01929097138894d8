"""Reduce inference cost by reusing cached scores or scoring only a random sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_trusted
from moodline.functions.text import fingerprint
from moodline.functions.times import parse_time, utc_day
from moodline.models.interface import Model
from moodline.operators.inference import score_texts
from moodline.operators.records import is_scorable
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.joins import MAX_HOT_KEYS, salted_lookup_join
from moodline.plans.ranking import max_per_group, top_per_group
from moodline.plans.workspace import materialize


def build_score_cache(scored: DataFrame) -> DataFrame:
    """Return the latest trusted score of each exact text as `cached`, keyed by the text's fingerprint."""
    scores = scored.filter(F.col("text").isNotNull() & is_trusted("sentiment")).select(
        fingerprint("text").alias("text_key"),
        parse_time("processed_timestamp").alias("scored_at"),
        F.col("sentiment").alias("cached"),
    )
    return max_per_group(scores, ["text_key"], ["scored_at", "cached"]).drop(
        "scored_at"
    )


def score_with_cache(posts: DataFrame, scored: DataFrame, model: Model) -> DataFrame:
    """Add `sentiment` and `from_cache` to posts, calling the model once per distinct uncached text.

    The scores are materialized, so reusing the result triggers no further model calls.
    """
    keyed_posts = materialize(posts.withColumn("text_key", fingerprint("text")))
    texts = (
        keyed_posts.groupBy("text_key")
        .agg(F.any_value("text").alias("text"))
        .join(build_score_cache(scored), "text_key", "left")
    )
    from_cache = F.col("cached").isNotNull()
    scores = score_texts(texts, model, text=F.when(~from_cache, F.col("text"))).select(
        "text_key",
        F.coalesce("cached", "sentiment").alias("sentiment"),
        from_cache.alias("from_cache"),
    )
    return salted_lookup_join(keyed_posts, materialize(scores), ["text_key"]).drop(
        "text_key"
    )


def daily_sample(posts: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample up to `sample_size` rows per creation day without replacement, adding the day's `post_count`.

    Selects the rows with the smallest sample keys (`lot`). The keys are hash-based, so the sample depends
    on the seed and the data but not on partitioning. Only hashes are shuffled; the sampled texts come from
    a second scan.
    """
    key_columns = ["day", "row_key"]
    keyed_posts = filter_valid_event_time(
        posts.filter(is_scorable()), "timestamp"
    ).withColumns(
        {"day": utc_day("event_time"), "row_key": F.xxhash64("id", "timestamp", "text")}
    )
    distinct_rows = materialize(
        keyed_posts.groupBy(*key_columns).agg(F.count("*").alias("copies"))
    )
    candidates = distinct_rows.withColumn(
        "lot", F.explode(_smallest_sample_keys(sample_size, seed))
    )
    selected = top_per_group(candidates, ["day"], ["lot", "row_key"], sample_size)
    daily_counts = distinct_rows.groupBy("day").agg(F.sum("copies").alias("post_count"))
    draw_counts = selected.groupBy(*key_columns, "copies").agg(
        F.count("*").alias("draws")
    )
    sampled = materialize(draw_counts.join(daily_counts, "day"))
    hot_keys = [
        row.row_key for row in sampled.orderBy(F.desc("copies")).take(MAX_HOT_KEYS)
    ]
    return (
        salted_lookup_join(
            keyed_posts,
            sampled,
            key_columns,
            "inner",
            is_hot=F.col("row_key").isin(hot_keys),
        )
        .dropDuplicates(key_columns)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), "draws")))
        .select("day", "post_count", "id", "text")
    )


def estimate_daily_sentiment(
    posts: DataFrame, model: Model, budget: int = 200, seed: int = 0
) -> DataFrame:
    """Estimate each day's average sentiment using at most `budget` model calls per day.

    The scores are materialized, so reusing the result triggers no further model calls.
    """
    sample = daily_sample(posts, budget, seed)
    scored = materialize(
        score_texts(sample, model).select("day", "post_count", "sentiment")
    )
    return scored.groupBy("day", "post_count").agg(
        F.count("*").alias("sample_size"), F.avg("sentiment").alias("estimated_avg")
    )


def _smallest_sample_keys(sample_size: int, seed: int) -> Column:
    """Generate the smallest sample keys among a row's `copies`, since no others can be selected.

    The order statistics of n exponential variables have independent exponential gaps with rates n, n - 1,
    and so on (Renyi, 1953). A row with a billion duplicates therefore needs only `sample_size` draws, and
    each duplicate has the same selection probability as any other row.
    """

    def append_next_key(sample_keys: Column, index: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_key", index), 11) + 1
        ) / 2.0**53
        gap = -F.ln(uniform) / (F.col("copies") - index)
        return F.array_append(
            sample_keys, F.coalesce(F.get(sample_keys, index - 1), F.lit(0.0)) + gap
        )

    indexes = F.sequence(
        F.lit(0), F.least("copies", F.lit(sample_size)).cast("int") - 1
    )
    return F.aggregate(indexes, F.array().cast("array<double>"), append_next_key)
