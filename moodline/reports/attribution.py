"""Attribution of changes in average sentiment to hashtags and duplicate texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.text import fingerprint, hashtags
from moodline.functions.times import HOUR, period_start, utc_day
from moodline.operators.windows import filter_valid_scores
from moodline.plans.columns import with_once
from moodline.plans.joins import salted_lookup_join
from moodline.plans.ranking import top_per_group
from moodline.plans.workspace import materialize

# Placeholder for posts without a hashtag. Real hashtags cannot contain parentheses.
UNTAGGED = "(none)"

# Round contributions before ranking so that floating-point error does not break ties.
_RANK_DECIMALS = 9


def hashtag_contributions(scored_posts: DataFrame) -> DataFrame:
    """Decompose the day-over-day change in average sentiment, `day_shift`, into a `contribution` per hashtag.

    A post's weight is split equally among its hashtags, so a day's contributions sum to `day_shift`. A
    hashtag contributes when its sentiment changes, or when its share changes while its sentiment differs
    from the previous day's average. Days that follow a day without posts are omitted.
    """
    hashtag_totals = materialize(_hashtag_totals_with_previous_day(scored_posts))
    daily_stats = (
        hashtag_totals.groupBy("day")
        .agg(
            F.sum("weight").alias("day_weight"),
            F.sum("previous_weight").alias("previous_day_weight"),
            F.try_divide(F.sum("total"), F.sum("weight")).alias("day_avg"),
            F.try_divide(F.sum("previous_total"), F.sum("previous_weight")).alias(
                "baseline"
            ),
        )
        .dropna()
    )

    def weighted_deviation(
        total_col: str, weight_col: str, day_weight_col: str
    ) -> Column:
        return (F.col(total_col) - F.col(weight_col) * F.col("baseline")) / F.col(
            day_weight_col
        )

    current_deviation = weighted_deviation("total", "weight", "day_weight")
    previous_deviation = weighted_deviation(
        "previous_total", "previous_weight", "previous_day_weight"
    )
    return salted_lookup_join(hashtag_totals, daily_stats, ["day"], "inner").select(
        "day",
        "hashtag",
        (F.col("weight") / F.col("day_weight")).alias("share"),
        (F.col("previous_weight") / F.col("previous_day_weight")).alias(
            "previous_share"
        ),
        F.try_divide("total", "weight").alias("avg_sentiment"),
        F.try_divide("previous_total", "previous_weight").alias("previous_avg"),
        (current_deviation - previous_deviation).alias("contribution"),
        (F.col("day_avg") - F.col("baseline")).alias("day_shift"),
    )


def main_contributors(scored_posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top `k` hashtags by absolute contribution to the change in average sentiment."""
    contributions = hashtag_contributions(scored_posts)
    magnitude = F.round(F.abs("contribution"), _RANK_DECIMALS)
    ranked = top_per_group(contributions, ["day"], [magnitude.desc(), "hashtag"], k)
    return ranked.select("day", "rank", *contributions.drop("day").columns)


def duplicate_text_impact(
    scored_posts: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compare each window's average sentiment over all posts with its average over distinct texts.

    A large `copy_bias` together with a large `top_text_share` means that a single text, such as a campaign
    or the writer's fallback, is skewing the trend. Fingerprints are shuffled instead of full texts.
    """
    copy_count = F.col("copies")
    score_sum = F.col("total")
    return (
        filter_valid_scores(scored_posts.filter(F.col("text").isNotNull()))
        .groupBy(
            period_start("event_time", window_seconds).alias("window_start"),
            fingerprint("text"),
        )
        .agg(F.count("*").alias("copies"), F.sum("sentiment").alias("total"))
        .groupBy("window_start")
        .agg(
            F.sum(copy_count).alias("post_count"),
            F.count("*").alias("text_count"),
            (F.max(copy_count) / F.sum(copy_count)).alias("top_text_share"),
            (F.sum(score_sum) / F.sum(copy_count)).alias("avg_sentiment"),
            F.avg(score_sum / copy_count).alias("avg_per_text"),
        )
        .withColumn("copy_bias", F.col("avg_sentiment") - F.col("avg_per_text"))
    )


def _hashtag_totals_with_previous_day(scored_posts: DataFrame) -> DataFrame:
    """Return post `weight` and weighted score `total` per day and hashtag, with the previous day's values."""
    tag_weight = 1 / F.greatest(F.size("tags"), F.lit(1))
    daily_totals = (
        with_once(filter_valid_scores(scored_posts), "tags", hashtags("text"))
        .select(
            utc_day("event_time").alias("day"),
            tag_weight.alias("part"),
            "sentiment",
            "tags",
        )
        .withColumn("hashtag", F.explode_outer("tags"))
        .groupBy("day", F.coalesce("hashtag", F.lit(UNTAGGED)).alias("hashtag"))
        .agg(
            F.sum("part").alias("weight"),
            F.sum(F.col("part") * F.col("sentiment")).alias("total"),
        )
    )

    def sum_at_lag(lag_days: int, col_name: str) -> Column:
        return F.sum(F.when(F.col("age") == lag_days, F.col(col_name)).otherwise(0.0))

    return (
        daily_totals.withColumn("age", F.explode(F.lit([0, 1])))
        .groupBy(F.date_add("day", "age").alias("day"), "hashtag")
        .agg(
            sum_at_lag(0, "weight").alias("weight"),
            sum_at_lag(0, "total").alias("total"),
            sum_at_lag(1, "weight").alias("previous_weight"),
            sum_at_lag(1, "total").alias("previous_total"),
        )
    )
