"""Time series reports on archived scored posts. Each scans them once, pre-aggregating by minute or hour."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import has_multiple_values
from moodline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_number,
    period_start,
    utc_day,
    utc_hour,
    week_start,
)
from moodline.operators.windows import hourly_means, score_totals, filter_valid_scores
from moodline.plans.joins import scalar_aggregate
from moodline.plans.prefix import explode_trailing_steps, own

CANDIDATE_WINDOW_LENGTHS = (MINUTE, 5 * MINUTE, 15 * MINUTE, HOUR, DAY)


def rollup(scored_posts: DataFrame) -> DataFrame:
    """Return volume, polarity counts and average sentiment per hour, day and week (starting on Monday)."""
    score = F.col("sentiment")
    count_exprs = {
        "post_count": F.count("*"),
        "negative_count": F.count_if(score < 0),
        "zero_count": F.count_if(score == 0),
        "positive_count": F.count_if(score > 0),
    }
    hourly_totals = (
        filter_valid_scores(scored_posts)
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(score).alias("score_sum")
        )
        .withColumns({"day": period_start("hour", DAY), "week": week_start("hour")})
    )
    return (
        hourly_totals.unpivot(
            [*count_exprs, "score_sum"],
            ["hour", "day", "week"],
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            _pooled_mean().alias("avg_sentiment")
        )
    )


def moving_average(scored_posts: DataFrame, minutes: int = 60) -> DataFrame:
    """Return each minute's average and the trailing average over `minutes`, including for empty minutes."""
    minute_totals = score_totals(scored_posts, MINUTE, "minute_start")
    return (
        explode_trailing_steps(minute_totals, "minute_start", MINUTE, minutes - 1)
        .groupBy("minute_start")
        .agg(
            F.zeroifnull(own("post_count")).alias("post_count"),
            own(F.col("score_sum") / F.col("post_count")).alias("avg_sentiment"),
            F.sum("post_count").alias("trailing_count"),
            _pooled_mean().alias("trailing_avg"),
        )
    )


def detect_anomalies(
    scored_posts: DataFrame,
    lookback_hours: int = 24,
    min_baseline_hours: int = 12,
    threshold: float = 3.0,
) -> DataFrame:
    """Return hours whose mean has an absolute z-score >= `threshold` against the prior `lookback_hours`."""
    baseline = F.when(F.col("age") > 0, F.col("mean"))
    has_baseline = (F.count(baseline) >= min_baseline_hours) & has_multiple_values(
        baseline
    )
    deviation = F.col("avg_sentiment") - F.col("baseline_avg")
    return (
        explode_trailing_steps(
            hourly_means(scored_posts), "hour_start", HOUR, lookback_hours
        )
        .groupBy("hour_start")
        .agg(
            own("post_count").alias("post_count"),
            own("mean").alias("avg_sentiment"),
            F.avg(baseline).alias("baseline_avg"),
            F.when(has_baseline, F.stddev_samp(baseline)).alias("baseline_stddev"),
        )
        .withColumn("z_score", F.try_divide(deviation, "baseline_stddev"))
        .filter(F.abs("z_score") >= threshold)
    )


def weekly_seasonality(scored_posts: DataFrame) -> DataFrame:
    """Return volume, sentiment and `lift` over the overall mean by weekday (1 is Monday) and hour of day."""
    hourly = score_totals(scored_posts, HOUR, "hour")
    return (
        hourly.withColumns(
            {"weekday": F.weekday(utc_day("hour")) + 1, "hour_of_day": utc_hour("hour")}
        )
        .groupBy("weekday", "hour_of_day")
        .agg(
            F.sum("post_count").alias("post_count"),
            F.count("*").alias("day_count"),
            _pooled_mean().alias("avg_sentiment"),
        )
        .withColumn(
            "lift", F.col("avg_sentiment") - scalar_aggregate(hourly, _pooled_mean())
        )
    )


def length_tradeoff(
    scored_posts: DataFrame, lengths: Sequence[int] = CANDIDATE_WINDOW_LENGTHS
) -> DataFrame:
    """Return average volume, sparsity and sampling error for each window length in seconds.

    `empty_share` is the fraction of windows between the first and the last that have no posts.
    `standard_error` is the root mean square of the standard errors of the window means, over windows with at
    least two posts. Fluctuations smaller than this are mostly sampling noise.
    """
    grain_seconds = math.gcd(*lengths)
    score = F.col("sentiment")
    post_count = F.col("posts")
    window_index = F.col("window")
    window_totals = (
        filter_valid_scores(scored_posts)
        .groupBy(period_start("event_time", grain_seconds).alias("start"))
        .agg(
            F.count("*").alias("posts"),
            F.sum(score).alias("total"),
            F.sum(score * score).alias("squares"),
        )
        .withColumn("window_seconds", F.explode(F.lit(sorted(set(lengths)))))
        .groupBy(
            "window_seconds",
            period_number("start", F.col("window_seconds")).alias("window"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("posts", "total", "squares")))
    )
    squared_deviations = F.greatest(
        F.col("squares") - F.col("total") ** 2 / post_count, F.lit(0.0)
    )
    variance_of_mean = F.try_divide(squared_deviations / post_count, post_count - 1)
    return window_totals.groupBy("window_seconds").agg(
        F.count("*").alias("window_count"),
        (1 - F.count("*") / (F.max(window_index) - F.min(window_index) + 1)).alias(
            "empty_share"
        ),
        F.avg(post_count).alias("avg_posts"),
        F.sqrt(F.avg(variance_of_mean)).alias("standard_error"),
    )


def _pooled_mean() -> Column:
    """Return the mean across periods weighted by post count, rather than an unweighted mean of means."""
    return F.sum("score_sum") / F.sum("post_count")
