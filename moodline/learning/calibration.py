"""Linear calibration of candidate models to the production scale, so switching models does not shift scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.functions.scores import is_on_scale, is_trusted, has_multiple_values
from moodline.operators.replies import latest_scores, with_scores
from moodline.plans.joins import salted_lookup_join

# Lower bound on the RMSE used for weighting, so a perfect fit still has a finite weight.
MIN_ERROR = 0.25


def candidate_scores(replies: DataFrame) -> DataFrame:
    """Return the latest in-range `score` for each model and post."""
    return latest_scores(with_scores(replies).filter(is_on_scale("score")))


def build_score_pairs(replies: DataFrame, scored_posts: DataFrame) -> DataFrame:
    """Join each candidate score to its post's mean trusted production score, `in_service`."""
    production_scores = (
        scored_posts.filter(is_trusted("sentiment"))
        .groupBy(F.col("id").alias("post_id"))
        .agg(F.avg("sentiment").alias("in_service"))
    )
    return candidate_scores(replies).join(production_scores, "post_id")


def fit_calibrations(score_pairs: DataFrame) -> DataFrame:
    """Fit a least-squares line per model. The coefficients and RMSE are null if its scores are constant."""
    x, y = F.col("score"), F.col("in_service")
    slope = F.when(
        has_multiple_values(x), F.try_divide(F.covar_pop(x, y), F.var_pop(x))
    )
    residual_variance = F.var_pop(y) - slope * F.covar_pop(x, y)
    return score_pairs.groupBy("model_name").agg(
        F.count("*").alias("post_count"),
        slope.alias("slope"),
        (F.avg(y) - slope * F.avg(x)).alias("intercept"),
        # Floating-point error can make the residual variance of a perfect fit slightly negative.
        F.when(residual_variance < 0, 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )


def consensus(replies: DataFrame, calibrations: DataFrame) -> DataFrame:
    """Compute an ensemble score per post on the production scale, using all calibrated candidate models.

    Each model is weighted by the inverse of its mean squared error. `spread` is the range of the calibrated
    scores, which identifies posts that need manual labeling.
    """
    valid_calibrations = calibrations.filter(F.col("slope").isNotNull())
    # There are only a few models, so every join key is a hot key.
    scores = salted_lookup_join(
        candidate_scores(replies),
        valid_calibrations,
        ["model_name"],
        "inner",
        is_hot=F.lit(True),
    )
    calibrated = F.col("slope") * F.col("score") + F.col("intercept")
    weight = 1 / F.greatest("rmse", F.lit(MIN_ERROR)) ** 2
    return scores.groupBy("post_id").agg(
        F.count("*").alias("model_count"),
        (F.sum(weight * calibrated) / F.sum(weight)).alias("consensus"),
        (F.max(calibrated) - F.min(calibrated)).alias("spread"),
    )
