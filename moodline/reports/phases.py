"""Change point detection on the hourly sentiment series using binary segmentation."""

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.operators.windows import hourly_means
from moodline.plans.prefix import with_series_prefix_aggregate
from moodline.plans.workspace import checkpointed

# Round gains before comparing them so that floating-point error cannot break ties or split a constant series.
_GAIN_DECIMALS = 9


class _ChangePoint(NamedTuple):
    """A segment boundary, defined by the count and sum of the preceding values."""

    position: int
    total: float


def segment_by_change_points(
    scored_posts: DataFrame, max_segments: int = 8, min_hours: int = 6
) -> DataFrame:
    """Segment the hourly means by repeatedly choosing the split that most reduces the squared error.

    Prefix sums let each row compute the gain of splitting just before it, so each iteration is one small
    parallel top-1 query, and only the selected splits are collected to the driver.
    """
    hours = checkpointed(hourly_means(scored_posts))
    with_position = with_series_prefix_aggregate(
        hours, "position", F.sum, F.lit(1), "hour_start"
    )
    with_prefix_sum = with_series_prefix_aggregate(
        with_position, "total", F.sum, "mean", "hour_start"
    )
    series = checkpointed(with_prefix_sum.fillna(0, ["position", "total"]))

    cuts = [
        _ChangePoint(0, 0.0),
        _ChangePoint(*hours.agg(F.count("*"), F.zeroifnull(F.sum("mean"))).first()),
    ]
    while len(cuts) <= max_segments and (
        best_split := _find_best_split(series, cuts, min_hours)
    ):
        cuts = sorted([*cuts, best_split])

    boundary_flags = [
        (F.col("position") >= boundary.position).cast("int") for boundary in cuts[:-1]
    ]
    return series.groupBy(sum(boundary_flags).alias("segment")).agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        F.count("*").alias("hour_count"),
        F.avg("mean").alias("level"),
    )


def _find_best_split(
    series: DataFrame, cuts: list[_ChangePoint], min_hours: int
) -> _ChangePoint | None:
    gain = F.coalesce(
        *(_split_gain(start, end, min_hours) for start, end in pairwise(cuts))
    )
    candidates = series.withColumn("gain", F.round(gain, _GAIN_DECIMALS)).filter(
        F.col("gain") > 0
    )
    best_row = candidates.orderBy(F.desc("gain"), "position").first()
    return best_row and _ChangePoint(best_row.position, best_row.total)


def _split_gain(start: _ChangePoint, end: _ChangePoint, min_hours: int) -> Column:
    """Return the squared error reduction from splitting before a row; null if a side is under `min_hours`."""
    n_left = F.col("position") - start.position
    n_right = end.position - F.col("position")
    diff = (F.col("total") - start.total) / n_left - (
        end.total - F.col("total")
    ) / n_right
    return F.when(
        F.least(n_left, n_right) >= min_hours,
        diff * diff * n_left * n_right / (n_left + n_right),
    )
