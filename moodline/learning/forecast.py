"""One-hour-ahead forecasting of average sentiment from lag and time-of-day features."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions.times import HOUR, utc_hour
from moodline.operators.windows import hourly_means
from moodline.plans.prefix import explode_trailing_steps, own

_HISTORY_FEATURES = ["last", "median_of_3", "median_of_5", "mean_of_24"]
_TIME_OF_DAY_FEATURES = ["clock_sin", "clock_cos"]


def build_hourly_features(scored_posts: DataFrame) -> DataFrame:
    """Return each hour's `actual` mean (null if it has no posts yet) and features from strictly earlier hours.

    Short rolling medians are robust to spikes of an hour or two, while the last value responds immediately
    to a real level shift.
    """
    age = F.col("age")

    def value_in_lookback(hours: int) -> Column:
        return F.when(age.between(1, hours), F.col("mean"))

    last_value = F.min_by("mean", F.when(age > 0, age))
    hour_angle = utc_hour("hour_start") * (math.tau / 24)
    return (
        explode_trailing_steps(hourly_means(scored_posts), "hour_start", HOUR, 24)
        .groupBy("hour_start")
        .agg(
            own("mean").alias("actual"),
            last_value.alias("last"),
            F.coalesce(F.median(value_in_lookback(3)), last_value).alias("median_of_3"),
            F.coalesce(F.median(value_in_lookback(5)), last_value).alias("median_of_5"),
            F.avg(value_in_lookback(24)).alias("mean_of_24"),
        )
        .withColumns({"clock_sin": F.sin(hour_angle), "clock_cos": F.cos(hour_angle)})
    )


def train_forecaster(
    hourly_features: DataFrame, path: str, l2_penalty: float = 0.01
) -> PipelineModel:
    """Fit on hours with an `actual`, save to `path` (which must not exist) and return a model that adds `forecast`.

    If the previous 24 hours have no data, the history features are imputed with their training means.
    """
    if hourly_features.filter(F.col("last").isNotNull()).isEmpty():
        raise ValueError(
            "Training needs at least two hours with scores within a day of each other."
        )
    stages = [
        Imputer(inputCols=_HISTORY_FEATURES, outputCols=_HISTORY_FEATURES),
        VectorAssembler(
            inputCols=[*_HISTORY_FEATURES, *_TIME_OF_DAY_FEATURES], outputCol="features"
        ),
        LinearRegression(
            labelCol="actual",
            predictionCol="forecast",
            solver="normal",
            regParam=l2_penalty,
        ),
    ]
    forecaster = Pipeline(stages=stages).fit(hourly_features)
    forecaster.save(path)
    return forecaster
