"""The learning jobs run over a data set. Models are saved in a new folder under `spark.checkpoint.dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.functions.times import instant
from moodline.learning import calibration, distill, forecast, topics
from moodline.operators.records import decode_records
from moodline.operators.windows import filter_valid_event_time
from moodline.plans.workspace import checkpointed, materialize, new_run_folder
from moodline.schemas import SCORED_SCHEMA
from moodline.sources.dataset import load_table, table_as_stream_source
from moodline.sources.streams import Stream, read_retained
from moodline.streaming.runner import await_all

# Posts scored at or after this timestamp are held out as the test set.
TEST_SPLIT_START = "2024-03-09 00:00:00"


def distill_sentiment_model(
    spark: SparkSession, data_dir: str, test_from: str = TEST_SPLIT_START
) -> DataFrame:
    """Train the distilled model on earlier scores and return the test posts with their `predicted` scores."""
    posts = filter_valid_event_time(
        distill.select_training_posts(load_table(spark, data_dir, "scored_posts"))
    )
    is_test = F.col("event_time") >= instant(test_from)
    scorer = distill.train_scorer(
        posts.filter(~is_test), f"{new_run_folder(spark)}/scorer"
    )
    return scorer.transform(posts.filter(is_test).select("id", "text", "sentiment"))


def score_stream_with_distilled_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the distilled model on the archive, score the raw stream and return the scored records."""
    run_dir = new_run_folder(spark)
    posts = distill.select_training_posts(load_table(spark, data_dir, "scored_posts"))
    scorer = distill.train_scorer(posts, f"{run_dir}/scorer")
    source = table_as_stream_source(data_dir, "raw_stream")
    sink = Stream(f"{run_dir}/scored_stream")
    await_all(*distill.start_distilled_scorer(spark, scorer, source, sink, run_dir))
    return decode_records(read_retained(spark, sink), SCORED_SCHEMA).select(
        "sequence_number", *SCORED_SCHEMA.names
    )


def calibrate_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the linear calibration from each candidate model's scores to the production scale."""
    replies = load_table(spark, data_dir, "model_replies")
    score_pairs = calibration.build_score_pairs(
        replies, load_table(spark, data_dir, "scored_posts")
    )
    return materialize(
        calibration.fit_calibrations(score_pairs),
        f"{new_run_folder(spark)}/calibrations",
    )


def calibrated_consensus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the candidate models and return one ensemble score per post."""
    calibrations = calibrate_model_scores(spark, data_dir)
    return calibration.consensus(
        load_table(spark, data_dir, "model_replies"), calibrations
    )


def forecast_hourly_sentiment(
    spark: SparkSession, data_dir: str, test_from: str = TEST_SPLIT_START
) -> DataFrame:
    """Backtest the forecaster, returning the actual mean and one-hour-ahead forecast for each test hour."""
    features = forecast.build_hourly_features(
        load_table(spark, data_dir, "scored_posts")
    )
    labeled_hours = checkpointed(features.filter(F.col("actual").isNotNull()))
    is_test = F.col("hour_start") >= instant(test_from)
    forecaster = forecast.train_forecaster(
        labeled_hours.filter(~is_test), f"{new_run_folder(spark)}/forecaster"
    )
    return forecaster.transform(labeled_hours.filter(is_test)).select(
        "hour_start", "actual", "forecast"
    )


def discover_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run unsupervised topic discovery on posts and return each topic's daily volume and sentiment."""
    scored_posts = load_table(spark, data_dir, "scored_posts")
    return topics.compute_topic_trend(scored_posts, topics.learn_topics(scored_posts))
