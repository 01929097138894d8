"""Entry points that run the dashboard reports on a dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from moodline.operators.windows import parse_windows
from moodline.plans.workspace import materialize, new_run_folder
from moodline.reports import attribution, content, phases, series, themes, trend
from moodline.sources.dataset import load_table
from moodline.sources.tables import scan_window_aggregates, write_date_partitioned

WATCH_LIST = ("price", "wallet", "café", "hash rate", "network fee")


def sentiment_trend(
    spark: SparkSession,
    data_dir: str,
    start: trend.TimeBound = None,
    end: trend.TimeBound = None,
    trust_folders: bool = False,
) -> DataFrame:
    """Return the sentiment time series, read from the window table stored as date-partitioned JSON.

    With `trust_folders`, date partitions outside the range are pruned.
    """
    path = new_run_folder(spark)
    write_date_partitioned(load_table(spark, data_dir, "stored_windows"), path)
    return trend.sentiment_trend(
        scan_window_aggregates(spark, path), start, end, trust_folders
    )


def sentiment_trend_for_range(
    spark: SparkSession,
    data_dir: str,
    start: trend.TimeBound = "2024-02-20 12:00:00",
    end: trend.TimeBound = "2024-02-27 12:00:00",
    trust_folders: bool = False,
) -> DataFrame:
    """Return the hourly sentiment series for a time range, using only the stored window aggregates."""
    windows = parse_windows(load_table(spark, data_dir, "stored_windows"))
    return trend.hourly_trend(windows, start, end, trust_folders)


def sentiment_trend_for_chart(
    spark: SparkSession, data_dir: str, width: int = 400
) -> DataFrame:
    """Downsample the full stored series for a chart of the given width."""
    return trend.downsample_for_chart(
        parse_windows(load_table(spark, data_dir, "stored_windows")), width
    )


def sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, average sentiment and polarity counts per hour, day and week."""
    return series.rollup(load_table(spark, data_dir, "scored_posts"))


def sentiment_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-minute series with a trailing one-hour moving average."""
    return series.moving_average(load_table(spark, data_dir, "scored_posts"))


def sentiment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours whose average sentiment is an outlier relative to the preceding 24 hours."""
    return series.detect_anomalies(load_table(spark, data_dir, "scored_posts"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly seasonality of volume and sentiment for a weekday-by-hour heat map."""
    return series.weekly_seasonality(load_table(spark, data_dir, "scored_posts"))


def window_length_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare gaps and sampling error of windows from a minute to a day, to size the aggregation window."""
    return series.length_tradeoff(load_table(spark, data_dir, "scored_posts"))


def sentiment_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history at its change points into up to eight segments of stable sentiment."""
    return phases.segment_by_change_points(load_table(spark, data_dir, "scored_posts"))


def extreme_posts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative texts of each day."""
    return content.extreme_texts(load_table(spark, data_dir, "scored_posts"))


def keyword_sentiment_trend(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Return daily volume, share of voice and sentiment for a watch list of words and phrases."""
    return content.keyword_trend(load_table(spark, data_dir, "scored_posts"), keywords)


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment lift per word, to identify words associated with unusually high or low scores."""
    return content.word_lift(load_table(spark, data_dir, "scored_posts"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, average sentiment and shares of positive and negative posts per hashtag."""
    return content.hashtag_summary(load_table(spark, data_dir, "scored_posts"))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten fastest-growing hashtags with their sentiment."""
    return content.rising_hashtags(load_table(spark, data_dir, "scored_posts"))


def hashtag_theme_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hashtags into themes by co-occurrence and return each theme's volume and sentiment."""
    return themes.hashtag_themes(load_table(spark, data_dir, "scored_posts"))


def sentiment_shift_by_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hashtags that contribute most to each day's change in average sentiment."""
    return attribution.main_contributors(load_table(spark, data_dir, "scored_posts"))


def copy_flood_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate texts bias each hour's average relative to that of the distinct texts."""
    return attribution.duplicate_text_impact(
        load_table(spark, data_dir, "scored_posts")
    )
