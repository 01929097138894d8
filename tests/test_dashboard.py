"""Test dashboard time series and rankings against hand-computed results. 2024-01-01 is a Monday."""

import math
import re
from datetime import date

import pytest

from moodline.reports import attribution, content, queries, series, trend
from moodline.schemas import WINDOWS_SCHEMA
from tests.support import (
    DAY,
    HOUR,
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    rows,
    make_scored_df,
    scoring,
)

FIRST, SECOND, FOURTH = (date(2024, 1, day) for day in (1, 2, 4))


def posts(spark, *entries):
    """Create a DataFrame of scored posts from (second, score) or (second, score, text) tuples."""
    return make_scored_df(
        spark, [scoring(second, score, "a", *text) for second, score, *text in entries]
    )


def windows(spark, *entries):
    return make_df(
        spark,
        [(at(start), at(end), mean, None) for start, end, mean in entries],
        WINDOWS_SCHEMA,
    )


def test_rollup_averages_over_posts_and_starts_weeks_on_monday(spark):
    result = series.rollup(
        posts(spark, (-1, -3.0), (0, 0.0), (1, 0.0), (HOUR, 6.0), (HOUR, math.inf))
    )
    sunday = (1, 1, 0, 0, -3.0)
    monday = (3, 0, 2, 1, 2.0)
    assert_same_rows(
        rows(result),
        [
            *(
                (grain, at(-length), *sunday)
                for grain, length in [("hour", HOUR), ("day", DAY), ("week", 7 * DAY)]
            ),
            ("hour", at(0), 2, 0, 2, 0, 0.0),
            ("hour", at(HOUR), 1, 0, 0, 1, 6.0),
            ("day", at(0), *monday),
            ("week", at(0), *monday),
        ],
    )


def test_moving_average_fills_empty_minutes_until_last_post_leaves_window(spark):
    result = series.moving_average(
        posts(spark, (0, 1.0), (59, 1.0), (120, 4.0)), minutes=3
    )
    trailing = [(at(second), 0, None, 1, 4.0) for second in (180, 240)]
    leading = [
        (at(0), 2, 1.0, 2, 1.0),
        (at(60), 0, None, 2, 1.0),
        (at(120), 1, 4.0, 3, 2.0),
    ]
    assert_same_rows(rows(result), leading + trailing)


@pytest.mark.parametrize(
    ("spike_hour", "is_flagged"),
    [(24, True), (25, False)],
    ids=["12 hours", "11 hours"],
)
def test_anomaly_requires_twelve_baseline_hours_in_preceding_day(
    spark, spike_hour, is_flagged
):
    baseline = [(hour * HOUR, (-1.0) ** hour) for hour in range(12)]
    result = series.detect_anomalies(posts(spark, *baseline, (spike_hour * HOUR, 9.0)))
    stddev = (12 / 11) ** 0.5
    assert_same_rows(
        rows(result), [(at(24 * HOUR), 1, 9.0, 0.0, stddev, 9 / stddev)] * is_flagged
    )


def test_weekly_seasonality_is_relative_to_overall_mean(spark):
    result = series.weekly_seasonality(
        posts(spark, (0, 1.0), (1, 1.0), (7 * DAY, 4.0), (-1, -2.0))
    )
    assert_same_rows(rows(result), [(1, 0, 3, 2, 2.0, 1.0), (7, 23, 1, 1, -2.0, -3.0)])


def test_longer_windows_close_gaps_and_standard_error_skips_single_post_windows(spark):
    result = series.length_tradeoff(
        posts(spark, (0, 1.0), (1, 3.0), (180, 5.0)), [60, 300]
    )
    assert_same_rows(
        rows(result), [(60, 2, 0.5, 1.5, 1.0), (300, 1, 0.0, 3.0, (4 / 3) ** 0.5)]
    )


def test_hourly_trend_uses_half_open_range_and_weights_windows_by_duration(spark):
    in_range = [
        (0, 60, 8.0),
        (0, 60, 8.0),
        (60, 240, 0.0),
        (240, 300, math.nan),
        (300, 300, 5.0),
    ]
    windows_df = windows(spark, (-60, 60, 9.0), *in_range, (HOUR, 2 * HOUR, 9.0))
    assert rows(trend.hourly_trend(windows_df, at(0), at(HOUR))) == [
        (at(0), 2, 2.0, 0.0, 8.0)
    ]


def test_downsampling_keeps_first_last_min_and_max_per_pixel(spark):
    means = [1.0, 9.0, 2.0, -9.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    result = trend.downsample_for_chart(
        windows(spark, *((n, n + 1, mean) for n, mean in enumerate(means))), width=2
    )
    assert rows(result) == [(n // 5, at(n), means[n]) for n in (0, 1, 3, 4, 5, 9)]


def test_trend_over_time_range_can_prune_date_partitions(spark, data_dir):
    bounds = "2024-02-10 06:00:00", "2024-02-12 00:00:00"
    pruned = queries.sentiment_trend(spark, data_dir, *bounds, trust_folders=True)
    assert re.search(r"PartitionFilters: \[.*date.*2024-02-10", physical_plan(pruned))
    assert_same_rows(
        rows(pruned), rows(queries.sentiment_trend(spark, data_dir, *bounds))
    )
    hourly = (
        queries.sentiment_trend_for_range(spark, data_dir, *bounds, prune)
        for prune in (True, False)
    )
    assert_same_rows(*map(rows, hourly))


def test_extreme_texts_break_ties_by_post_count_then_text(spark):
    scores = [
        (9.0, "b"),
        (9.0, "a"),
        (8.0, "twice"),
        (10.0, "twice"),
        (11.0, "off"),
        (0.0, "zero"),
        (-1.0, "low"),
    ]
    result = content.extreme_texts(
        posts(spark, *((0, *entry) for entry in scores)), k=2
    )
    expected = [
        ("positive", 1, "twice", 2, 9.0),
        ("positive", 2, "a", 1, 9.0),
        ("negative", 1, "low", 1, -1.0),
    ]
    assert_same_rows(rows(result), [(FIRST, *entry) for entry in expected])


def test_word_lift_counts_once_per_post_and_is_null_for_words_in_every_post(spark):
    result = content.word_lift(
        posts(
            spark, (0, 6.0, "Up up coin"), (0, 2.0, "up, coin"), (0, -2.0, "coin down")
        ),
        2,
    )
    assert_same_rows(
        rows(result), [("up", 2, 4.0, -2.0, 6.0), ("coin", 3, 2.0, None, None)]
    )


def test_hashtag_summary_counts_once_per_post_ignoring_case(spark):
    tagged = posts(
        spark,
        (0, 6.0, "#Café #CAFÉ"),
        (0, 0.0, "x#café#b"),
        (0, math.nan, "#b"),
        (0, -3.0, "#café # c"),
    )
    assert_same_rows(
        rows(content.hashtag_summary(tagged)),
        [("café", 3, 1.0, 1 / 3, 1 / 3), ("b", 1, 0.0, 0.0, 0.0)],
    )


def test_rising_hashtags_compare_with_previous_calendar_day(spark):
    tagged = posts(
        spark,
        (0, 1.0, "#a #b #c"),
        (DAY, 1.0, "#a #b #new"),
        (DAY, 3.0, "#a"),
        (3 * DAY, 1.0, "#a"),
    )
    assert_same_rows(
        rows(content.rising_hashtags(tagged, k=2)),
        [
            (FIRST, 1, "a", 1, 0, 2.0, 1.0),
            (FIRST, 2, "b", 1, 0, 2.0, 1.0),
            (SECOND, 1, "new", 1, 0, 2.0, 1.0),
            (SECOND, 2, "a", 2, 1, 1.5, 2.0),
            (FOURTH, 1, "a", 1, 0, 2.0, 1.0),
        ],
    )


def test_duplicate_texts_bias_hourly_mean(spark):
    result = attribution.duplicate_text_impact(
        posts(spark, *[(0, 8.0, "buy")] * 3, (1, 0.0, "hm"), (2, 9.0, None))
    )
    assert rows(result) == [(at(0), 4, 2, 0.75, 6.0, 4.0, 2.0)]
