"""Tests for batch window averages and the storage format of the window aggregates table."""

import math
from datetime import date, datetime

import pytest

from moodline.archive.windows import append_batch_windows, compute_batch_windows
from moodline.operators.windows import (
    window_avg_sentiment,
    with_window_bounds,
    with_event_time,
)
from moodline.sources.streams import read_stream_earliest
from moodline.sources.tables import scan_window_aggregates
from moodline.streaming.runner import append_files, await_all
from tests.support import (
    DAY,
    FakeStream,
    assert_same_rows,
    at,
    list_data_files,
    rows,
    make_scored_df,
    scoring,
)


def compute_window_averages(spark, posts, seconds=60, source="processed_timestamp"):
    windows = window_avg_sentiment(
        with_event_time(make_scored_df(spark, posts), source), seconds
    )
    return rows(with_window_bounds(windows), "window_start", "avg_sentiment")


def test_windows_are_half_open_and_empty_windows_are_omitted(spark):
    posts = [
        scoring(0, 2.0),
        scoring(59.999999, 4.0),
        scoring(60, -6.0),
        scoring(200, 42.0),
    ]
    assert_same_rows(
        compute_window_averages(spark, posts),
        [(at(0), 3.0), (at(60), -6.0), (at(180), 42.0)],
    )


def test_windows_of_any_length_are_aligned_to_the_epoch(spark):
    ((start, _),) = compute_window_averages(spark, [scoring(0, 1.0)], seconds=11)
    assert (start - datetime(1970, 1, 1)).total_seconds() % 11 == 0


@pytest.mark.parametrize(
    ("scores", "mean"),
    [
        ([None, 4.0], 4.0),
        ([None], None),
        ([math.nan, 1.0], math.nan),
        ([math.inf, 1.0], math.inf),
        ([math.inf, -math.inf], math.nan),
    ],
)
def test_average_ignores_nulls_and_propagates_non_finite_scores(spark, scores, mean):
    assert_same_rows(
        compute_window_averages(spark, [scoring(1, score) for score in scores]),
        [(at(0), mean)],
    )


def test_posts_with_null_or_unparseable_timestamps_are_excluded(spark):
    assert (
        compute_window_averages(
            spark,
            [{**scoring(0, 1.0), "processed_timestamp": ts} for ts in (None, "soon")],
        )
        == []
    )


def test_windows_can_use_creation_time_as_event_time(spark):
    assert compute_window_averages(spark, [scoring(DAY, 1.0)], source="timestamp") == [
        (at(0), 1.0)
    ]


def test_window_ending_at_midnight_is_assigned_to_its_start_date(spark):
    windows = compute_batch_windows(make_scored_df(spark, [scoring(DAY - 1, 1.0)]))
    assert rows(windows) == [
        (1.0, "2024-01-01", "2024-01-01 23:59:00", "2024-01-02 00:00:00")
    ]


def test_append_writes_one_file_per_partition_and_preserves_null_and_non_finite_averages(
    spark, folder
):
    posts = make_scored_df(
        spark, [scoring(0, math.nan), scoring(3600, None), scoring(DAY, -math.inf)]
    )
    for _ in range(2):
        append_batch_windows(posts, folder, seconds=3600)
    assert [file.parent.name for file in list_data_files(folder)] == [
        f"date=2024-01-0{n}" for n in (1, 1, 2, 2)
    ]
    expected = [
        (at(0), at(3600), math.nan, date(2024, 1, 1)),
        (at(3600), at(7200), None, date(2024, 1, 1)),
        (at(DAY), at(DAY + 3600), -math.inf, date(2024, 1, 2)),
    ]
    assert_same_rows(rows(scan_window_aggregates(spark, folder)), expected * 2)


def test_batch_append_rejects_streaming_file_sink_directory(spark, tmp_path, folder):
    feed = FakeStream(tmp_path / "in")
    feed.send(scoring(0, 1.0))
    await_all(
        append_files(
            read_stream_earliest(spark, feed.stream),
            f"{folder}/data",
            f"{folder}/checkpoint",
        )
    )
    with pytest.raises(ValueError, match="belongs to a streaming query"):
        append_batch_windows(make_scored_df(spark, [scoring(0, 1.0)]), f"{folder}/data")
