"""Tests for stateful streaming jobs, restarted from their checkpoints after every batch."""

import json
import math
import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from moodline.sources import mutable
from moodline.sources.streams import read_stream_earliest
from moodline.sources.tables import replace_partitions
from moodline.streaming import runner, serving, signals
from moodline.streaming.alerts import read_alerts, start_alerts
from moodline.streaming.runner import await_all
from moodline.streaming.watchdog import (
    read_overdue_posts,
    start_watchdog,
    find_unmatched_posts,
)
from tests.support import (
    DAY,
    FakeStream,
    assert_same_rows,
    at,
    list_data_files,
    delete_last_commit,
    make_df,
    rows,
    make_scored_df,
    scoring,
)


@pytest.fixture
def feed(tmp_path):
    return FakeStream(tmp_path / "in")


def run_signal_query(spark, feed, folder, signal_fn, batches, time="window_start"):
    for batch in batches:
        feed.send(*batch)
        await_all(
            signals.start_signal(
                signal_fn(read_stream_earliest(spark, feed.stream)), folder, time
            )
        )
    return sorted(rows(spark.read.parquet(f"{folder}/data").drop("date")))


def test_deduplicates_across_restarts_while_window_is_open(spark, feed, folder):
    reformatted_duplicate = json.dumps(
        {**scoring(1, 2), "processed_timestamp": "2024-01-01T02:00:01+02:00"}, indent=1
    )
    batches = [
        [scoring(1, 2.0), scoring(1, 2.0), scoring(1, 9, id=None), scoring(80, 1)],
        [reformatted_duplicate, scoring(1, 5), scoring(2, 2), scoring(1, math.nan)],
        [scoring(100, 1)],
        [scoring(1, 2.0), scoring(3, -10)],
    ]
    assert run_signal_query(
        spark, feed, folder, signals.deduplicated_windows, batches
    ) == [(at(0), at(60), 3, 3.0)]


def test_cluster_state_is_stored_on_disk_and_restored_from_changelog(
    spark, feed, folder, monkeypatch
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    batches = [[scoring(1, 2)], [scoring(1, 2), scoring(2, 4), scoring(90, 0)]]
    assert run_signal_query(
        spark, feed, folder, signals.deduplicated_windows, batches
    ) == [(at(0), at(60), 2, 3.0)]
    assert list(Path(folder, "checkpoint", "state").rglob("*.changelog"))


def test_sliding_windows_stay_open_across_a_restart(spark, feed, folder):
    batches = [[scoring(10, 1)], [scoring(70, 42)], [scoring(150, 0)]]
    expected = [
        (at(-240), at(60), 1, 1.0, 1.0, 1.0),
        (at(-180), at(120), 2, 21.5, 1.0, 42.0),
    ]
    assert (
        run_signal_query(spark, feed, folder, signals.sliding_windows, batches)
        == expected
    )


def test_hashtag_burst_spans_restarts_and_gaps_of_exactly_five_minutes(
    spark, feed, folder
):
    batches = [
        [scoring(0, 1, text="#Up #up #split"), scoring(0, 1, text="#split")],
        [scoring(300, 2, text="#up"), scoring(301, 2, text="#split")],
        [scoring(600, 6, text="#UP")],
        [scoring(930, 0, text="time moves on without a hashtag")],
    ]
    bursts = run_signal_query(
        spark, feed, folder, signals.hashtag_bursts, batches, "last_at"
    )
    assert bursts == [("up", at(0), at(600), 3, 3.0)]


def test_alerts_are_logged_exactly_once_across_restarts_and_replays(
    spark, feed, folder
):
    batches = [
        [(0, 1), (60, -2.75), (120, -3)],
        [(180, -9), (240, -0.25)],
        [(DAY, -5), (DAY + 60, 0), (2 * DAY, -4)],
        [(3 * DAY, 5)],
    ]
    for batch in batches:
        feed.send(*(scoring(*record) for record in batch))
        await_all(start_alerts(spark, feed.stream, folder))
    delete_last_commit(folder)
    await_all(start_alerts(spark, feed.stream, folder))
    assert sorted(rows(read_alerts(spark, folder))) == [
        (at(120), "raised", 1, -3.0),
        (at(DAY + 60), "cleared", 1, 0.0),
        (at(2 * DAY), "raised", 1, -4.0),
    ]


def test_flood_detection_counts_across_restarts_and_requires_three_identical_texts(
    spark, feed, folder
):
    batches = [
        [
            scoring(1, 8, text="buy"),
            scoring(2, 8, text="buy"),
            scoring(3, -4, text="hm"),
        ],
        [
            scoring(59, 8, text="buy"),
            scoring(60, 8, text="buy"),
            scoring(61, 8, text="buy"),
        ],
        [scoring(200, 0)],
    ]
    floods = run_signal_query(spark, feed, folder, signals.copy_floods, batches)
    assert floods == [(at(0), at(60), "buy", 3, 0.75, 5.0, -4.0)]


def test_bucketed_join_matches_brute_force_comparison(spark):
    rng = random.Random(0)

    def generate_records(ids, count):
        offsets = (
            rng.randrange(0, 9000, 30) + rng.choice([0, 1e-6]) for _ in range(count)
        )
        return [(rng.choice(ids), at(seconds)) for seconds in offsets]

    def has_matching_score(post_id, arrival):
        return any(
            post_id == scored_id and -30 <= (ts - arrival).total_seconds() <= 300
            for scored_id, ts in scores
        )

    posts = generate_records("aaabcde", 900)
    scores = generate_records("aabcd", 70)
    overdue = find_unmatched_posts(
        *(
            make_df(spark, data, "id string, arrival_ts timestamp")
            for data in (posts, scores)
        )
    )
    assert_same_rows(
        rows(overdue), [post for post in posts if not has_matching_score(*post)]
    )


def test_watchdog_waits_for_slower_stream_across_restarts(spark, tmp_path, folder):
    raw_feed = FakeStream(tmp_path / "raw")
    scored_feed = FakeStream(tmp_path / "scored")

    def run_and_get_overdue_ids():
        await_all(start_watchdog(spark, raw_feed.stream, scored_feed.stream, folder))
        return sorted(
            post_id for (post_id,) in rows(read_overdue_posts(spark, folder), "id")
        )

    posts = [
        {"id": post_id, "text": ""} for post_id in ("in time", "too late", "never")
    ]
    raw_feed.send(*posts, {"id": "invalid"}, arrival=0)
    raw_feed.send("any record moves time on", arrival=5000)
    assert run_and_get_overdue_ids() == []
    scored_feed.send({"id": "in time"}, arrival=300)
    scored_feed.send({"id": "too late"}, arrival=300.000001)
    scored_feed.send({"id": "scored first"}, arrival=600)
    assert run_and_get_overdue_ids() == []
    scored_feed.send(None, arrival=600.000001)
    assert run_and_get_overdue_ids() == ["never", "too late"]
    raw_feed.send(
        {"id": "scored first", "text": ""}, {"id": "in time", "text": ""}, arrival=630
    )
    scored_feed.send(None, arrival=2000)
    assert run_and_get_overdue_ids() == ["in time", "never", "too late"]
    delete_last_commit(folder)
    assert run_and_get_overdue_ids() == ["in time", "never", "too late"]


def test_watchdog_writes_pending_posts_once_while_scorer_is_stalled(
    spark, tmp_path, folder
):
    raw_feed = FakeStream(tmp_path / "raw", maxFilesPerTrigger="1")
    scored_feed = FakeStream(tmp_path / "scored")
    for i in range(3):
        raw_feed.send({"id": str(i), "text": ""}, arrival=i * 400)
    await_all(start_watchdog(spark, raw_feed.stream, scored_feed.stream, folder))
    assert sorted(rows(spark.read.parquet(f"{folder}/waiting"), "batch_id")) == [
        (0,),
        (1,),
        (2,),
    ]
    raw_feed.send(None, arrival=9000)
    scored_feed.send({"id": "1"}, arrival=700)
    scored_feed.send(None, arrival=9000)
    await_all(start_watchdog(spark, raw_feed.stream, scored_feed.stream, folder))
    assert sorted(rows(read_overdue_posts(spark, folder), "id")) == [("0",), ("2",)]


def test_late_records_update_live_windows_without_rewriting_other_partitions(
    spark, feed, folder
):
    feed.send(scoring(0, 1), scoring(60, 5), scoring(DAY, 7), arrival=DAY)
    await_all(serving.start_live_windows(spark, feed.stream, folder))
    second_day_files = list_data_files(f"{folder}/data/date=2024-01-02")
    feed.send(scoring(30, 4), arrival=2 * DAY)
    await_all(serving.start_live_windows(spark, feed.stream, folder))
    delete_last_commit(folder)
    await_all(serving.start_live_windows(spark, feed.stream, folder))
    assert sorted(
        rows(serving.read_live_windows(spark, folder).drop("window_end", "date"))
    ) == [
        (at(0), 2, 2.5, at(2 * DAY)),
        (at(60), 1, 5.0, at(DAY)),
        (at(DAY), 1, 7.0, at(DAY)),
    ]
    assert list_data_files(f"{folder}/data/date=2024-01-02") == second_day_files


def test_crash_between_partition_delete_and_rewrite_causes_no_data_loss(
    spark, feed, folder, monkeypatch
):
    def fail_after_partition_delete(updates_df, path, *_):
        shutil.rmtree(f"{path}/date=2024-01-01")
        monkeypatch.setattr(mutable, "replace_partitions", replace_partitions)
        raise OSError("crashed")

    feed.send(scoring(0, 1))
    await_all(serving.start_live_windows(spark, feed.stream, folder))
    feed.send(scoring(60, 2))
    monkeypatch.setattr(mutable, "replace_partitions", fail_after_partition_delete)
    with pytest.raises(StreamingQueryException, match="crashed"):
        await_all(serving.start_live_windows(spark, feed.stream, folder))
    files_before = list_data_files(folder)
    assert sorted(rows(serving.read_live_windows(spark, folder), "avg_sentiment")) == [
        (1.0,),
        (2.0,),
    ]
    assert list_data_files(folder) == files_before
    await_all(serving.start_live_windows(spark, feed.stream, folder))
    assert sorted(rows(serving.read_live_windows(spark, folder), "avg_sentiment")) == [
        (1.0,),
        (2.0,),
    ]


def test_upsert_keeps_latest_score_regardless_of_arrival_order(spark, feed, folder):
    archived_scores = [
        scoring(10, 1.0, post_id) for post_id in ("tie", "stale", "moves")
    ]
    archive_df = make_scored_df(
        spark,
        [
            *archived_scores,
            scoring(5 * DAY, 1.0, "idle"),
            scoring(10, math.nan, "stale"),
        ],
    )
    first_batch = [
        scoring(10, 2, "tie"),
        scoring(9, 2, "stale"),
        scoring(DAY, None, "moves", "edited"),
        scoring(20, 2, "new"),
    ]
    file_snapshots = []
    for batch in (first_batch, [scoring(10, -3, "tie"), scoring(19, 3, "new")]):
        feed.send(*batch)
        await_all(serving.start_current_scores(archive_df, feed.stream, folder))
        file_snapshots.append(set(list_data_files(f"{folder}/data")))
    files_before = list_data_files(f"{folder}/data")
    delete_last_commit(folder)
    await_all(serving.start_current_scores(archive_df, feed.stream, folder))
    expected = [
        ("idle", "t", 1.0, at(5 * DAY), "archive"),
        ("moves", "edited", None, at(DAY), "stream"),
        ("new", "t", 2.0, at(20), "stream"),
        ("stale", "t", math.nan, at(10), "archive"),
        ("tie", "t", -3.0, at(10), "stream"),
    ]
    current_df = serving.read_current_scores(spark, folder)
    assert_same_rows(
        rows(current_df, "id", "text", "sentiment", "processed_at", "source"), expected
    )
    assert (
        list_data_files(f"{folder}/data") == files_before
        and file_snapshots[0] < file_snapshots[1]
    )
    assert (
        spark.read.parquet(*map(str, file_snapshots[1] - file_snapshots[0])).count()
        == 2
    )
