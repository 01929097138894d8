"""Tests for streaming post generation, scoring, archiving and aggregation. Malformed payloads are synthetic."""

import json
import math
import os
import re
import shutil
import uuid
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import QueryProgressEvent
from pyspark.sql.types import StringType

from moodline.archive.windows import backfill, compute_batch_windows, merge_windows
from moodline.models.standin import StandInScorer, StandInWriter
from moodline.operators.inference import FALLBACK_TEXT
from moodline.operators.records import decode_records
from moodline.schemas import (
    PROMPTS_SCHEMA,
    RAW_SCHEMA,
    REJECTED_SCHEMA,
    SCORED_SCHEMA,
    schema_of,
)
from moodline.scoring.rescoring import backfill_unscored_posts, rescore
from moodline.session import session_settings
from moodline.sources.catalog import database_for, register_tables
from moodline.sources.files import FilePath
from moodline.sources.streams import (
    Stream,
    batch_limit_options,
    read_file_stream,
    from_kafka,
    read_retained,
    read_stream_earliest,
    to_kafka,
)
from moodline.sources.tables import (
    scan_raw_posts,
    scan_scored_posts,
    scan_window_aggregates,
)
from moodline.streaming import publishers, queries
from moodline.streaming.aggregator import make_idempotent_writer, start_aggregator
from moodline.streaming.archiver import archive_stream
from moodline.streaming.flow import start_sentiment_pipeline
from moodline.streaming.progress import ProgressLogger
from moodline.streaming.redrive import start_redrive
from moodline.streaming.rehearsal import FailOnceWriter
from moodline.streaming.runner import await_all, publish_stream
from moodline.streaming.scorer import start_scorer
from tests.doubles import RecordingModel, FatalErrorModel
from tests.support import (
    FakeStream,
    assert_same_rows,
    at,
    list_data_files,
    delete_last_commit,
    make_df,
    rows,
    make_scored_df,
    scoring,
    read_stored_lines,
    expected_stub_score,
    read_stored_rows,
)

# Batches of (second, score). Second 40 arrives after its window is finalized; second 70 is only out of order.
LATE_AND_OUT_OF_ORDER_BATCHES = [
    [(5, 2), (59, 4), (60, -6)],
    [(90, 8)],
    [(95, 1)],
    [(40, -10), (70, 1)],
    [(200, 5)],
]


@pytest.fixture
def feed(tmp_path):
    return FakeStream(tmp_path / "in")


@pytest.fixture
def sink(tmp_path):
    return Stream(str(tmp_path / "out"))


def read_published_records(spark, stream, *columns):
    return rows(decode_records(read_retained(spark, stream), SCORED_SCHEMA), *columns)


def read_window_averages(spark, folder):
    return sorted(
        rows(
            scan_window_aggregates(spark, f"{folder}/data"),
            "window_start",
            "avg_sentiment",
        )
    )


def run_pipeline_to_completion(spark, feed, model, folder, database):
    await_all(
        *start_sentiment_pipeline(
            spark, feed.stream, model, folder, clock="arrival_ts", database=database
        )
    )


def failing_publish(envelopes, *args):
    return publish_stream(
        envelopes.withColumn("data", F.raise_error("sink is down").cast("binary")),
        *args,
    )


def test_generator_publishes_one_post_per_prompt(spark, data_dir):
    posts = rows(queries.generate_and_publish_posts(spark, data_dir))
    expected = [
        (
            (prompt_id, FALLBACK_TEXT, True)
            if text is None or text.startswith("not bad")
            else (prompt_id, text.strip(), False)
        )
        for prompt_id, text in read_stored_rows(
            data_dir, "post_prompts", "prompt_id", "user_prompt"
        )
    ]
    assert_same_rows(
        [(prompt_id, text, failed) for prompt_id, *_, text, failed in posts], expected
    )
    assert len({post_id for _, _, post_id, *_ in posts}) == len(posts)
    for _, key, post_id, created_at, *_ in posts:
        assert key == post_id and uuid.UUID(post_id).version == 4
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}", created_at)


def test_generator_recovers_from_publish_failure_without_regenerating(
    spark, tmp_path, sink, folder, monkeypatch
):
    make_df(spark, [(1, None, "one"), (2, None, "two")], PROMPTS_SCHEMA).write.parquet(
        str(tmp_path / "prompts")
    )
    prompts = read_file_stream(spark, str(tmp_path / "prompts"), PROMPTS_SCHEMA)
    model = RecordingModel(tmp_path, StandInWriter())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="sink is down"
    ):
        patch.setattr(publishers, "publish_stream", failing_publish)
        await_all(*publishers.start_generator(prompts, model, sink, folder))
    await_all(*publishers.start_generator(prompts, model, sink, folder))
    assert sorted(read_published_records(spark, sink, "text")) == [("one",), ("two",)]
    assert [
        list(json.loads(data))
        for (data,) in read_published_records(spark, sink, "data")
    ] == [RAW_SCHEMA.names] * 2
    assert len(model.requests()) == 2


def test_republishing_is_an_exact_round_trip(spark, data_dir):
    records = rows(queries.republish_archived_posts(spark, data_dir))
    expected = [
        post
        for post in read_stored_rows(data_dir, "scored_posts")
        if post[0] is not None
    ]
    assert_same_rows([record[2:] for record in records], expected, tolerance=0)
    assert_same_rows(
        [tuple(json.loads(record[1]).values()) for record in records],
        expected,
        tolerance=0,
    )
    assert all(key == post_id for key, _, post_id, *_ in records)


def test_republishing_resumes_after_a_failure_and_quarantines_posts_without_id(
    spark, sink, folder, monkeypatch
):
    make_scored_df(
        spark, [scoring(0, math.nan), scoring(0, 1.0, id=None)]
    ).write.parquet(f"{folder}/archive")
    posts = read_file_stream(spark, f"{folder}/archive", SCORED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(publishers, "publish_stream", failing_publish)
        await_all(*publishers.start_republisher(posts, sink, folder))
    assert spark.streams.active == []
    await_all(*publishers.start_republisher(posts, sink, folder))
    assert_same_rows(
        read_published_records(spark, sink, "id", "sentiment"), [("a", math.nan)]
    )
    rejected = spark.read.parquet(f"{folder}/rejected")
    assert rows(rejected, "sentiment", "reject_reason") == [(1.0, "missing_id")]


def test_scorer_publishes_every_valid_record(spark, data_dir):
    expected = []
    for (data,) in read_stored_rows(data_dir, "raw_stream", "data"):
        try:
            post = json.loads((data or b"").decode(), parse_int=str)
        except ValueError:
            continue
        if isinstance(post, dict) and None not in (post.get("id"), post.get("text")):
            post_id, text = post["id"], post["text"]
            expected.append(
                (
                    post_id,
                    post_id,
                    post.get("timestamp"),
                    text,
                    expected_stub_score(text),
                )
            )
    records = rows(queries.score_post_stream(spark, data_dir))
    assert_same_rows([record[:5] for record in records], expected)
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", record[5])
        for record in records
    )


def test_scorer_processes_records_exactly_once_across_restarts(
    spark, tmp_path, feed, sink, folder
):
    model = RecordingModel(tmp_path)
    first_batch = [{"id": "a", "text": "great rally", "sentiment": -1}, "{cut"]
    for batch in (first_batch, [{"id": 7, "text": "not bad"}, {}]):
        feed.send(*batch)
        await_all(*start_scorer(spark, model, feed.stream, sink, folder))
    await_all(*start_scorer(spark, model, feed.stream, sink, folder))
    assert sorted(
        read_published_records(spark, sink, "partition_key", "sentiment")
    ) == [("7", 0.0), ("a", 8.5)]
    assert model.texts() == ["great rally", "not bad"]
    rejected = rows(spark.read.parquet(f"{folder}/rejected"), "data", "reject_reason")
    assert sorted(rejected) == [(b"{cut", "malformed"), (b"{}", "missing_id")]


@pytest.mark.parametrize(
    ("first", "ids"),
    [(at(10), ["at tip", "while stopped"]), (None, ["at tip", "old", "while stopped"])],
)
def test_starting_position_is_ignored_on_restart(spark, feed, sink, folder, first, ids):
    feed.send({"id": "old", "text": ""}, arrival=9.999999)
    feed.send({"id": "at tip", "text": ""}, arrival=10)
    await_all(
        *start_scorer(spark, StandInScorer(), feed.stream, sink, folder, since=first)
    )
    feed.send({"id": "while stopped", "text": ""}, arrival=20)
    await_all(
        *start_scorer(spark, StandInScorer(), feed.stream, sink, folder, since=at(30))
    )
    assert (
        sorted(post_id for (post_id,) in read_published_records(spark, sink, "id"))
        == ids
    )


def test_task_retry_publishes_each_post_exactly_once(
    spark, tmp_path, feed, sink, folder
):
    def should_fail(request):
        return "post 1500" in request.prompt and TaskContext.get().attemptNumber() == 0

    model = RecordingModel(tmp_path, FatalErrorModel(should_fail))
    feed.send(*({"id": n, "text": f"post {n}"} for n in range(2000)))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        await_all(*start_scorer(spark, model, feed.stream, sink, folder))
    assert sorted(read_published_records(spark, sink, "sequence_number")) == [
        (n,) for n in range(2000)
    ]
    assert len(model.requests()) == 1501 + 2000


def test_scorer_preserves_extra_fields_declared_in_schema(spark, feed, sink, folder):
    feed.send({"id": "a", "text": "good start", "lang": "en", "client": "dropped"})
    schema = schema_of(*RAW_SCHEMA, lang=StringType())
    await_all(
        *start_scorer(spark, StandInScorer(), feed.stream, sink, folder, schema=schema)
    )
    ((data,),) = read_published_records(spark, sink, "data")
    assert json.loads(data).keys() == {*SCORED_SCHEMA.names, "lang"}
    assert json.loads(data)["lang"] == "en"


def test_redrive_publishes_repaired_records_once_and_quarantines_the_rest(
    spark, sink, folder
):
    quarantined = [
        (
            "None",
            '{"ID":"a","Text":"other","text":"own","created_at":"then"}',
            "missing_id",
        ),
        ("b", '{"id":null,"text":5,"sentiment":NaN}', "missing_id"),
        ("c", '{"id":"c","body":"unknown name"}', "missing_text"),
        ("None", '{"text":"no id anywhere"}', "missing_id"),
        ("d", '{"id":"d","text":"whole"} and more', "malformed"),
    ]
    records = [
        (n, "shard", key, data.encode(), at(0), reason)
        for n, (key, data, reason) in enumerate(quarantined)
    ]
    make_df(spark, records, REJECTED_SCHEMA).write.parquet(f"{folder}/quarantine")
    for _ in range(2):
        await_all(
            *start_redrive(
                read_file_stream(spark, f"{folder}/quarantine", REJECTED_SCHEMA),
                sink,
                folder,
            )
        )
    assert sorted(read_published_records(spark, sink, *RAW_SCHEMA.names)) == [
        ("a", "then", "own"),
        ("b", None, "5"),
    ]
    assert sorted(rows(spark.read.parquet(f"{folder}/rejected"))) == records[2:]


def test_second_producer_raises_instead_of_being_silently_skipped(
    spark, feed, sink, folder
):
    feed.send({})
    await_all(
        publish_stream(read_stream_earliest(spark, feed.stream), sink, f"{folder}/one")
    )
    with pytest.raises(ValueError, match="another checkpoint"):
        publish_stream(read_stream_earliest(spark, feed.stream), sink, f"{folder}/two")


def test_kafka_records_map_to_envelopes_and_back(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    envelopes = from_kafka(make_df(spark, [(b"k", b"{}", 3, 17, at(1))], schema))
    assert rows(envelopes) == [(17, "3", "k", b"{}", at(1))]
    assert to_kafka(envelopes).first().asDict() == {"key": "k", "value": b"{}"}


def test_archiver_writes_each_object_once_as_a_json_line_with_all_fields(
    spark, feed, folder
):
    for batch in (
        ['{\r\n "id": "a",\n "lang": "x\\ny"\n}', "[1]"],
        ['{"other":NaN}', b"\xff"],
        [],
    ):
        if batch:
            feed.send(*batch)
        await_all(*archive_stream(read_stream_earliest(spark, feed.stream), folder))
    lines = [
        line
        for file in list_data_files(f"{folder}/data")
        for line in file.read_text().splitlines()
    ]
    assert sorted(lines) == ['{ "id": "a", "lang": "x\\ny"}', '{"other":NaN}']
    assert sorted(rows(spark.read.parquet(f"{folder}/rejected"), "data")) == [
        (b"[1]",),
        (b"\xff",),
    ]


def test_late_records_are_dropped_and_logged_in_a_running_query(
    spark, feed, folder, caplog
):
    query = start_aggregator(spark, feed.stream, folder, interval="0 seconds")
    try:
        for batch in LATE_AND_OUT_OF_ORDER_BATCHES:
            feed.send(*(scoring(*record) for record in batch))
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_window_averages(spark, folder) == [(at(0), 3.0), (at(60), 1.0)]
    for progress in query.recentProgress:
        ProgressLogger().onQueryProgress(QueryProgressEvent(progress))
    assert caplog.text.count("at least 1 records came too late") == 1


def test_restarts_preserve_watermark_and_window_state(spark, feed, folder):
    file_counts = []
    for batch in LATE_AND_OUT_OF_ORDER_BATCHES:
        feed.send(*(scoring(*record) for record in batch))
        await_all(start_aggregator(spark, feed.stream, folder))
        file_counts.append(len(list_data_files(f"{folder}/data")))
    assert read_window_averages(spark, folder) == [(at(0), 3.0), (at(60), 1.0)]
    assert file_counts == [0, 1, 1, 1, 2]


def test_windows_are_partitioned_by_start_date(spark, feed, folder):
    feed.send(scoring(86_399, 8.5), scoring(86_399, "7"), scoring(90_000, 1))
    await_all(start_aggregator(spark, feed.stream, folder))
    (file,) = list_data_files(f"{folder}/data")
    assert (
        file.parent.name == "date=2024-01-01"
        and Path(folder, "checkpoint", "offsets").is_dir()
    )
    assert json.loads(file.read_text()) == {
        "avg_sentiment": 8.5,
        "window_start": "2024-01-01 23:59:00",
        "window_end": "2024-01-02 00:00:00",
    }


def test_batch_replay_is_idempotent(spark, feed, folder):
    write_batch = make_idempotent_writer(spark, f"{folder}/data")
    calls = []

    def recording_writer(batch_df, batch_id):
        calls.append((batch_id, batch_df.count()))
        write_batch(batch_df, batch_id)

    feed.send(scoring(0, 1), scoring(3700, 2))
    await_all(
        start_aggregator(spark, feed.stream, folder, 3600, writer=recording_writer)
    )
    feed.send(scoring(7300, 3))
    with pytest.raises(StreamingQueryException, match="Rehearsed failure"):
        await_all(
            start_aggregator(
                spark,
                feed.stream,
                folder,
                3600,
                writer=FailOnceWriter(recording_writer),
            )
        )
    await_all(
        start_aggregator(spark, feed.stream, folder, 3600, writer=recording_writer)
    )
    assert calls == [(1, 1), (3, 1), (3, 1)]
    assert read_window_averages(spark, folder) == [(at(0), 1.0), (at(3600), 2.0)]


def test_pipeline_populates_all_three_tables_across_restarts(
    spark, tmp_path, feed, folder
):
    model = RecordingModel(tmp_path)
    database = database_for(folder)
    for arrival, text in (
        (0, "great rally"),
        (100, "awful crash"),
        (200, "good start"),
    ):
        feed.send(
            {"id": str(arrival), "text": text},
            {"text": "no id"},
            "oops",
            arrival=arrival,
        )
        run_pipeline_to_completion(spark, feed, model, folder, database)
    register_tables(spark, database, folder)
    assert spark.table(f"{database}.raw_posts").count() == 6
    scores = rows(
        spark.sql(f"SELECT id, sentiment FROM {database}.scored_posts ORDER BY id")
    )
    assert scores == [("0", 8.5), ("100", -9.25), ("200", 4.0)]
    assert sorted(rows(spark.table(f"{database}.window_aggregates"))) == [
        (at(0), at(60), 8.5, date(2024, 1, 1)),
        (at(60), at(120), -9.25, date(2024, 1, 1)),
    ]
    assert model.texts() == ["awful crash", "good start", "great rally"]
    reasons = rows(spark.read.parquet(f"{folder}/scorer/rejected"), "reject_reason")
    assert sorted(reasons) == [("malformed",)] * 3 + [("missing_id",)] * 3


def test_existing_pipeline_output_can_be_registered_in_new_database(
    spark, feed, folder
):
    feed.send({"id": "a", "text": "great rally"})
    feed.send({"id": "b", "text": ""}, arrival=100)
    original_db = database_for(folder)
    new_db = database_for(folder) + "_again"
    run_pipeline_to_completion(spark, feed, StandInScorer(), folder, original_db)
    register_tables(spark, new_db, folder)
    assert rows(spark.table(f"{new_db}.window_aggregates")) == [
        (at(0), at(60), 8.5, date(2024, 1, 1))
    ]
    assert spark.table(f"{new_db}.scored_posts").schema == SCORED_SCHEMA


def test_pipeline_runs_continuously_and_preserves_session_config(spark, feed, folder):
    original_conf = spark.conf.getAll
    options = {
        "clock": "arrival_ts",
        "database": database_for(folder),
        "interval": "100 milliseconds",
    }
    streaming_queries = start_sentiment_pipeline(
        spark, feed.stream, StandInScorer(), folder, **options
    )
    try:
        feed.send({"id": "a", "text": "good start"})
        feed.send({"id": "b", "text": ""}, arrival=100)
        for query in streaming_queries:
            query.processAllAvailable()
    finally:
        for query in streaming_queries:
            query.stop()
    assert read_window_averages(spark, f"{folder}/aggregated") == [(at(0), 4.0)]
    assert spark.conf.getAll == original_conf


def test_pipeline_starts_from_timestamp_and_supports_backfill_merge_and_rescore(
    spark, tmp_path, feed, folder
):
    database = database_for(folder)
    model = StandInScorer()
    raw_path, scored_path, windows_path = (
        f"{folder}/{stage}/data" for stage in ("raw", "scored", "aggregated")
    )

    def run_pipeline():
        options = {
            "since": at(100),
            "delay": "0 seconds",
            "fallback": None,
            "database": database,
        }
        await_all(
            *start_sentiment_pipeline(
                spark, feed.stream, model, folder, clock="arrival_ts", **options
            )
        )

    feed.send({"id": "before the tip", "text": "awful crash"}, arrival=99)
    feed.send(
        {"id": "at the tip", "text": "good start"},
        {"id": "fails", "text": "not bad"},
        arrival=100,
    )
    feed.send({"id": "closes the window", "text": "great rally"}, arrival=120)
    run_pipeline()
    assert read_window_averages(spark, f"{folder}/aggregated") == [(at(60), 4.0)]

    backfilled_df = backfill_unscored_posts(
        scan_raw_posts(spark, raw_path), model, scored_path, "json"
    )
    assert rows(backfilled_df, "id") == [("before the tip",)]
    merge_windows(
        compute_batch_windows(
            make_scored_df(spark, [scoring(99, -9.25), scoring(100, 4.0)])
        ),
        windows_path,
    )
    feed.send({"id": "later", "text": "good start"}, arrival=180)
    run_pipeline()

    register_tables(spark, database, folder)
    windows_df = spark.sql(
        f"SELECT window_start, avg_sentiment FROM {database}.window_aggregates"
    )
    assert sorted(rows(windows_df)) == [(at(60), -2.625), (at(120), 8.5)]
    assert (
        spark.table(f"{database}.scored_posts").count()
        == scan_scored_posts(spark, scored_path).count()
        == 5
    )
    assert (
        rescore(
            spark, scored_path, model, str(tmp_path / "rescored"), file_format="json"
        ).count()
        == 5
    )


def test_merge_preserves_all_fields_of_unmatched_rows(spark, feed, folder):
    feed.send(scoring(0, 1), scoring(200, 2))
    await_all(start_aggregator(spark, feed.stream, folder))
    backfill(make_scored_df(spark, [scoring(5, 3.0)]), f"{folder}/data")
    (hourly_row,) = read_stored_lines(f"{folder}/data")
    merge_windows(
        compute_batch_windows(make_scored_df(spark, [scoring(70, 4.0)])),
        f"{folder}/data",
    )
    assert "post_count" in hourly_row and hourly_row in read_stored_lines(
        f"{folder}/data"
    )
    assert read_window_averages(spark, folder) == [(at(0), 3.0), (at(60), 4.0)]


def test_crash_during_batch_commit_causes_no_duplicates_or_data_loss(
    spark, feed, folder, monkeypatch
):
    def fail_on_second_partition(file, target, original_move=FilePath.move_into):
        if target.name == "date=2024-01-02":
            raise OSError("crashed")
        original_move(file, target)

    feed.send(scoring(0, 1), scoring(86_400, 2), scoring(90_000, 3))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(FilePath, "move_into", fail_on_second_partition)
        await_all(start_aggregator(spark, feed.stream, folder))
    await_all(start_aggregator(spark, feed.stream, folder))
    delete_last_commit(folder)
    await_all(start_aggregator(spark, feed.stream, folder))
    assert read_window_averages(spark, folder) == [(at(0), 1.0), (at(86_400), 2.0)]

    shutil.rmtree(f"{folder}/checkpoint")
    with pytest.raises(ValueError, match="another checkpoint"):
        start_aggregator(spark, feed.stream, folder)


@pytest.mark.parametrize("job", ["scorer", "generator"])
def test_restart_during_backlog_skips_model_calls_for_committed_batches(
    spark, tmp_path, feed, sink, folder, job
):
    texts = ["first", "second", "third"]
    stub_model = StandInScorer() if job == "scorer" else StandInWriter()
    for i, text in enumerate(texts):
        feed.send({"id": text, "text": text})
        make_df(spark, [(i, None, text)], PROMPTS_SCHEMA).coalesce(1).write.parquet(
            f"{tmp_path}/prompts/{i}"
        )
        for file in (
            Path(feed.stream.location, f"{i:06}.parquet"),
            *list_data_files(tmp_path / "prompts")[-1:],
        ):
            os.utime(file, (i, i))

    def run_job(model):
        if job == "scorer":
            return await_all(
                *start_scorer(spark, model, feed.stream, sink, folder, task_bytes=1)
            )
        prompts = read_file_stream(
            spark,
            f"{tmp_path}/prompts/*",
            PROMPTS_SCHEMA,
            options=batch_limit_options(spark, task_bytes=1),
        )
        return await_all(*publishers.start_generator(prompts, model, sink, folder))

    with pytest.raises(StreamingQueryException, match="key revoked"):
        run_job(FatalErrorModel(lambda request: "third" in request.prompt, stub_model))
    run_job(model := RecordingModel(tmp_path, stub_model))
    assert ["third" in request["prompt"] for request in model.requests()] == [True]
    assert sorted(read_published_records(spark, sink, "text")) == [
        (text,) for text in texts
    ]
