"""In-process tests for the CLI. Prompts and posts are synthetic."""

import pytest

from moodline.cli import discover_queries, main
from moodline.schemas import PROMPTS_SCHEMA
from moodline.sources.catalog import database_for
from moodline.sources.tables import scan_scored_posts, scan_window_aggregates
from tests.support import FakeStream, at, list_data_files, make_df, rows, scoring


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_generate_score_and_archive_run_end_to_end(spark, folder):
    prompts, raw, scored = (f"{folder}/{name}" for name in ("prompts", "raw", "scored"))
    make_df(
        spark, [(1, None, "great rally"), (2, None, "awful crash")], PROMPTS_SCHEMA
    ).write.parquet(prompts)
    main(
        [
            "generate",
            "--table",
            prompts,
            "--sink",
            raw,
            "--folder",
            f"{folder}/writer",
            "--stand-in",
        ]
    )
    main(
        [
            "score",
            "--source",
            raw,
            "--sink",
            scored,
            "--folder",
            f"{folder}/scorer",
            "--stand-in",
        ]
    )
    main(["archive", "--source", scored, "--folder", f"{folder}/archive"])
    archived = rows(
        scan_scored_posts(spark, f"{folder}/archive/data"), "text", "sentiment"
    )
    assert sorted(archived) == [("awful crash", -9.25), ("great rally", 8.5)]


def test_aggregate_applies_window_and_watermark_options_and_logs_batches(
    spark, tmp_path, folder, caplog
):
    source = FakeStream(tmp_path / "in")
    source.send(scoring(0, 1), scoring(9, 2), scoring(12, 9))
    window_args = ["--seconds", "10", "--delay", "2 seconds"]
    main(
        [
            "aggregate",
            "--source",
            source.stream.location,
            "--folder",
            folder,
            *window_args,
        ]
    )
    assert rows(scan_window_aggregates(spark, f"{folder}/data").drop("date")) == [
        (at(0), at(10), 1.5)
    ]
    assert "batch 0: 3 records" in caplog.text and caplog.messages[-1].endswith(
        "ended."
    )


def test_flow_output_is_queryable_by_sql_and_reports(spark, tmp_path, folder):
    source = FakeStream(tmp_path / "in")
    database = database_for(folder)
    source.send({"id": "a", "text": "good start"})
    main(
        [
            "flow",
            "--source",
            source.stream.location,
            "--folder",
            folder,
            "--database",
            database,
            "--stand-in",
        ]
    )
    assert rows(spark.table(f"{database}.scored_posts"), "id", "sentiment") == [
        ("a", 4.0)
    ]
    reports = discover_queries()
    assert rows(reports["weekday_hour_profile"](spark, folder), "avg_sentiment") == [
        (4.0,)
    ]
    for name in ("reconcile_raw_and_scored", "late_record_audit", "window_gaps"):
        assert rows(reports[name](spark, folder)) == []


def test_missing_model_exits_instead_of_defaulting_to_stub(spark, folder):
    with pytest.raises(SystemExit, match="Name a model"):
        main(["score", "--source", folder, "--sink", folder, "--folder", folder])


@pytest.mark.parametrize(
    "command",
    [
        "republish --table {data}/scored_posts.parquet --sink {folder}/data",
        "load --table {data}/archive_files.parquet",
        "signal --source {data}/scored_stream.parquet --kind sliding",
        "alert --source {data}/scored_stream.parquet",
        "watch --source {data}/raw_stream.parquet --scored {data}/scored_stream.parquet",
        "live --source {data}/scored_stream.parquet",
        "upsert --source {data}/scored_stream.parquet --table {data}/scored_posts.parquet",
    ],
    ids=lambda command: command.split()[0],
)
def test_remaining_jobs_write_data_files(spark, data_root, folder, command):
    args = [
        token.format(data=data_root / "sf0.001", folder=folder)
        for token in command.split()
    ]
    main([*args, "--folder", folder])
    assert list_data_files(f"{folder}/data")


def test_redrive_republishes_records_quarantined_by_scorer(spark, tmp_path, folder):
    source = FakeStream(tmp_path / "in")
    source.send({"ID": "a", "Text": "good start"})
    scored = f"{folder}/scored"
    repaired = f"{folder}/mended"
    main(
        [
            "score",
            "--source",
            source.stream.location,
            "--sink",
            scored,
            "--folder",
            folder,
            "--stand-in",
        ]
    )
    main(
        [
            "redrive",
            "--table",
            f"{folder}/rejected",
            "--sink",
            repaired,
            "--folder",
            f"{folder}/redrive",
        ]
    )
    assert rows(spark.read.parquet(repaired), "partition_key") == [("a",)]


def test_query_accepts_parameters_and_writes_output(spark, data_dir, folder):
    options = ["--parameters", '{"keywords": ["wallet"]}', "--output", folder]
    main(["query", "keyword_sentiment_trend", "--data", data_dir, *options])
    assert set(rows(spark.read.parquet(folder), "keyword")) == {("wallet",)}
