"""Tests for batch scoring results and, most importantly, which requests are sent to the model."""

import math
import os
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException, StreamingQueryException

from moodline.models.hosted import HostedModel
from moodline.models.interface import SCORING_SETTINGS, PromptTemplate
from moodline.models.standin import FlakyScorer
from moodline.schemas import MODEL_REPLIES_SCHEMA, RAW_SCHEMA
from moodline.scoring import bulk, queries, rescoring, savings
from tests.doubles import RecordingModel, FatalErrorModel, stand_in_service
from tests.support import (
    DAY,
    arrow_table,
    assert_same_rows,
    at,
    list_data_files,
    make_df,
    iso,
    parse_utc_time,
    rows,
    make_scored_df,
    scoring,
    expected_stub_score,
    read_stored_rows,
)


def reply(call_id, post_id, answer, model="large", error=None):
    return call_id, post_id, model, at(call_id), None, [answer], error, None


def test_bulk_requests_use_custom_prompt_template(spark):
    posts = make_df(spark, [("a", None, "{text}"), (None, None, "no id")], RAW_SCHEMA)
    (request,) = bulk.build_bulk_requests(
        posts, PromptTemplate("Rate: ", "?")
    ).collect()
    assert request.asDict() == {
        "id": "a",
        "prompt": "Rate: {text}?",
        **SCORING_SETTINGS.sampling(),
    }


def test_apply_replies_is_idempotent_and_rewrites_only_affected_partitions(
    spark, folder
):
    next_day_post = {**scoring(0, 1.0, "b"), "timestamp": iso(DAY)}
    undated_post = {**scoring(0, 1.0), "timestamp": None}
    posts = make_scored_df(
        spark, [scoring(0, 1.0), scoring(0, 1.0, None), next_day_post, undated_post]
    )
    bulk.write_updatable_table(posts, folder)
    files_before = list_data_files(f"{folder}/created_on=2024-01-02")
    reply_rows = [
        reply(1, "a", "2"),
        reply(2, "a", "3"),
        reply(3, "a", "4", error="timeout"),
        reply(4, None, "5"),
    ]
    replies = make_df(
        spark, [*reply_rows, reply(5, "b", "6", model="small")], MODEL_REPLIES_SCHEMA
    )
    expected = [
        *[("a", 3.0, iso(2), True)] * 2,
        (None, 1.0, iso(0), False),
        ("b", 1.0, iso(0), False),
    ]
    for _ in range(2):
        updated_df = bulk.apply_replies(replies, "large", folder)
        assert_same_rows(
            rows(updated_df, "id", "sentiment", "processed_timestamp", "updated"),
            expected,
        )
    assert list_data_files(f"{folder}/created_on=2024-01-02") == files_before


def test_rescore_archive_scores_all_valid_posts_and_keeps_previous_scores(
    spark, data_dir
):
    rescored = rows(queries.rescore_archive(spark, data_dir))
    expected = [
        (post_id, created_at, text, expected_stub_score(text), previous_score)
        for post_id, created_at, text, previous_score, _ in read_stored_rows(
            data_dir, "scored_posts"
        )
        if None not in (post_id, text)
    ]
    assert_same_rows(
        [(*post, previous_score) for *post, _, previous_score in rescored], expected
    )
    assert all(
        re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", post[4]) for post in rescored
    )


def test_hosted_scores_include_model_name_and_are_null_on_failure(
    spark, data_dir, folder
):
    model = HostedModel(
        "", "stand-in (dry run)", math.inf, threads=1, transport=stand_in_service
    )
    result = rescoring.score_archive(
        spark, f"{data_dir}/raw_posts.parquet", model, folder
    )
    scored = rows(result, "id", "text", "sentiment", "error")
    expected = [
        (
            post_id,
            text,
            (
                None
                if text.startswith(("not bad", "flat day"))
                else expected_stub_score(text)
            ),
        )
        for post_id, _, text in read_stored_rows(data_dir, "raw_posts")
        if None not in (post_id, text)
    ]
    assert_same_rows([post[:3] for post in scored], expected)
    assert all(
        (error is not None) == text.startswith("not bad")
        for _, text, _, error in scored
    )
    assert set(rows(spark.read.parquet(f"{folder}/data"), "model_name")) == {
        ("stand-in (dry run)",)
    }


def test_score_archive_resumes_without_rescoring_committed_batches(
    spark, tmp_path, folder
):
    archive_dir = tmp_path / "raw"
    archive_dir.mkdir()
    for i, text in enumerate(["first", "second", "third"]):
        file = archive_dir / f"{i}.parquet"
        pq.write_table(
            arrow_table([(text, None, text), (None, None, text)], RAW_SCHEMA), file
        )
        os.utime(file, (i, i))
    failing_model = FatalErrorModel(lambda request: "third" in request.prompt)
    model = RecordingModel(tmp_path)

    with pytest.raises(StreamingQueryException, match="key revoked"):
        rescoring.score_archive(
            spark, str(archive_dir), failing_model, folder, task_bytes=1
        )
    scored = rescoring.score_archive(
        spark, str(archive_dir), model, folder, task_bytes=1
    )
    assert sorted(rows(scored, "id")) == [("first",), ("second",), ("third",)]
    assert model.texts() == ["third"]
    assert (
        rows(spark.read.parquet(f"{folder}/rejected"), "reject_reason")
        == [("missing_id",)] * 3
    )


def test_backfill_scores_only_unscored_posts_and_is_idempotent(spark, tmp_path, folder):
    make_scored_df(
        spark, [scoring(0, 1.0, "done"), scoring(0, 1.0, None)]
    ).write.parquet(folder)
    versions = [
        ("new", "soon", "a"),
        ("new", iso(1), "b"),
        ("new", iso(2), "d"),
        ("new", iso(2), "c"),
    ]
    raw_df = make_df(
        spark,
        [*versions, ("done", None, "x"), (None, None, "y"), ("blank", None, None)],
        RAW_SCHEMA,
    )
    model = RecordingModel(tmp_path)
    assert rows(
        rescoring.backfill_unscored_posts(raw_df, model, folder), "id", "text"
    ) == [("new", "c")]
    assert rows(rescoring.backfill_unscored_posts(raw_df, model, folder)) == []
    assert model.texts() == ["c"]
    assert spark.read.parquet(folder).count() == 3


def test_retries_send_only_unresolved_texts_and_resume_after_failure(
    spark, tmp_path, folder
):
    # FlakyScorer fails the first len(text) % 4 attempts for each text.
    texts = make_df(spark, [("four",), ("a",), ("ab",), ("abc",)], "text string")
    with pytest.raises(PythonException, match="key revoked"):
        rescoring.retry_scores(
            texts,
            FatalErrorModel(lambda request: request.attempt == 2, FlakyScorer()),
            folder,
        )
    model = RecordingModel(tmp_path, FlakyScorer())
    for _ in range(2):
        results = rows(
            rescoring.retry_scores(texts, model, folder), "text", "attempts", "resolved"
        )
    assert sorted(results) == [
        ("a", 2, True),
        ("ab", 3, True),
        ("abc", 3, False),
        ("four", 1, True),
    ]
    assert model.texts() == ["a", "ab", "ab", "abc", "abc"]
    assert rows(spark.read.parquet(f"{folder}/unresolved"), "text") == [("abc",)]


def test_score_with_cache_calls_model_once_per_uncached_text(spark, tmp_path):
    cached_scores = [
        scoring(1, 9.0, text="known"),
        scoring(2, 2.0, text="known"),
        scoring(3, 42.0, text="known"),
    ]
    archive_df = make_scored_df(
        spark, [*cached_scores, scoring(0, 0.0, text="good start")]
    )
    posts = make_df(
        spark, [("known",), ("Known",), ("good start",)] * 50, "text string"
    )
    model = RecordingModel(tmp_path)
    scored = savings.score_with_cache(posts, archive_df, model)
    expected = [
        ("known", 2.0, True),
        ("Known", -5.0, False),
        ("good start", 4.0, False),
    ] * 50
    for _ in range(2):
        assert_same_rows(rows(scored), expected)
    assert model.texts() == ["Known", "good start"]


def test_daily_sample_depends_on_seed_but_not_partitioning(spark):
    posts = make_df(
        spark, [(str(n % 90), iso(n % 2 * DAY), "t") for n in range(200)], RAW_SCHEMA
    )
    baseline, repartitioned, reseeded = (
        sorted(rows(savings.daily_sample(df, 10, seed)))
        for df, seed in ((posts, 1), (posts.repartition(5), 1), (posts, 2))
    )
    assert len(baseline) == 20
    assert baseline == repartitioned != reseeded


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    num_days = 200
    ids = ["copied"] * 20 + [str(n) for n in range(40)]
    posts = make_df(
        spark,
        [(post_id, iso(day * DAY), "t") for day in range(num_days) for post_id in ids],
        RAW_SCHEMA,
    )
    sample_counts = Counter(rows(savings.daily_sample(posts, 12, seed=0), "day", "id"))
    duplicate_counts = [
        count for (_, post_id), count in sample_counts.items() if post_id == "copied"
    ]
    # Sampling 12 of 60 rows selects 4 of the 20 duplicates on average, with a standard deviation of about 1.5.
    assert sum(duplicate_counts) / num_days == pytest.approx(
        4, abs=4 * 1.5 / math.sqrt(num_days)
    )
    assert all(
        count == 1
        for (_, post_id), count in sample_counts.items()
        if post_id != "copied"
    )


def test_daily_estimate_scores_only_sampled_posts(spark, tmp_path):
    posts = make_df(
        spark,
        [(str(n), iso(0), "good start") for n in range(50)] + [("b", iso(DAY), "")] * 2,
        RAW_SCHEMA,
    )
    model = RecordingModel(tmp_path)
    estimates = rows(savings.estimate_daily_sentiment(posts, model, budget=5))
    assert sorted(estimates) == [
        (at(0).date(), 50, 5, 4.0),
        (at(DAY).date(), 2, 2, -10.0),
    ]
    assert len(model.requests()) == 7


def test_sampled_estimates_lie_within_five_standard_errors(spark, data_dir):
    scores_by_day = defaultdict(list)
    for post_id, created_at, text in read_stored_rows(data_dir, "raw_posts"):
        if None not in (post_id, text, parse_utc_time(created_at)):
            scores_by_day[parse_utc_time(created_at).date()].append(
                expected_stub_score(text)
            )
    estimates = rows(queries.sampled_sentiment_estimate(spark, data_dir))
    assert {day: count for day, count, *_ in estimates} == {
        day: len(scores) for day, scores in scores_by_day.items()
    }
    for day, count, sample_size, estimate in estimates:
        tolerance = (
            5 * statistics.pstdev(scores_by_day[day]) / math.sqrt(sample_size)
            if sample_size < count
            else 1e-9
        )
        assert sample_size == min(count, 200)
        assert estimate == pytest.approx(
            statistics.fmean(scores_by_day[day]), abs=tolerance
        )


def test_collecting_estimate_twice_makes_no_extra_model_calls(spark, tmp_path):
    model = RecordingModel(tmp_path)
    posts = make_df(
        spark, [(str(n), iso(n), f"post {n}") for n in range(20)], RAW_SCHEMA
    )
    estimate = savings.estimate_daily_sentiment(posts, model, budget=5)
    assert rows(estimate) == rows(estimate)
    assert len(model.texts()) == 5
