"""Tests for model inference in Spark. Prompts and completions are synthetic."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodline.models.interface import SCORING_SETTINGS, FatalModelError, PromptTemplate
from moodline.models.standin import StandInScorer, StandInWriter
from moodline.operators.inference import (
    FALLBACK_TEXT,
    build_score_prompt,
    complete_prompts,
    enrich_posts,
    generate_text,
    parse_score,
)
from tests.doubles import RecordingModel, StubModel
from tests.support import assert_same_rows, at, make_df, rows

NUMERIC_COMPLETIONS = {
    " 7.5 ": 7.5,
    "\t-3\r": -3,
    "\u00a07": 7,
    "+2": 2,
    ".5": 0.5,
    "5.": 5,
    "1e1": 10,
    "42": 42,
}
NON_NUMERIC_COMPLETIONS = [
    None,
    "",
    "Score: 4",
    "- 5",
    *". 7/10 8,5 1d 0x1p3 1_0 ٧ nan inf 1e999".split(),
]
SCORES_BY_TEXT = {
    "great rally": 8.5,
    "good start": 4.0,
    "not bad": 0.0,
    "flat day": 0.0,
    "awful crash": -9.25,
    "": -10.0,
}


def make_string_df(spark, name, values):
    return make_df(spark, [(value,) for value in values], f"{name} string")


@pytest.mark.parametrize("fallback", [0.0, None])
def test_parse_score_requires_entire_completion_to_be_finite_decimal(spark, fallback):
    parsed = parse_score(
        make_string_df(
            spark, "answer", [*NUMERIC_COMPLETIONS, *NON_NUMERIC_COMPLETIONS]
        ),
        "answer",
        fallback,
    )
    assert dict(rows(parsed)) == {
        **NUMERIC_COMPLETIONS,
        **dict.fromkeys(NON_NUMERIC_COMPLETIONS, fallback),
    }


def test_prompt_contains_full_unescaped_text(spark):
    text = ' {0} "%s"\n\nScore: ' + "é" * 20_000
    prompts = build_score_prompt(
        make_string_df(spark, "text", [text]), template=PromptTemplate("<", ">")
    )
    assert rows(prompts, "prompt") == [(f"<{text}>",)]


@pytest.mark.parametrize("threads", [1, 4])
def test_complete_prompts_returns_first_choice_or_error_per_row(spark, threads):
    choices_by_prompt = {
        "two": ["1\nwhy", "2"],
        "none": [],
        "null": [None],
        "half": ["a\ud83d"],
    }
    model = StubModel(
        lambda request: choices_by_prompt[request.prompt], threads=threads
    )
    prompts = make_string_df(
        spark, "prompt", [*choices_by_prompt, "raises", None]
    ).coalesce(1)
    completions = complete_prompts(prompts, model, SCORING_SETTINGS)
    actual = rows(
        completions.select(
            "prompt", "reply.completion", F.col("reply.error").isNotNull()
        )
    )
    failures = [(prompt, None, True) for prompt in ("none", "null", "raises", None)]
    assert_same_rows(actual, [("two", "1", False), ("half", "a?", False), *failures])


def test_fatal_model_error_fails_job_instead_of_scoring_zero(spark):
    def raise_fatal_error(request):
        raise FatalModelError("key revoked")

    with pytest.raises(PythonException, match="key revoked"):
        enrich_posts(
            make_string_df(spark, "text", ["a"]), StubModel(raise_fatal_error)
        ).collect()


def test_one_connection_per_task_and_one_call_per_row_with_downstream_filter(
    spark, tmp_path
):
    model = RecordingModel(tmp_path)
    model.tasks = 3
    posts = spark.range(0, 60, numPartitions=1).select(
        F.col("id").cast("string").alias("text")
    )
    assert len(rows(enrich_posts(posts, model).filter("sentiment = -9"))) == 10
    assert model.connections() == 3
    assert model.texts() == sorted(map(str, range(60)))


def test_scoring_request_includes_score_range_and_sampling_settings(spark, tmp_path):
    model = RecordingModel(tmp_path)
    enrich_posts(make_string_df(spark, "text", ["a"]), model).collect()
    (request,) = model.requests()
    assert "-10.0" in request["prompt"] and " 10.0" in request["prompt"]
    assert request["settings"] == {
        "max_tokens": 20,
        "temperature": 0.2,
        "top_p": 1.0,
        "frequency_penalty": 0.0,
        "presence_penalty": 0.0,
        "stop": "\n",
        "chat": False,
    }


def test_enrich_posts_preserves_columns_and_overwrites_sentiment(spark):
    schema = (
        "text string, prompt string, reply string, sentiment double, arrived timestamp"
    )
    posts = make_df(
        spark, [(text, "p", "r", 99.0, at(5.9)) for text in SCORES_BY_TEXT], schema
    )
    expected = [
        (text, "p", "r", score, at(5.9), "2024-01-01T00:00:05Z")
        for text, score in SCORES_BY_TEXT.items()
    ]
    assert_same_rows(
        rows(enrich_posts(posts, StandInScorer(), clock="arrived")), expected
    )


def test_processed_timestamp_is_set_when_each_model_call_completes(spark):
    def respond_slowly(request):
        time.sleep(1.05)
        return ["1"]

    start_time = datetime.now(UTC)
    timestamps = rows(
        enrich_posts(
            make_string_df(spark, "text", "ab"), StubModel(respond_slowly, tasks=1)
        ),
        "processed_timestamp",
    )
    first, second = sorted(
        datetime.fromisoformat(timestamp) for (timestamp,) in timestamps
    )
    assert start_time < first < second <= datetime.now(UTC)


def test_generate_text_trims_completion_and_falls_back_on_failure(spark, tmp_path):
    # The chat messages are synthetic test data.
    system_prompt = "be brief"
    messages = [
        (system_prompt, "\u3000a post\n"),
        (None, " "),
        (system_prompt, "not bad at all"),
        (system_prompt, None),
    ]
    model = RecordingModel(tmp_path, StandInWriter())
    generated = generate_text(
        make_df(spark, messages, "system_prompt string, user_prompt string"), model
    )
    expected = [
        ("a post", False),
        ("", False),
        (FALLBACK_TEXT, True),
        (FALLBACK_TEXT, True),
    ]
    assert_same_rows(rows(generated, "text", "used_fallback"), expected)
    assert {
        (request["system"], request["prompt"]) for request in model.requests()
    } == set(messages[:3])
    expected_settings = {
        "max_tokens": 50,
        "temperature": 0.7,
        "chat": True,
        "stop": None,
    }
    assert all(
        expected_settings.items() <= request["settings"].items()
        for request in model.requests()
    )
