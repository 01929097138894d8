"""Tests for the ML models: held-out accuracy, data leakage, and inference with saved models."""

import math
import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from moodline.learning import distill, forecast, queries, topics
from moodline.operators.records import decode_records, is_scorable
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA
from moodline.sources.dataset import load_table
from moodline.sources.streams import read_stream_earliest
from moodline.streaming.runner import append_files, await_all
from tests.hostile import write_tables
from tests.support import (
    DAY,
    HOUR,
    FakeStream,
    assert_same_rows,
    at,
    make_df,
    expected_hourly_means,
    iso,
    parse_utc_time,
    rows,
    make_scored_df,
    scoring,
    read_stored_rows,
)

TEST_FROM = datetime.fromisoformat(queries.TEST_SPLIT_START)
PHRASE_SCORES = {
    "wonderful": 9.0,
    "not wonderful": -4.0,
    "terrible": -9.0,
    "not terrible": 3.0,
}
TOPIC_WORDS = {
    "mining": ["rig", "hash", "pool", "power"],
    "wallet": ["key", "seed", "vault", "backup"],
    "policy": ["law", "court", "vote", "tax"],
}


def rmse(pairs):
    return math.sqrt(statistics.fmean((a - b) ** 2 for a, b in pairs))


def data_set(folder, posts):
    folder.mkdir()
    return write_tables(
        folder, {"scored_posts": [tuple(post.values()) for post in posts]}
    )


def make_labeled_posts():
    return [
        scoring(0, score, text=f"day {n} is {phrase}")
        for n in range(30)
        for phrase, score in PHRASE_SCORES.items()
    ]


def test_distilled_model_beats_mean_baseline_on_held_out_posts(spark, data_dir):
    training, held_out = [], []
    for id, _, text, score, time in read_stored_rows(data_dir, "scored_posts"):
        if text is not None and score and abs(score) <= 10 and parse_utc_time(time):
            (training if parse_utc_time(time) < TEST_FROM else held_out).append(
                (id, text, score)
            )
    predictions = rows(queries.distill_sentiment_model(spark, data_dir))
    assert_same_rows([post[:3] for post in predictions], held_out)
    baseline = statistics.fmean(score for *_, score in training)
    assert rmse(post[2:] for post in predictions) <= 0.6 * rmse(
        (score, baseline) for *_, score in held_out
    )
    assert len({(text, predicted) for _, text, _, predicted in predictions}) == len(
        {post[1] for post in held_out}
    )


def test_held_out_labels_do_not_leak_into_distilled_model(spark, tmp_path):
    posts = [
        *make_labeled_posts(),
        *[scoring(DAY, -10.0, text=f"day {n} is wonderful") for n in range(200)],
    ]
    predictions = queries.distill_sentiment_model(
        spark, data_set(tmp_path / "data", posts), iso(DAY)
    )
    assert min(rows(predictions, "predicted")) > (5,)


def test_saved_scorer_handles_arbitrary_text_in_batch_and_streaming(
    spark, tmp_path, folder
):
    trained_model = distill.train_scorer(
        make_scored_df(spark, make_labeled_posts()), f"{folder}/scorer"
    )
    texts = [
        "so wonderful",
        "is not wonderful",
        "is not terrible",
        "",
        "最高 📉",
        "wonderful " * 5000,
        None,
    ]
    expected = rows(
        trained_model.transform(
            make_df(spark, [(text,) for text in texts], "text string")
        )
    )
    assert all(-10 <= predicted <= 10 for _, predicted in expected)
    assert [predicted > 0 for _, predicted in expected[:3]] == [True, False, True]

    source = FakeStream(tmp_path / "in")
    source.send(*({"text": text} for text in texts))
    stream = decode_records(
        read_stream_earliest(spark, source.stream), RAW_SCHEMA
    ).select("text")
    loaded_model = distill.load_scorer(f"{folder}/scorer")
    await_all(
        append_files(
            loaded_model.transform(stream), f"{folder}/data", f"{folder}/checkpoint"
        )
    )
    assert_same_rows(rows(spark.read.parquet(f"{folder}/data")), expected)


def test_distilled_scores_on_raw_stream_approximate_llm_scores(spark, data_dir):
    def load_scorable_records(table, schema):
        return decode_records(load_table(spark, data_dir, table), schema).filter(
            is_scorable()
        )

    llm_scores = dict(
        rows(
            distill.select_training_posts(
                load_scorable_records("scored_stream", SCORED_SCHEMA)
            ),
            "id",
            "sentiment",
        )
    )
    predictions = queries.score_stream_with_distilled_model(spark, data_dir)
    columns = ["sequence_number", *RAW_SCHEMA.names]
    assert_same_rows(
        rows(predictions, *columns),
        rows(load_scorable_records("raw_stream", RAW_SCHEMA), *columns),
    )
    error = rmse(
        (llm_scores[id], score)
        for id, score in rows(predictions, "id", "sentiment")
        if id in llm_scores
    )
    assert error <= 0.6 * statistics.pstdev(llm_scores.values())


def test_forecast_beats_mean_baseline_on_held_out_hours(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    means = expected_hourly_means(data_dir)
    predictions = rows(queries.forecast_hourly_sentiment(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [row for row in means.items() if row[0] >= TEST_FROM],
    )
    baseline = statistics.fmean(
        mean for hour, mean in means.items() if hour < TEST_FROM
    )
    total_abs_error = sum(
        abs(actual - predicted) for _, actual, predicted in predictions
    )
    assert total_abs_error <= 0.75 * sum(
        abs(actual - baseline) for _, actual, _ in predictions
    )


def test_forecast_uses_only_past_hours_and_handles_gaps(spark, tmp_path):
    hours = [*range(60), 100, 101]

    def run_forecast(changed_from):
        posts = [
            scoring(n * HOUR, 9.0 if n >= changed_from else math.sin(n / 5))
            for n in hours
        ]
        data_dir = data_set(
            tmp_path / str(changed_from), [*posts, scoring(50 * HOUR, math.nan)]
        )
        predictions = queries.forecast_hourly_sentiment(spark, data_dir, iso(48 * HOUR))
        return sorted(rows(predictions, "hour_start", "forecast"))

    original = run_forecast(changed_from=999)
    changed = run_forecast(changed_from=55)
    assert_same_rows(original[:8], changed[:8])
    assert original[7][0] == at(55 * HOUR) and original[8] != changed[8]
    assert len(original) == 14 and all(math.isfinite(value) for _, value in original)


def test_saved_forecaster_predicts_next_hour(spark, folder):
    posts = make_scored_df(
        spark, [scoring(n * HOUR, 5 * math.sin(n * math.tau / 24)) for n in range(102)]
    )
    features = forecast.build_hourly_features(posts)
    forecast.train_forecaster(features.filter(F.col("actual").isNotNull()), folder)
    predictions = PipelineModel.load(folder).transform(
        features.filter(F.col("actual").isNull())
    )
    assert min(rows(predictions, "hour_start", "forecast")) == (
        at(102 * HOUR),
        pytest.approx(5, abs=0.3),
    )


def learned_topics(spark, texts):
    """Fit a topic model and return its table with a mapping from topic ID to words."""
    model = topics.learn_topics(
        make_df(
            spark, [(text, None) for text in texts], "text string, sentiment double"
        )
    )
    return model, dict(rows(model.groupBy("topic_id").agg(F.collect_list("word"))))


def test_synthetic_topics_are_recovered_and_assigned_to_posts_without_hashtags(spark):
    rng = random.Random(0)
    texts = [
        f"the {' and the '.join(rng.sample(words, 2))} look {rng.choice(list(PHRASE_SCORES))} #{topic}{n % 2}"
        for topic, words in TOPIC_WORDS.items()
        for n in range(300)
    ]
    model, words_by_topic = learned_topics(spark, [*texts, None, "", "#"])
    expected_topics = (
        {*words, f"{topic}0", f"{topic}1"} for topic, words in TOPIC_WORDS.items()
    )
    assert sorted(map(sorted, words_by_topic.values())) == sorted(
        map(sorted, expected_topics)
    )

    wallet_topic_id = next(
        topic_id for topic_id, words in words_by_topic.items() if "seed" in words
    )
    expected = [
        ("My SEED, my vault, your law", wallet_topic_id),
        ("looks terrible", 0),
        (None, 0),
    ]
    posts = make_df(spark, [(text,) for text, _ in expected], "text string")
    assert_same_rows(
        rows(topics.with_topic(posts, model), "text", "topic_id"), expected
    )


def test_rare_and_large_vocabulary_topics_are_recovered_without_hashtags(spark):
    rng = random.Random(0)
    filler = [f"filler{i}" for i in range(30)]

    def make_text(topic: str, *extra_words: str) -> str:
        words = [
            *extra_words,
            *rng.sample([f"{topic}_{n}" for n in range(4)], 3),
            *rng.sample(filler, 3),
        ]
        return " ".join(rng.sample(words, len(words)))

    texts = [
        make_text(f"s{n}", f"s{n}_w{word}")
        for n in range(12)
        for word in range(450)
        for _ in range(7)
    ]
    _, words_by_topic = learned_topics(
        spark, texts + [make_text("rare") for _ in range(30)]
    )
    prefix_counts = [
        Counter(word.partition("_")[0] for word in words)
        for words in words_by_topic.values()
    ]
    assert sorted(map(dict, prefix_counts), key=str) == sorted(
        [{"rare": 4}, *({f"s{n}": 454} for n in range(12))], key=str
    )


def test_topic_counts_cover_all_timestamped_posts_and_no_topic_dominates(
    spark, data_dir
):
    trend = rows(
        queries.discover_post_topics(spark, data_dir), "topic_id", "day", "post_count"
    )
    times = [
        parse_utc_time(time)
        for (time,) in read_stored_rows(data_dir, "scored_posts", "processed_timestamp")
    ]
    counts_by_day = Counter()
    counts_by_topic = Counter()
    for topic, day, count in trend:
        counts_by_day[day] += count
        counts_by_topic[topic] += count
    assert counts_by_day == Counter(time.date() for time in times if time)
    assert (
        len(counts_by_topic) >= 5
        and max(counts_by_topic.values()) < 0.4 * counts_by_topic.total()
    )
