"""Test physical plan properties whose performance impact only shows at scale."""

import re

import pytest

from moodline.archive.windows import compute_batch_windows
from moodline.cli import discover_queries
from moodline.models.standin import StandInScorer
from moodline.operators.inference import enrich_posts
from moodline.operators.records import (
    decode_records,
    encode_records,
    split_valid_records,
)
from moodline.operators.windows import finite_records, window_avg_sentiment
from moodline.schemas import RAW_SCHEMA, SCORED_SCHEMA
from moodline.session import session_settings
from moodline.sources.dataset import load_table
from tests.support import MULTI_TASK_CONF, physical_plan

TIMESTAMP_AND_SENTIMENT_SCHEMA = "sentiment:double,processed_timestamp:string"


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), re.MULTILINE)


def get_read_schemas(df):
    return set(re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df)))


def test_window_averages_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, data_dir
):
    windows_df = compute_batch_windows(load_table(spark, data_dir, "scored_posts"))
    operators = [
        name
        for name in get_plan_operators(windows_df)
        if name in ("HashAggregate", "Exchange")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    assert get_read_schemas(windows_df) == {TIMESTAMP_AND_SENTIMENT_SCHEMA}


def test_payload_is_parsed_once_regardless_of_field_filters(spark, data_dir):
    plan = physical_plan(
        window_avg_sentiment(
            finite_records(load_table(spark, data_dir, "scored_stream"))
        )
    )
    assert plan.count("from_json(") == 1
    assert plan.count("RLIKE(") == 1


def test_scoring_uses_single_arrow_udf_evaluation_and_no_shuffle(spark, data_dir):
    valid_df, _ = split_valid_records(
        decode_records(load_table(spark, data_dir, "raw_stream"), RAW_SCHEMA)
    )
    operators = get_plan_operators(
        encode_records(
            enrich_posts(valid_df, StandInScorer()).select(*SCORED_SCHEMA.names)
        )
    )
    assert [name for name in operators if "Python" in name or "Exchange" in name] == [
        "ArrowEvalPython"
    ]


@pytest.mark.parametrize(
    "name",
    [
        "sentiment_rollup",
        "sentiment_moving_average",
        "sentiment_anomalies",
        "score_distribution_drift",
        "window_length_tradeoff",
    ],
)
def test_time_series_queries_push_down_filters_and_prune_text_column(
    spark, data_dir, name
):
    series_df = discover_queries()[name](spark, data_dir)
    assert get_read_schemas(series_df) == {TIMESTAMP_AND_SENTIMENT_SCHEMA}
    assert "PushedFilters: [IsNotNull(sentiment), GreaterThan" in physical_plan(
        series_df
    )
    assert "SinglePartition" not in physical_plan(series_df)


@pytest.mark.parametrize(
    "name",
    [
        "extreme_posts_per_day",
        "trending_hashtags",
        "sample_posts_for_review",
        "sentiment_shift_by_hashtag",
    ],
)
def test_daily_top_n_queries_apply_partial_limit_before_shuffle(spark, data_dir, name):
    with session_settings(spark, MULTI_TASK_CONF):
        assert re.search(
            r"row_number\(\), \d+, Partial",
            physical_plan(discover_queries()[name](spark, data_dir)),
        )


@pytest.mark.parametrize(
    "name", ["reconcile_raw_and_scored", "model_agreement", "copy_flood_impact"]
)
def test_queries_comparing_repeated_rows_avoid_joins(spark, data_dir, name):
    operators = get_plan_operators(discover_queries()[name](spark, data_dir))
    assert not [
        operator
        for operator in operators
        if "Join" in operator or "Cartesian" in operator
    ]
