"""Tests for the timestamp, text and score column expressions."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from moodline.functions import scores, sql_string, text, times
from tests.support import at, make_df, rows


def apply(spark, function, values, data_type="string"):
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in rows(input_df.select(function(F.col("value")).alias("result")))
    ]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamps = [
        "2024-01-01T00:00:05Z",
        "2024-01-01T00:00:05",
        "2024-01-01 00:00:05.000",
        "2024-01-01T02:00:05+02:00",
        "2023-12-31T20:30:05-03:30",
    ]
    assert apply(spark, times.parse_time, timestamps) == [at(5)] * 5


def test_parse_time_truncates_to_microseconds(spark):
    assert apply(spark, times.parse_time, ["2024-01-01T00:00:05.123456789Z"]) == [
        at(5.123456)
    ]


def test_partial_and_invalid_timestamps_parse_to_null(spark):
    texts = [
        None,
        "",
        "bad",
        "2024",
        "2024-01-01",
        "00:00:05",
        "2024-1-1T0:0:5",
        "2024-01-01T00:00:05Z\n",
    ]
    texts += [
        "2024-02-30T10:00:00Z",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:05 UTC",
        "05/03/2024 10:15",
    ]
    assert apply(spark, times.parse_time, texts) == [None] * len(texts)


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.format_created, "2024-03-10T02:30:07.000250"),
        (times.format_processed, "2024-03-10T02:30:07Z"),
        (times.format_day, "2024-03-10"),
        (times.utc_day, date(2024, 3, 10)),
        (times.utc_hour, 2),
        (times.week_start, datetime(2024, 3, 4)),
        (
            lambda time: times.format_bound(times.period_start(time, 600)),
            "2024-03-10 02:30:00",
        ),
        (
            lambda time: times.shift(time, times.DAY),
            datetime(2024, 3, 11, 2, 30, 7, 250),
        ),
    ],
)
def test_time_functions_use_utc_during_session_time_zone_dst_gap(
    spark, function, expected
):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 7, 250)
    assert apply(spark, function, [dst_gap_time, None], "timestamp") == [expected, None]


def test_format_created_always_emits_six_fractional_digits(spark):
    assert apply(spark, times.format_created, [at(3)], "timestamp") == [
        "2024-01-01T00:00:03.000000"
    ]


def test_words_are_runs_of_letters_digits_and_underscores(spark):
    texts = ["Hash-RATE up_2 #Café, 最高だ!", "cafe\u0301 x² İs", "📉 ...", None]
    expected = [
        ["hash", "rate", "up_2", "café", "最高だ"],
        ["cafe", "x", "i\u0307s"],
        [],
        None,
    ]
    assert apply(spark, text.words, texts) == expected


def test_phrase_joins_words_with_single_spaces(spark):
    assert apply(spark, text.phrase, ["“Hash-RATE”\tΟΔΟΣ.Β", "...", None]) == [
        "hash rate οδος β",
        "",
        None,
    ]


def test_opening_returns_first_n_words_or_empty_if_too_short(spark):
    texts = [
        "... One, TWO—three four",
        "one two three",
        "onetwo three",
        "!" * 20_000,
        None,
    ]
    prefixes = apply(spark, lambda column: text.opening(column, 3), texts)
    assert prefixes == ["one two three", "one two three", "", "", None]


def test_hashtags_are_extracted_after_any_hash_and_deduplicated(spark):
    assert apply(spark, text.hashtags, ["a#B ##c #b! # #", "none"]) == [["b", "c"], []]


def test_strip_space_trims_all_and_only_unicode_whitespace(spark):
    separators = set("\x1c\x1d\x1e\x1f")
    whitespace = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    )
    texts = [f"{whitespace}a b{whitespace}", whitespace, "\u200ba"]
    assert apply(spark, text.strip_space, texts) == ["a b", "", "\u200ba"]


def test_score_validity_predicates(spark):
    values = [None, math.nan, math.inf, -math.inf, 10.25, -10.0, 0.0, -0.0]
    assert apply(spark, scores.is_finite, values, "double") == [
        None,
        *[False] * 3,
        *[True] * 4,
    ]
    assert apply(spark, scores.is_on_scale, values, "double") == [
        None,
        *[False] * 4,
        True,
        True,
        True,
    ]
    assert apply(spark, scores.is_trusted, values, "double") == [
        None,
        *[False] * 4,
        True,
        False,
        False,
    ]


def test_sql_string_escapes_quotes_and_backslashes(spark):
    value = "it's a \\n \\' \"path\""
    assert spark.sql(f"SELECT {sql_string(value)}").first()[0] == value
