"""Test the monitoring reports against hand-computed results. All records and model replies are synthetic."""

import json
import math
from datetime import date

from pyspark.sql import functions as F

from moodline.learning import calibration
from moodline.monitoring import (
    completeness,
    delays,
    lateness,
    models,
    quality,
    transport,
)
from moodline.operators.inference import FALLBACK_TEXT
from moodline.operators.replies import classify_replies
from moodline.schemas import (
    ENVELOPE_SCHEMA,
    MODEL_REPLIES_SCHEMA,
    RAW_SCHEMA,
    WINDOWS_SCHEMA,
)
from moodline.session import session_settings
from tests.support import (
    DAY,
    HOUR,
    MULTI_TASK_CONF,
    assert_same_rows,
    at,
    make_envelope_df,
    make_df,
    iso,
    payload,
    rows,
    make_scored_df,
    scoring,
    collect_shuffle_stats,
)


def stream(spark, *records):
    """Build an envelope DataFrame from (arrival second, payload) tuples, with optional shard and partition key."""
    padded = (
        (*record, "s", "k")[:4] if len(record) == 2 else record for record in records
    )
    return make_df(
        spark,
        ((n, s, k, payload(p), at(t)) for n, (t, p, s, k) in enumerate(padded)),
        ENVELOPE_SCHEMA,
    )


def calls(spark, *answers):
    """Build a model call log from (post ID, model, answer) tuples, one call per second.

    An answer of None marks a failed call. The first call is duplicated in the log.
    """
    log_rows = [
        (
            n,
            post_id,
            model,
            at(n),
            at(n + 1),
            [answer or "5"],
            None if answer else "timeout",
            None,
        )
        for n, (post_id, model, answer) in enumerate(answers)
    ]
    return make_df(spark, [*log_rows, log_rows[0]], MODEL_REPLIES_SCHEMA)


def test_reconcile_reports_most_severe_discrepancy(spark):
    raw = [
        (id, None, "t")
        for id in ("fine", "lost", "lost", "edited", "edited", "twice", None)
    ]
    scored = [scoring(0, 1.0, id) for id in ("fine", "stray", "twice", "twice")] + [
        scoring(0, 1.0, "edited", None)
    ]
    assert_same_rows(
        rows(
            completeness.reconcile(
                make_df(spark, raw, RAW_SCHEMA), make_scored_df(spark, scored)
            )
        ),
        [
            ("lost", 2, 0, "unscored"),
            ("stray", 0, 1, "no_raw_post"),
            ("edited", 2, 1, "text_differs"),
            ("twice", 1, 2, "repeated"),
        ],
    )


def test_shard_coverage_counts_duplicates_and_is_null_without_valid_records(spark):
    a = '{"id":"a","text":""}'
    b = '{"id":"b","text":""}'
    raw_df = stream(
        spark, (0, a), (1, a), (HOUR - 1e-6, b), (HOUR, "oops"), (HOUR, None)
    )
    result = completeness.compute_shard_coverage(raw_df, stream(spark, (0, a), (9, a)))
    assert_same_rows(
        rows(result),
        [("s", at(0), 3, 60, 3, 2, 2 / 3), ("s", at(HOUR), 2, 4, 0, 0, None)],
    )


def test_peak_load_tracks_records_and_bytes_separately_and_breaks_ties_by_smallest_key(
    spark,
):
    records = stream(
        spark,
        (0, "x", "s", "b"),
        (0.9, "x", "s", "b"),
        (1, "xxxxx", "s", "a"),
        (2, None, "s", "a"),
    )
    assert rows(transport.peak_load(records)) == [("s", at(0), 4, 2, 5, "a", 0.5)]


def test_resend_at_deduplication_window_boundary_is_detected(spark):
    records = stream(
        spark,
        (0, "x"),
        (10, "x"),
        (10.000001, "x"),
        (5, "x", "s", "other"),
        (0, ""),
        (1, ""),
    )
    assert_same_rows(
        rows(transport.resend_coverage(records, [10, 60])),
        [(10, 2, 1, 0.5), (60, 2, 2, 1.0)],
    )


def test_adjacent_and_nested_windows_leave_no_gap_and_gaps_are_half_open(spark):
    intervals = [(0, 600), (60, 120), (600, 660), (2 * HOUR, 3 * HOUR), (5000, 5000)]
    windows_df = make_df(
        spark,
        [(at(start), at(end), None, None) for start, end in intervals],
        WINDOWS_SCHEMA,
    )
    scored_df = make_scored_df(
        spark, [scoring(second, None) for second in (659, 660, HOUR, 2 * HOUR)]
    )
    assert rows(completeness.find_fillable_gaps(windows_df, scored_df)) == [
        (at(660), at(2 * HOUR), 6540, 2)
    ]


def test_latency_percentiles_use_nearest_rank(spark):
    posts = [
        {**scoring(100, 1.0), "timestamp": iso(100 - latency)}
        for latency in (-1, *range(2, 22))
    ]
    result = delays.compute_hourly_latency(
        make_scored_df(spark, [*posts, {**scoring(0, 1.0), "timestamp": "soon"}])
    )
    assert rows(result) == [(at(0), 21, 1, 11.0, 20.0, 21.0)]


def test_stage_latency_uses_first_arrival_of_each_post(spark):
    post = {"id": "a", "timestamp": iso(0)}
    scored_df = stream(
        spark, (12, scoring(5, 1)), (99, scoring(3, 1)), (9, scoring(1, 1, "stray"))
    )
    latency_df = delays.compute_stage_latency(
        stream(spark, (2, post), (50, post)), scored_df
    )
    result = rows(latency_df, "stage", "post_count", "max_seconds")
    assert_same_rows(
        result, [("publishing", 1, 2.0), ("scoring", 1, 3.0), ("delivery", 1, 7.0)]
    )


def test_post_cannot_leave_backlog_before_entering(spark):
    raw = make_df(
        spark,
        [
            ("a", iso(0), ""),
            ("a", iso(70), ""),
            ("b", iso(59), ""),
            ("early", iso(60), ""),
        ],
        RAW_SCHEMA,
    )
    scored = [
        scoring(DAY, 1.0, "a"),
        scoring(2 * DAY, 1.0, "a"),
        scoring(1, 1.0, "early"),
        scoring(1, 1.0, "stray"),
    ]
    result = delays.compute_backlog_by_minute(raw, make_scored_df(spark, scored))
    assert_same_rows(
        rows(result), [(at(0), 2, 0, 2), (at(60), 1, 1, 2), (at(DAY), 0, 1, 1)]
    )


def test_record_is_late_when_watermark_reaches_window_end(spark):
    records = make_envelope_df(
        spark,
        [
            scoring(89, 9),
            scoring(10, 1),
            scoring(90, 9),
            scoring(59, 5),
            scoring(60, 9),
        ],
    )
    assert rows(lateness.find_late_records(records)) == [
        (3, "a", at(59), at(60), at(60))
    ]
    assert rows(lateness.compute_late_data_impact(records)) == [
        (at(0), 1, 1, 1.0, 3.0, -2.0)
    ]
    result = rows(lateness.compare_watermark_delays(records, [29, 30, 31]))
    assert_same_rows(
        result, [(29, 5, 2, 1, 0.4), (30, 5, 1, 1, 0.2), (31, 5, 0, 0, 0.0)]
    )


def test_field_profile_distinguishes_json_types_and_name_case(spark):
    records = make_envelope_df(
        spark,
        [{"id": "a"}, {"id": 7, "ID": None}, {"id": "7"}, json.dumps([{"id": 1}])],
    )
    assert_same_rows(
        rows(quality.profile_payload_fields(records, RAW_SCHEMA)),
        [
            ("id", "string", True, 2, at(0), at(2)),
            ("id", "number", True, 1, at(1), at(1)),
            ("ID", "null", False, 1, at(1), at(1)),
        ],
    )


def test_each_score_falls_in_exactly_one_quality_category(spark):
    posts = [
        scoring(0, score)
        for score in (None, math.nan, -math.inf, 10.25, -0.0, 10.0, -10.0)
    ]
    invalid_date_post = {
        **scoring(0, 1.0, None, None),
        "processed_timestamp": "2024-02-30T00:00:00",
    }
    result = quality.daily_score_quality(
        make_scored_df(spark, [*posts, invalid_date_post])
    )
    assert_same_rows(
        rows(result),
        [
            ("2024-01-01", 7, 1, 2, 1, 1, 2, 0, 0, 6),
            ("unknown", 1, 0, 0, 0, 0, 1, 1, 1, 0),
        ],
    )


def test_drift_puts_max_score_in_last_bucket(spark):
    posts = [scoring(0, 10.0), scoring(0, -0.25), scoring(DAY, 9.0), scoring(DAY, 10.5)]
    result = quality.distribution_drift(make_scored_df(spark, posts))
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert result.count() == 40
    assert_same_rows(
        rows(result.filter("post_count > 0")),
        [
            (day1, -1, 1, 0.5, None, None),
            (day1, 9, 1, 0.5, None, None),
            (day2, 9, 1, 1.0, 0.5, 0.5),
        ],
    )


def test_outages_require_fallback_majority_and_merge_adjacent_windows(spark):
    counts = {DAY - 600: (2, 1), DAY: (1, 0), DAY + 600: (1, 1), DAY + 1200: (1, 0)}
    posts = [
        ("a", iso(t), text)
        for t, (failed, ok) in counts.items()
        for text in [FALLBACK_TEXT] * failed + [None] * ok
    ]
    result = quality.detect_generation_outages(make_df(spark, posts, RAW_SCHEMA))
    assert_same_rows(
        rows(result),
        [(at(DAY - 600), at(DAY + 600), 4, 3), (at(DAY + 1200), at(DAY + 1800), 1, 1)],
    )


def test_common_prefixes_ignore_case_punctuation_short_posts_and_fallback_text(spark):
    texts = [
        "To the moon",
        "to, THE moon! now",
        "To the moon",
        "only one like it",
        "two words",
        *[FALLBACK_TEXT] * 2,
    ]
    result = quality.find_common_prefixes(
        make_df(spark, [(None, None, text) for text in texts], RAW_SCHEMA)
    )
    assert rows(result) == [("to the moon", 3, 2, 0.75)]


def test_usage_deduplicates_calls_and_measures_latency_of_completed_calls_only(spark):
    completed = (
        1,
        "a",
        "m",
        at(0),
        at(3),
        ["5"],
        None,
        {"prompt_tokens": 7, "completion_tokens": None},
    )
    others = [
        (2, "a", "m", at(59), None, None, "timeout", None),
        (3, "a", "m", at(60), at(61), [], None, None),
    ]
    result = models.compute_hourly_usage(
        make_df(spark, [completed, completed, *others], MODEL_REPLIES_SCHEMA)
    )
    assert rows(result) == [("m", at(0), 3, 1, 7, 0, 2.0, 2)]


def test_replies_are_classified_and_failures_summarized(spark):
    log_df = calls(
        spark,
        *(
            ("a", "m", answer)
            for answer in (" 6\nbecause", "0", "7/10", "3/5", "1e999", None)
        ),
    )
    assert rows(
        classify_replies(log_df).orderBy("call_id"), "status", "answer", "sentiment"
    ) == [
        ("ok", "6", 6.0),
        ("ok", "0", 0.0),
        *(("unparsed", answer, 0.0) for answer in ("7/10", "3/5", "1e999")),
        ("failed", None, 0.0),
    ]
    assert rows(models.compute_fallback_bias(log_df)) == [
        ("m", 6, 2, 1, 1.0, 3.0, -2.0)
    ]
    assert_same_rows(
        rows(models.summarize_unparsable_answers(log_df)),
        [("m", "9/9", 2, "3/5", 0.4), ("m", "9a9", 1, "1e999", 0.2)],
    )


def test_retry_outcomes_count_attempts_up_to_first_valid_answer(spark):
    answers = {
        "a": [None, "1", "2", None],
        "b": ["no", "3"],
        "c": [None, "no"],
        None: ["1"],
    }
    log_df = calls(
        spark,
        *(
            (post_id, "m", answer)
            for post_id, attempts in answers.items()
            for answer in attempts
        ),
    )
    assert_same_rows(
        rows(models.summarize_retry_outcomes(log_df)),
        [("m", 2, True, 2, 2), ("m", 2, False, 1, 0)],
    )


def test_model_agreement_uses_latest_valid_scores_and_correlation_requires_variance(
    spark,
):
    answers = {
        "a": ["x9", "x2", "xno", "y4", "z1"],
        "b": ["x0", "y-2", "z1"],
        "c": ["x1"],
    }
    log_df = calls(
        spark,
        *(
            (post_id, call[0], call[1:])
            for post_id, attempts in answers.items()
            for call in attempts
        ),
    )
    assert_same_rows(
        rows(models.compute_model_agreement(log_df)),
        [
            ("x", "y", 2, 0.0, 2.0, 0.5, 1.0),
            ("x", "z", 2, 0.0, 1.0, 0.5, None),
            ("y", "z", 2, 0.0, 3.0, 0.5, None),
        ],
    )


def test_consistency_deduplicates_rows_and_zero_is_not_a_sign_flip(spark):
    scores = {
        "flips": [(0, -1.0), (1, 1.0), (2, 3.0)],
        "zero": [(0, 0.0), (1, 0.0)],
        "copied": [(0, 1.0)] * 2,
    }
    posts = [
        scoring(second, score, "a", text)
        for text, history in scores.items()
        for second, score in history
    ]
    result = models.compute_consistency_by_text(make_scored_df(spark, posts))
    assert_same_rows(
        rows(result),
        [
            ("flips", 3, -1.0, 3.0, 1.0, 2.0, True),
            ("zero", 2, 0.0, 0.0, 0.0, 0.0, False),
        ],
    )


def test_consistency_does_not_shuffle_texts_that_occur_once(spark, monkeypatch):
    shuffled_row_counts = []
    materialize = models.materialize

    def count_and_materialize(df):
        shuffled_row_counts.extend(
            count for columns, count in collect_shuffle_stats(df) if "text" in columns
        )
        return materialize(df)

    monkeypatch.setattr(models, "materialize", count_and_materialize)
    posts = [scoring(0, 1.0, text=f"text {number}") for number in range(2000)] + [
        scoring(0, 2.0),
        scoring(1, 2.0),
    ]
    with session_settings(spark, MULTI_TASK_CONF):
        result = count_and_materialize(
            models.compute_consistency_by_text(make_scored_df(spark, posts))
        )
    assert rows(result) == [("t", 2, 2.0, 2.0, 2.0, 0.0, False)]
    assert sum(shuffled_row_counts) < 200


def test_consistency_handles_edge_case_rows_and_hash_collisions(spark, monkeypatch):
    missing_id = [{"text": "", "sentiment": score} for score in (-1.0, -1.0, 1.0, 3.0)]
    scored_twice = [
        scoring(0, 2.0, id, text) for id in ("a", None) for text in ("up", "UP", None)
    ]
    scored_once = [
        scoring(0, score, text="Up") for score in (1.0, 1.0, None, math.nan, math.inf)
    ]
    expected = [
        ("", 3, -1.0, 3.0, 1.0, 2.0, True),
        *((text, 2, 2.0, 2.0, 2.0, 0.0, False) for text in ("up", "UP")),
    ]
    with session_settings(spark, MULTI_TASK_CONF):
        for posts in ([], scored_once[:1]):
            assert (
                rows(models.compute_consistency_by_text(make_scored_df(spark, posts)))
                == []
            )
        for hash_fn in (F.xxhash64, F.length):
            monkeypatch.setattr(F, "xxhash64", hash_fn)
            assert_same_rows(
                rows(
                    models.compute_consistency_by_text(
                        make_scored_df(spark, missing_id + scored_twice + scored_once)
                    )
                ),
                expected,
            )


def test_score_revision_is_a_change_from_previous_finite_score(spark):
    history = [(0, 1.0), (1, 1.0), (2, math.nan), (3, 0.0), (3, 5.0)]
    posts = [scoring(*entry) for entry in history] + [scoring(9, 2.0, "b")]
    assert rows(models.get_score_revisions(make_scored_df(spark, posts))) == [
        ("a", at(3), 5.0, at(1), 1.0)
    ]


def test_linear_calibration_and_weighted_consensus(spark):
    scores = {"exact": [0, 1, 2, 42], "rough": [0, 0, 1], "flat": [1, 1, 1]}
    log_df = calls(
        spark,
        *(
            (post_id, model, str(x))
            for model, values in scores.items()
            for post_id, x in zip("abcd", values)
        ),
    )
    production = [
        scoring(0, y, post_id)
        for post_id, y in [("a", 1.0), ("a", 0.0), ("b", 3.0), ("c", 5.0), ("d", 7.0)]
    ]
    calibrations = calibration.fit_calibrations(
        calibration.build_score_pairs(log_df, make_scored_df(spark, production))
    )
    expected = [
        ("exact", 3, 2.0, 1.0, 0.0),
        ("rough", 3, 3.0, 2.0, (2 / 3) ** 0.5),
        ("flat", 3, None, None, None),
    ]
    assert_same_rows(rows(calibrations), expected, tolerance=1e-7)
    # The weights are 1 / 0.25 ** 2 = 16 for "exact" and 3 / 2 for "rough".
    expected_consensus = [
        ("a", 2, 19 / 17.5, 1.0),
        ("b", 2, 51 / 17.5, 1.0),
        ("c", 2, 5.0, 0.0),
    ]
    assert_same_rows(
        rows(calibration.consensus(log_df, calibrations)), expected_consensus
    )
