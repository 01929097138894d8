"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodline.llm.personal_data import (
    find_personal_data,
    find_spans,
    fit_span_model,
    fit_to_counts,
    redact_personal_data,
)
from moodline.llm.queries import personal_data_spans
from tests.llm.corpus import (
    documents,
    read_input_records,
    edge_case_records,
    sort_records,
    to_sorted_tuples,
    with_conflicting_columns,
)

PRIOR = fit_to_counts([], np.zeros(0))
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+-( )é🙂07",
    "255",
    "256",
    "0000",
    "1.2.3",
    "4111 1111 1111 1111",
    "+1 555",
    "x@y.z",
]


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, matched_text: str) -> bool:
        digits = [int(char) for char in matched_text if char.isdigit()]
        luhn_sum = sum(digits[::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, matched_text.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(text: str) -> list:
    return find_spans(pa.array([text]), PRIOR)[0]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=600, deadline=None)
def test_exact_spans_match_regex_reference(text):
    assert [span[:3] for span in detect_spans(text) if span.exact] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "text"),
    [
        ("email", "write to <jo.doe [at] example [dot] org> today"),
        ("ip", "from <2001:db8:85a3::8a2e:370:7334> at noon"),
        ("card", "room 12 <4111111111111111>"),
        ("card", "my visa is <4111 1111 1111 1112>"),
        ("phone", "ring <(212) 555-0142> now"),
        ("phone", "Tel: <2125550142>"),
        ("iban", "pay to <DE89 3704 0044 0532 0130 00>."),
        ("national_id", "it is <123-45-6789>"),
        ("secret", 'password = "<hunter2hunter3>"'),
        ("name", "ask Dr. <Maria Quellmann> first"),
        ("name", "ask Mrs <Quellmann> first"),
        ("address", "at <12 Elm Tree Road>, upstairs"),
    ],
)
def test_labeler_votes_detect_spans_missed_by_exact_rules(kind, text):
    assert detect_spans(re.sub("[<>]", "", text)) == [
        (kind, text.index("<"), text.index(">") - 1, False)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "order 2125550142 left at 12:30:45",
        "ISBN 9780000000002 and serial 123-45-6789",
        "the General Public License of the United States",
        "password = changeme, token: expired",
        "version 300.1.2.3 weighs 1234567890 kg",
    ],
)
def test_no_false_positives_on_text_resembling_pii(text):
    assert detect_spans(text) == []


def test_em_estimates_labeler_reliability_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.8, 0.91, 0.83, 0.88, 0.85])
    true_labels = np.where(rng.random((50_000, 1)) < 0.075, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((50_000, 5)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 5)) < 0.8)
    )
    counts = Counter((*row, 0, 0, 0, 0) for row in votes.tolist())
    model = fit_to_counts(list(counts), np.array(list(counts.values()), float))
    assert list(model.reliabilities.values()) == pytest.approx(
        true_reliabilities, abs=0.01
    )
    assert (
        np.mean(
            model.accepts([(*row, 0, 0, 0, 0) for row in votes])
            == (true_labels[:, 0] > 0)
        )
        > 0.98
    )


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a@", "a.", "+1", "+1 (", "token=", "a [at] "]
)
def test_long_repetitive_text_is_scanned_in_linear_time(unit):
    assert detect_spans(unit * (200_000 // len(unit)) + "\nx@y.z")[-1].kind == "email"


def test_redaction_masks_only_detected_spans(spark):
    pii_texts = {
        60: "🙂 a@b.example, +1 (212) 555-0142.",
        61: "mail 10.0.0.1@host.example now",
    }
    docs = with_conflicting_columns(
        documents(spark, [*edge_case_records(), *pii_texts.items()]),
        "spans",
        "description",
        "n",
    )
    model = fit_span_model(docs)
    redacted_df = redact_personal_data(docs, model)
    assert redacted_df.columns == docs.columns
    expected = [
        *edge_case_records(),
        (60, "🙂 <EMAIL>, <PHONE>."),
        (61, "mail <EMAIL> now"),
    ]
    assert to_sorted_tuples(redacted_df, "doc_id", "text") == sort_records(expected)
    assert to_sorted_tuples(
        find_personal_data(docs, model).filter("size(spans) > 0"), "doc_id"
    ) == [(60,), (61,)]


def test_empty_input_returns_prior_model_and_no_rows(spark):
    model = fit_span_model(documents(spark, []))
    assert model.reliabilities == PRIOR.reliabilities
    assert find_personal_data(documents(spark, []), model).collect() == []


def test_query_counts_hashes_and_lists_exact_spans(spark, data_dir):
    results_by_id = {
        doc_id: rest
        for doc_id, *rest in to_sorted_tuples(personal_data_spans(spark, data_dir))
    }
    for doc in read_input_records(data_dir):
        *counts, digest, reported_spans = results_by_id[doc["doc_id"]]
        exact_spans = [
            ":".join(map(str, span)) for span in reference_spans(doc["text"])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in exact_spans) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(exact_spans).encode()).hexdigest()
        assert set(exact_spans) <= set(reported_spans.split(","))
        assert not reported_spans or re.search("[0-9]|AKIA", doc["text"])
