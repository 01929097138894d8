"""Personal data (PII) detection and redaction using weak supervision.

Exact rules detect emails, IP addresses, card numbers and phone numbers, and their spans are always kept.
High-recall patterns generate additional candidates, on which regex, gazetteer and context labelers vote.
No manual labels are needed: expectation-maximisation estimates each labeler's reliability from vote
agreement across the corpus (Dawid and Skene, 1979), and the resulting soft labels train a logistic
classifier that accepts or rejects each candidate (Ratner et al., 2016).
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.arrays import text_slices
from moodline.llm.frames import text_or_empty, unique_column_name, with_computed_columns
from moodline.llm.labelers import EXACT_RULES, KINDS, LABELERS, extract_digits
from moodline.llm.logistic import fit_logistic, sigmoid

# A candidate's raw features are its votes plus four categorical features: kind, length, digit ratio and
# preceding character class. These cardinalities limit the table collected during fitting to 78,732 rows.
_FEATURE_CARDINALITIES = (len(KINDS), 4, 3, 3)

# Priors: the odds that a candidate is PII, and each labeler's pseudo-counts of correct and incorrect votes.
# Reliabilities are clipped so that one vote is never enough to accept a candidate, but two unopposed votes are.
_PRIOR_ODDS = 0.08
_PRIOR_HITS, _PRIOR_MISSES = 17, 3
_RELIABILITY_RANGE = (0.79, 0.92)

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, exact: boolean>>"


class Span(NamedTuple):
    """The code point range [`start`, `end`). `exact` marks spans found by a rule rather than the classifier."""

    kind: str
    start: int
    end: int
    exact: bool


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler accuracies and classifier weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def accepts(self, raw_features: list[tuple]) -> np.ndarray:
        return _features(raw_features) @ self.weights > 0


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the labeler reliabilities and the classifier on all candidates in the full texts.

    Spark counts the candidates by feature combination, and both fits use only those counts. If there are
    no candidates, as with empty input, the model equals the prior.
    """

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for chunk in text_slices(batch[0]):
                counts.update(
                    raw_features
                    for _, _, raw_features in _iter_candidates(batch[0][chunk])
                )
        columns = [
            pa.array(counts.keys(), pa.list_(pa.int32())),
            pa.array(counts.values(), pa.int64()),
        ]
        yield pa.record_batch(columns, names=["description", "n"])

    partial_counts_df = docs.select(text_or_empty(text)).mapInArrow(
        count_candidates, "description array<int>, n long"
    )
    rows = sorted(partial_counts_df.groupBy("description").sum("n").collect())
    return fit_to_counts(
        [row[0] for row in rows], np.array([row[1] for row in rows], float)
    )


def fit_to_counts(
    raw_features: list, counts: np.ndarray, steps: int = 100
) -> SpanModel:
    """Estimate reliabilities with EM, then train the classifier on the posteriors with the vote weights as prior."""
    features = _features(raw_features)
    votes = features[:, : len(LABELERS)]
    reliabilities = np.full(len(LABELERS), _PRIOR_HITS / (_PRIOR_HITS + _PRIOR_MISSES))
    vote_weights = np.zeros(features.shape[1])
    vote_weights[-1] = np.log(_PRIOR_ODDS)
    for _ in range(steps):
        vote_weights[: len(LABELERS)] = np.log(reliabilities / (1 - reliabilities))
        posteriors = sigmoid(features @ vote_weights)
        hits = (
            (counts * posteriors) @ (votes > 0)
            + (counts * (1 - posteriors)) @ (votes < 0)
            + _PRIOR_HITS
        )
        reliabilities = np.clip(
            hits / (counts @ (votes != 0) + _PRIOR_HITS + _PRIOR_MISSES),
            *_RELIABILITY_RANGE,
        )
    weights = fit_logistic(features, posteriors, counts, prior=vote_weights)
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Add a `spans` array with the fields of `Span`, sorted by start offset and then by `KINDS` order.

    Spans of different kinds may overlap, but candidates contained in an exact span are skipped. Rows are
    processed independently, in linear time and without a shuffle, so duplicate rows get identical spans
    and empty input gives empty output. Null texts are treated as empty and have no spans. Texts are never
    truncated. Input columns with the same name as an output column are overwritten; all others are preserved.
    """
    return with_computed_columns(
        docs,
        text_or_empty(text),
        lambda texts: [find_spans(texts, model)],
        f"spans {_SPANS_TYPE}",
    )


def redact_personal_data(
    docs: DataFrame, model: SpanModel, text: str = "text"
) -> DataFrame:
    """Replace each span with a tag such as `<EMAIL>`, merging overlapping spans under the first one's tag.

    All rows and columns are preserved. Texts with no spans, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list:
        spans_by_row = find_spans(texts, model)
        return [
            [
                _mask_spans(texts[row].as_py(), spans) if spans else None
                for row, spans in enumerate(spans_by_row)
            ]
        ]

    redacted_df = with_computed_columns(
        docs,
        text_or_empty(text),
        redact_batch,
        f"{(temp_col := unique_column_name())} string",
    )
    return redacted_df.withColumn(text, F.coalesce(temp_col, text)).drop(temp_col)


def find_spans(texts: pa.Array, model: SpanModel) -> list[list[Span]]:
    """Return the sorted PII spans for each text."""
    spans_by_row = [[] for _ in range(len(texts))]
    exact_masks: dict[int, bytearray] = {}
    for kind, rule in EXACT_RULES.items():
        for row, text in _iter_matching_texts(texts, rule.screen):
            for start, end in rule.spans(text):
                spans_by_row[row].append(Span(kind, start, end, exact=True))
                if row not in exact_masks:
                    exact_masks[row] = bytearray(len(text))
                exact_masks[row][start:end] = b"\1" * (end - start)
    candidates = list(_iter_candidates(texts))
    for (row, span, _), accepted in zip(
        candidates, model.accepts([c[2] for c in candidates])
    ):
        if accepted and (
            row not in exact_masks or 0 in exact_masks[row][span.start : span.end]
        ):
            spans_by_row[row].append(span)
    kinds = list(KINDS)
    return [
        sorted(spans, key=lambda s: (s.start, kinds.index(s.kind), s.end))
        for spans in spans_by_row
    ]


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Iterate over the (row index, text) pairs matching `pattern`. RE2 prefilters much faster than Python."""
    rows = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(rows.to_pylist(), texts.take(rows).to_pylist())


def _iter_candidates(texts: pa.Array) -> Iterator[tuple[int, Span, tuple]]:
    """Yield the row index, span and raw features of each candidate."""
    for kind_index, (name, kind) in enumerate(KINDS.items()):
        for row, text in _iter_matching_texts(texts, kind.candidate):
            for start, end in kind.spans(text):
                length = end - start
                prev_char = text[start - 1 : start]
                digit_bucket = 3 * len(extract_digits(text[start:end])) // (length + 1)
                categories = (
                    kind_index,
                    min(3, length // 8),
                    digit_bucket,
                    (prev_char != " ") + bool(prev_char.strip()),
                )
                yield row, Span(name, start, end, exact=False), (
                    *kind.votes(text, start, end),
                    *categories,
                )


def _features(raw_features: list) -> np.ndarray:
    """Build the feature matrix: labeler votes, one-hot encoded categorical features and an intercept."""
    matrix = np.array(raw_features, int).reshape(
        -1, len(LABELERS) + len(_FEATURE_CARDINALITIES)
    )
    one_hot = (
        np.eye(size)[column]
        for size, column in zip(_FEATURE_CARDINALITIES, matrix[:, len(LABELERS) :].T)
    )
    return np.hstack([matrix[:, : len(LABELERS)], *one_hot, np.ones((len(matrix), 1))])


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
