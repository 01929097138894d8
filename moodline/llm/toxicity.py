"""Toxicity scoring based on a weighted lexicon.

A text's density is the total weight of its lexicon matches per 100 words, and a logistic function maps the
density to a score. The lexicon is seeded with a short list of insults. Training on labelled documents adds the
words and stems that are far more likely in toxic texts than in clean ones, and fits the logistic function.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moodline.llm.arrays import TokenizedTexts, offsets_to_run_ids, text_slices
from moodline.llm.frames import (
    share,
    text_or_empty,
    with_computed_columns,
    with_lookup_row,
)
from moodline.llm.lexicon import STEM_WILDCARD, Lexicon, normalize_words
from moodline.llm.logistic import fit_logistic, sigmoid
from moodline.plans.workspace import Scratch

# Common English insults weighted by severity, with exceptions for harmless phrases that contain one.
INSULTS = Lexicon(
    weights={
        **dict.fromkeys(["kill yourself", "go to hell", "piece of shit"], 2.0),
        **dict.fromkeys(
            [
                "asshole*",
                "bastard*",
                "cretin*",
                "dumbass*",
                "idiot*",
                "imbecile*",
                "moron*",
            ],
            1.0,
        ),
        **dict.fromkeys(["loser", "losers", "scum", "scumbag*", "stupid"], 1.0),
        **dict.fromkeys(
            ["disgusting", "dumb", "jerk", "pathetic", "shut up", "trash", "worthless"],
            0.6,
        ),
    },
    exceptions=(
        "idiot proof",
        "knee jerk",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bin",
        "trash can",
    ),
)

# Added to each text's word count so that a single match does not flag a very short text.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(3, 8)
# Minimum number of toxic texts needed to learn a term, and number of candidates validated per lexicon slot.
_MIN_TEXTS, _SHORTLIST = 3, 10
# Maximum expected fraction of false discoveries among learned terms with the same counts.
_MAX_FALSE_DISCOVERY_RATE = 0.2
# Resolution and upper bound of the sqrt(density) histogram used to fit the logistic function.
_BINS_PER_UNIT, _MAX_ROOT = 100, 10


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon and logistic coefficients. The score is `sigmoid(slope * sqrt(density) + intercept)`."""

    lexicon: Lexicon = INSULTS
    slope: float = 8.0
    intercept: float = -7.0


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel = ToxicityModel(),
    max_labelled: int = 200_000,
    max_terms: int = 2000,
    min_ratio: float = 20.0,
) -> ToxicityModel:
    """Extend a model's lexicon and refit its coefficients on the documents in `labels` (`doc_id`, `toxic`).

    Up to `max_labelled` ids are sampled by hash. A term is learned if it is at least `min_ratio` times as likely
    in a toxic text as in a clean one and passes the false discovery rate check. The `max_terms` terms with the
    strongest evidence are kept. Null ids and labels are ignored, and an id with any toxic label counts as toxic.
    Returns `base_model` unless both classes are present.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    with Scratch() as scratch:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        labelled = with_lookup_row(
            texts,
            "label",
            F.col("doc_id"),
            scratch.keep(doc_labels.limit(max_labelled)),
        )
        examples = scratch.keep(labelled.select("text", "label.toxic"))
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return base_model
        learned_weights = _select_discriminative_terms(
            examples,
            _SampleCounts(class_counts[True], class_counts[False], min_ratio),
            max_terms,
            scratch,
        )
        lexicon = Lexicon(
            {**base_model.lexicon.weights, **learned_weights},
            base_model.lexicon.exceptions,
        )
        return ToxicityModel(lexicon, *_fit_score_curve(examples, lexicon, base_model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text_col: str = "text"
) -> DataFrame:
    """Add `n_hits`, `density` and `score` columns. Scores range from 0 to 1, and 0.5 or higher is toxic.

    Each score depends only on the row's text and needs no shuffle, so duplicate rows get equal scores and empty
    input gives empty output. A null text is treated as empty and scored as having no matches. Long texts are
    never truncated. Input columns that share a name with an output are replaced, and all others are preserved.
    """
    broadcast_model = share(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> tuple:
        weight, hit_counts, word_counts = broadcast_model.value.lexicon.weigh(texts)
        density = 100 * weight / (word_counts + _SMOOTHING_WORDS)
        return (
            hit_counts,
            density,
            sigmoid(
                broadcast_model.value.slope * np.sqrt(density)
                + broadcast_model.value.intercept
            ),
        )

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        score_batch,
        "n_hits long, density double, score double",
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total and toxic document frequency of every word and stem, per slice of examples."""
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            words = normalize_words(batch["text"][row_slice])
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)
            doc_word_pairs = _distinct(
                offsets_to_run_ids(words.offsets) << 32 | words.codes
            )
            for stem_length, vocab_terms in _terms_of(words):
                terms = vocab_terms.dictionary_encode()
                doc_term_pairs = _distinct(
                    doc_word_pairs >> 32 << 32
                    | terms.indices.to_numpy()[doc_word_pairs & 0xFFFFFFFF]
                )
                term_ids = doc_term_pairs & 0xFFFFFFFF
                n_terms = len(terms.dictionary)
                counts = np.bincount(term_ids, minlength=n_terms), np.bincount(
                    term_ids[is_toxic[doc_term_pairs >> 32]], minlength=n_terms
                )
                term_counts = pa.record_batch(
                    [terms.dictionary, *counts], names=["term", "texts", "toxic"]
                )
                yield term_counts.filter(
                    pc.greater(pc.utf8_length(terms.dictionary), stem_length)
                )


def _terms_of(words: TokenizedTexts) -> Iterator[tuple[int, pa.Array]]:
    """Yield (stem length, terms) for the vocabulary: whole words with length 0, then the stems of each length."""
    yield 0, (whole_words := words.vocabulary.cast(pa.string()))
    for length in _STEM_LENGTHS:
        yield length, pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(whole_words, 0, length), STEM_WILDCARD, ""
        )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


@dataclass(frozen=True)
class _SampleCounts:
    """Number of `toxic` and `clean` texts in the training sample. Term counts may be numbers or columns."""

    toxic: int
    clean: int
    min_ratio: float

    def ratio(self, toxic_count, clean_count):
        return (toxic_count / self.toxic) / ((clean_count + 1) / self.clean)

    def tells(self, toxic_count, clean_count):
        return (toxic_count >= _MIN_TEXTS) & (
            self.ratio(toxic_count, clean_count) >= self.min_ratio
        )

    def chance(self, toxic_count: int, clean_count: int) -> float:
        """Return the binomial probability of these counts for a term that is independent of the label."""
        toxic_rate = self.toxic / (self.toxic + self.clean)
        log_combinations = (
            math.lgamma(toxic_count + clean_count + 1)
            - math.lgamma(toxic_count + 1)
            - math.lgamma(clean_count + 1)
        )
        return math.exp(
            log_combinations
            + toxic_count * math.log(toxic_rate)
            + clean_count * math.log1p(-toxic_rate)
        )


def _select_discriminative_terms(
    examples: DataFrame, sample: _SampleCounts, max_terms: int, scratch: Scratch
) -> dict[str, float]:
    """Select terms and their weights. A term common in toxic texts and absent from clean ones has a weight near 1.

    In a large vocabulary, some rare words occur only in toxic texts by chance. To limit false discoveries,
    terms with the same (toxic, clean) counts are selected only if they far outnumber those expected by chance.
    A term covered by a stem of equal or greater weight is dropped and does not count towards `max_terms`.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    term_counts = scratch.keep(
        examples.mapInArrow(_count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(F.col("texts") - toxic).alias("clean"))
        .filter(toxic + clean >= _MIN_TEXTS)
    )
    candidates = term_counts.filter(sample.tells(toxic, clean))
    evidence_desc = F.desc(toxic * F.log(sample.ratio(toxic, clean)))
    validated = _validate_candidates(
        candidates.orderBy(evidence_desc, "term").take(_SHORTLIST * max_terms),
        examples,
        sample,
    )
    n_terms_by_doc_freq = dict(term_counts.groupBy(toxic + clean).count().collect())
    n_terms_by_counts = Counter(validated.values())
    weights, evidence = {}, {}
    for term, counts in validated.items():
        if (
            n_terms_by_doc_freq.get(sum(counts), 1) * sample.chance(*counts)
            <= _MAX_FALSE_DISCOVERY_RATE * n_terms_by_counts[counts]
        ):
            ratio = sample.ratio(*counts)
            weights[term], evidence[term] = ratio / (ratio + sample.min_ratio), counts[
                0
            ] * math.log(ratio)
    non_redundant = [
        term
        for term in weights
        if all(
            weights.get(stem, 0) < weights[term] for stem in _get_broader_stems(term)
        )
    ]
    return {
        term: weights[term]
        for term in sorted(non_redundant, key=lambda term: (-evidence[term], term))[
            :max_terms
        ]
    }


def _validate_candidates(
    candidates: list[Row], examples: DataFrame, sample: _SampleCounts
) -> dict[str, tuple[int, int]]:
    """Return the adjusted (toxic, clean) counts of the candidates that remain discriminative after two checks.

    Duplicates of one toxic text would make all its rare words look discriminative, so a term's toxic count is
    capped at the number of distinct words that precede it in toxic texts. A stem must also stay discriminative
    without the matches of its best longer term. Otherwise "disgusting" would add "dis*" and flag "distant".
    """
    context_counts = _count_contexts(
        examples.filter("toxic"), [row.term for row in candidates]
    )
    sorted_candidates = sorted(
        candidates, key=lambda row: (context_counts[row.term], row.clean)
    )
    best_longer_by_stem = {
        stem: row for row in sorted_candidates for stem in _get_broader_stems(row.term)
    }
    validated = {}
    for term, toxic_count, clean_count in candidates:
        capped_count = min(toxic_count, context_counts[term])
        longer = best_longer_by_stem.get(term)
        adds_signal = not longer or sample.tells(
            context_counts[term] - context_counts[longer.term],
            clean_count - longer.clean,
        )
        if sample.tells(capped_count, clean_count) and adds_signal:
            validated[term] = capped_count, clean_count
    return validated


def _get_broader_stems(term: str) -> set[str]:
    return {
        term.removesuffix(STEM_WILDCARD)[:length] + STEM_WILDCARD
        for length in _STEM_LENGTHS
    } - {term}


def _count_contexts(examples: DataFrame, terms: list[str]) -> dict[str, int]:
    """Count the distinct words that immediately precede each of `terms`."""

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_terms = pa.array(terms, pa.string())
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = normalize_words(batch["text"][row_slice])
                for _, vocab_terms in _terms_of(words):
                    positions = np.flatnonzero(
                        pc.is_in(vocab_terms, target_terms).to_numpy(
                            zero_copy_only=False
                        )[words.codes]
                    )
                    prev_words = words.vocabulary.cast(pa.string()).take(
                        words.codes[positions - 1]
                    )
                    columns = [
                        vocab_terms.take(words.codes[positions]),
                        pc.if_else(np.isin(positions, words.offsets), "", prev_words),
                    ]
                    yield pa.record_batch(columns, names=["term", "before"])

    contexts = examples.select("text").mapInArrow(
        extract_contexts, "term string, before string"
    )
    return dict(contexts.distinct().groupBy("term").count().collect())


def _fit_score_curve(
    examples: DataFrame, lexicon: Lexicon, base_model: ToxicityModel
) -> list[float]:
    sqrt_density_bin = (
        F.round(F.least(F.sqrt("density"), F.lit(_MAX_ROOT)) * _BINS_PER_UNIT)
        / _BINS_PER_UNIT
    )
    bins = score_toxicity(examples, ToxicityModel(lexicon)).groupBy(sqrt_density_bin)
    bin_centers, toxic_rates, counts = np.array(
        sorted(bins.agg(F.avg(F.col("toxic").cast("int")), F.count("*")).collect())
    ).T
    features = np.column_stack([bin_centers, np.ones(len(bin_centers))])
    return fit_logistic(
        features,
        toxic_rates,
        counts,
        prior=np.array([base_model.slope, base_model.intercept]),
    ).tolist()
