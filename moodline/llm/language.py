"""Language identification for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams, counted over all training texts. A
document is modelled as a mixture in which each word is drawn from one language and scored by its n-grams.
Expectation-maximisation (EM) estimates the mixture proportions, and a language is selected only if it
improves the likelihood by more than a penalty (based on Lui, Lau and Baldwin, 2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    flatten_bytes,
    sizes_to_offsets,
    sum_runs,
    split_words,
    text_slices,
)
from moodline.llm.frames import share, text_or_empty, with_computed_columns

UNDETERMINED = "und"

# A model stores 2**BUCKET_BITS values per language, so these two limits bound the collect and broadcast sizes.
BUCKET_BITS = 17
MAX_LANGUAGES = 256

_ORDERS = 4
_SMOOTHING = 0.01
_EM_STEPS = 12
_RESULTS = (
    "lang_pred string, score double, languages array<string>, proportions array<double>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted `languages` and their n-gram bucket log-probabilities, one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, text: str = "text", lang: str = "lang"
) -> LanguageModel:
    """Fit per-language n-gram distributions on the full texts, ignoring rows with no language or no letters.

    Each task pre-aggregates its counts before the shuffle, so skew towards one language adds no cost.
    Raises `ValueError` if there are more than `MAX_LANGUAGES` languages.
    """
    examples_df = labelled_df.select(
        F.col(lang).cast("string").alias("lang"), text_or_empty(text).alias("text")
    )
    examples_df = examples_df.filter(F.col("lang").isNotNull())
    languages = sorted(
        row.lang
        for row in examples_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds {MAX_LANGUAGES} languages at most.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), 1 << BUCKET_BITS))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in text_slices(texts):
                    counts[languages.index(language.as_py())] += _count_ngrams(
                        _normalize_words(texts[chunk])
                    )
        lang_ids, buckets = np.nonzero(counts)
        yield pa.record_batch(
            [lang_ids, buckets, counts[lang_ids, buckets]],
            names=["language", "bucket", "n"],
        )

    partial_counts_df = examples_df.mapInArrow(
        count_ngrams, "language long, bucket long, n double"
    )
    lang_ids, buckets, totals = (
        partial_counts_df.groupBy("language", "bucket").sum("n").toArrow().columns
    )
    counts = np.zeros((len(languages), 1 << BUCKET_BITS))
    counts[lang_ids.to_numpy(), buckets.to_numpy()] = totals.to_numpy()
    observed = counts.any(axis=1)
    return LanguageModel(
        [name for name, seen in zip(languages, observed) if seen],
        _smooth_counts(counts[observed]),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    penalty: float = 2.0,
    min_gain: float = 0.02,
) -> DataFrame:
    """Add each text's detected `languages` and their word `proportions`, in descending order of proportion.

    `lang_pred` is the top language, and `score` is its proportion in the fit over all languages. For a text
    of n words, each additional language must improve the log-likelihood by `penalty * ln(n + 1) + min_gain * n`.
    Ties are broken by language name.

    Null texts, texts with no letters, and all texts under an empty model get `und`, a score of 0 and no
    languages. Each row is classified from its own text without a shuffle, so duplicate rows get identical
    results and empty input gives empty output. Texts are never truncated. Input columns with the same name
    as an output column are overwritten; all others are preserved.
    """
    broadcast_model = share(docs.sparkSession, model)
    languages = model.languages

    def identify_batch(texts: pa.Array) -> Iterator[tuple]:
        results = [(UNDETERMINED, 0.0, [], [])] * len(texts)
        words = _normalize_words(texts)
        if languages and len(words.codes):
            nonempty_rows = np.flatnonzero(word_counts := np.diff(words.offsets))
            likelihoods = _compute_word_likelihoods(
                words.vocabulary, broadcast_model.value
            ).take(words.codes, axis=1)
            penalties = (
                penalty * np.log1p(word_counts[nonempty_rows])
                + min_gain * word_counts[nonempty_rows]
            )
            full_mix, best_mix = _select_languages(
                likelihoods, word_counts[nonempty_rows], penalties
            )
            for row, scores, proportions in zip(
                nonempty_rows, full_mix.T.clip(0, 1).tolist(), best_mix.T.tolist()
            ):
                lang_ids = sorted(
                    (i for i, p in enumerate(proportions) if p),
                    key=lambda i: -proportions[i],
                )
                detected = [languages[i] for i in lang_ids]
                results[row] = (
                    detected[0],
                    scores[lang_ids[0]],
                    detected,
                    [proportions[i] for i in lang_ids],
                )
        return zip(*results)

    slice_bytes = SLICE_BYTES // max(1, len(languages) // 8)
    return with_computed_columns(
        docs,
        text_or_empty(text),
        identify_batch,
        _RESULTS,
        lambda t: text_slices(t, slice_bytes),
    )


def _normalize_words(texts: pa.Array) -> TokenizedTexts:
    """Return the words containing a letter, lowercased and space-padded, with non-letters replaced by spaces."""
    words = split_words(texts)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )[words.codes]
    letters = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", " "
    )
    padded = pc.binary_join_element_wise(
        "", pc.ascii_trim(letters, " ").cast(pa.string()), "", " "
    )
    return TokenizedTexts(
        padded, words.codes[has_letter], sizes_to_offsets(has_letter)[words.offsets]
    )


def _iter_ngram_buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash bucket at each byte for each n-gram order. N-grams crossing a word boundary get bucket 0."""
    remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    ngrams = np.zeros(len(data), np.uint32)
    for order in range(_ORDERS):
        ngrams = ngrams << 8 | np.roll(data, -order)
        yield np.where(
            remaining_bytes > order,
            ngrams * np.uint32(0x9E3779B1) >> (32 - BUCKET_BITS),
            0,
        )


def _count_ngrams(words: TokenizedTexts) -> np.ndarray:
    data, offsets = flatten_bytes(words.vocabulary)
    weights = np.repeat(
        np.bincount(words.codes, minlength=len(words.vocabulary)), np.diff(offsets)
    ).astype(float)
    counts = sum(
        np.bincount(buckets, weights, 1 << BUCKET_BITS)
        for buckets in _iter_ngram_buckets(data, offsets)
    )
    counts[0] = 0
    return counts


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Return log-probabilities smoothed with a background distribution, so unseen n-grams favour no language."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    background = frequencies.sum(axis=0) / max(1, len(counts)) + 1 / counts.shape[1]
    return np.log((1 - _SMOOTHING) * frequencies + _SMOOTHING * background / 2).astype(
        np.float32
    )


def _compute_word_likelihoods(vocabulary: pa.Array, model: LanguageModel) -> np.ndarray:
    """Return language-by-word likelihoods relative to each word's maximum, averaging overlapping n-gram orders."""
    data, offsets = flatten_bytes(vocabulary)
    byte_scores = sum(
        model.log_probabilities.take(buckets, axis=1)
        for buckets in _iter_ngram_buckets(data, offsets)
    )
    log_likelihoods = sum_runs(byte_scores, offsets) / _ORDERS
    return np.exp(np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -30))


def _fit_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray, steps: int
) -> tuple:
    """Run EM on all documents at once and return the `allowed` languages' proportions and the log-likelihoods."""
    starts = sizes_to_offsets(word_counts)[:-1]
    mix = (allowed / allowed.sum(axis=0)).astype(np.float32)
    for _ in range(steps):
        joint = np.repeat(mix, word_counts, axis=1) * likelihoods
        joint /= joint.sum(axis=0)
        # Clamp to a minimum so that products don't become denormal floats, which are slow.
        mix = (
            np.maximum(
                np.add.reduceat(joint, starts, axis=1) / word_counts, 1e-9
            ).astype(np.float32)
            * allowed
        )
    marginals = (np.repeat(mix, word_counts, axis=1) * likelihoods).sum(axis=0)
    return mix, np.add.reduceat(np.log(marginals), starts, dtype=float)


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalties: np.ndarray
) -> tuple:
    """Return mixture proportions over all languages and over the subset with the best penalised likelihood.

    Languages are added in descending order of their proportion in the full fit. That fit is an upper bound
    for any subset, so a document stops early once the bound cannot offset the penalty for another language.
    """
    full_mix, upper_bound = _fit_mixture(
        likelihoods,
        word_counts,
        np.ones((len(likelihoods), len(word_counts)), bool),
        _EM_STEPS,
    )
    rank = np.argsort(np.argsort(-full_mix, axis=0, kind="stable"), axis=0)
    best_mix, best_score = _fit_mixture(likelihoods, word_counts, rank == 0, steps=0)
    for n_extra in range(1, len(likelihoods)):
        can_improve = upper_bound - n_extra * penalties > best_score
        if not len(docs := np.flatnonzero(can_improve)):
            break
        active_likelihoods = likelihoods[:, np.repeat(can_improve, word_counts)]
        mix, log_likelihood = _fit_mixture(
            active_likelihoods, word_counts[docs], rank[:, docs] <= n_extra, _EM_STEPS
        )
        improved = (
            penalised := log_likelihood - n_extra * penalties[docs]
        ) > best_score[docs]
        best_mix[:, docs[improved]], best_score[docs[improved]] = (
            mix[:, improved],
            penalised[improved],
        )
    return full_mix, best_mix
