"""Corpus queries with their production settings, each a function of `(spark, data_dir)`.

A dataset contains `documents.parquet` (doc_id, text, lang, source, n_chars) and, for toxicity,
`labels.parquet` (doc_id, toxic). Tokenizer files are loaded from the directory set in `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.fingerprints import with_fingerprint
from moodline.llm.jaccard import SimilarityConfig, link_similar_documents
from moodline.llm.labelers import EXACT_RULES
from moodline.llm.language import fit_language_model, identify_languages
from moodline.llm.mixing import MixtureConfig, mix_sources
from moodline.llm.personal_data import find_personal_data, fit_span_model
from moodline.llm.pieces import encode_pieces
from moodline.llm.quality import ablate_rules, apply_policy, write_ledger
from moodline.llm.repeats import remove_repeats
from moodline.llm.token_store import (
    TextEncoder,
    read_tokens,
    with_checksum,
    write_tokens,
)
from moodline.llm.toxicity import fit_toxicity_model, score_toxicity
from moodline.plans.workspace import new_run_folder
from moodline.sources.dataset import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Target 80% of the corpus's token count, upweighting books and lower-resource languages.
TRAINING_MIX = MixtureConfig(
    domains={
        **{f"src{i}": "web" for i in range(10)},
        **{f"src{i}": "books" for i in range(10, 15)},
        **{f"src{i}": "forums" for i in range(15, 20)},
    },
    weights={
        "domain": {"web": 10, "books": 6, "forums": 3, "other": 1},
        "lang": {"en": 9, "de": 4, "fr": 4, "es": 3},
    },
    share=0.8,
    max_epochs=2,
)


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's set of content-defined chunks and the digest of that set."""
    return with_fingerprint(load_documents(spark, data_dir)).select(
        "doc_id", "chunks", "fingerprint"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte windows and return per-document counts and a digest of the remaining bytes."""
    return remove_repeats(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per document for each epoch that uses it."""
    return mix_sources(load_documents(spark, data_dir), TRAINING_MIX)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to ORC, then read them back to return each document's offset and checksum."""
    store_path = new_run_folder(spark)
    write_tokens(
        load_documents(spark, data_dir),
        store_path,
        TextEncoder(get_tokenizer_path(BYTE_TOKENIZER)),
    )
    return with_checksum(read_tokens(spark, store_path)).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out 25% of the documents from model training."""
    docs = load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, and whether the current policy keeps it."""
    evaluated = apply_policy(write_ledger(load_documents(spark, data_dir)))
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(*leading_cols, *evaluated.drop(*leading_cols).columns)


def rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quality rule's failure count and the effect of dropping it or making it fatal."""
    return ablate_rules(write_ledger(load_documents(spark, data_dir)))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the spans found by exact rules."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
        )

    def count_exact_spans(kind: str) -> Column:
        return (
            F.size(F.filter(exact_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = load_documents(spark, data_dir)
    exact_spans = F.filter("spans", lambda span: span.exact)
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(count_exact_spans, EXACT_RULES),
        F.sha2(format_spans(exact_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a learned lexicon, holding out 20% of the labels from training."""
    docs = load_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_hits"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at a Jaccard threshold of 0.9 on three-word shingles."""
    return link_similar_documents(
        load_documents(spark, data_dir), SimilarityConfig(words=3, percent=90)
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
