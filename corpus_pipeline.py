"""Build a tokenized training mix from raw documents: `spark-submit corpus_pipeline.py DATA OUT`.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All stages
but the last preserve the input columns, regardless of their names; the last overwrites any that collide
with its output columns. See each stage's underlying operator for how it handles nulls, empty and very long
texts, ties, duplicate rows and empty tables.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.jaccard import SimilarityConfig, drop_near_copies
from moodline.llm.mixing import mix_sources
from moodline.llm.personal_data import fit_span_model, redact_personal_data
from moodline.llm.pieces import encode_pieces
from moodline.llm.quality import apply_policy, with_rule_bits
from moodline.llm.queries import (
    PIECE_MODEL,
    TRAINING_MIX,
    load_documents,
    get_tokenizer_path,
)
from moodline.plans.workspace import Journal, new_run_folder
from moodline.session import build_session


def keep_sound_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Filter out documents that fail the current quality policy, including null and empty texts."""
    return (
        apply_policy(with_rule_bits(_select_with_doc_struct(docs, "text")))
        .filter("kept")
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the first per cluster."""
    return drop_near_copies(docs, SimilarityConfig(words=5, percent=80))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute `n_chars`. No rows are dropped."""
    masked = redact_personal_data(docs, fit_span_model(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Sample the training mix. Each document is either dropped or emitted once per epoch that uses it."""
    return mix_sources(
        _select_with_doc_struct(docs, "doc_id", "text", "lang", "source"), TRAINING_MIX
    ).select("doc.*")


def encode_for_training(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace each text with its SentencePiece `ids`, token count and a round-trip decoding flag."""
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", keep_sound_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_for_training),
]


def run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Run the stages on a dataset's documents, checkpointing each result as Parquet for the next stage.

    Results are written to `folder`, which defaults to a new folder under `spark.checkpoint.dir`. Rerunning
    with the same folder resumes after the last completed stage.
    """
    journal = Journal(spark, folder or new_run_folder(spark))
    docs = load_documents(spark, data_dir)
    completed_paths = journal.finished()
    for step, (_, stage) in enumerate(STAGES):
        if step in completed_paths:
            docs = spark.read.parquet(completed_paths[step])
        else:
            docs = journal.keep(step, stage(spark, docs, data_dir))
    return docs


def _select_with_doc_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `doc` struct, to avoid name collisions with operator output."""
    return docs.select(*columns, F.struct("*").alias("doc"))


if __name__ == "__main__":
    data_folder, output_folder = sys.argv[1:]
    run(build_session("corpus pipeline"), data_folder, output_folder)
