"""End-to-end pipeline tests on a small corpus with known edge cases. The email address is synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from moodline.llm.pieces import decode_pieces
from moodline.llm.queries import PIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)

CONFLICTING_COLUMNS = (
    "kept",
    "n_words",
    "failure_bits",
    "epoch",
    "draw",
    "domain",
    "spans",
    "component_id",
)


def with_all_columns(spark, records: list[tuple]):
    return with_conflicting_columns(
        documents(spark, records).withColumn("n_chars", F.length("text").cast("long")),
        *CONFLICTING_COLUMNS,
    )


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, tmp_path, folder, monkeypatch
):
    clean_records = [
        (n, generate_prose(n, 120), "en", f"src{n % 2}") for n in range(100, 140)
    ]
    edge_cases = [
        (None, generate_prose(1, 90), None, None),
        (150, generate_prose(2, 100_000), "de", "unlisted"),
    ]
    pii_record = (
        160,
        f"{generate_prose(3, 90)} write to jo@mail.example",
        "en",
        "src0",
    )
    low_quality_records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "buy now " * 60),
        (21, generate_prose(4, 90).replace(" ", "### ")),
    ]
    duplicates = [
        clean_records[0],
        (200, clean_records[1][1]),
        (201, clean_records[2][1] + " and more"),
    ]
    docs = with_all_columns(
        spark,
        [*clean_records, *edge_cases, pii_record, *low_quality_records, *duplicates],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(corpus_pipeline, "mix_sources", None)
        corpus_pipeline.run(spark, str(tmp_path), folder)
    monkeypatch.setattr(corpus_pipeline, "drop_near_copies", None)
    encoded_df = corpus_pipeline.run(spark, str(tmp_path), folder)

    filtered_df, deduplicated_df, redacted_df, mixed_df, _ = (
        spark.read.parquet(str(stage_dir))
        for stage_dir in sorted(Path(folder).iterdir())
    )
    assert all(
        stage_df.dtypes == docs.dtypes
        for stage_df in (filtered_df, deduplicated_df, redacted_df, mixed_df)
    )
    assert filtered_df.count() == docs.count() - len(low_quality_records)
    expected_unchanged = {record[:2] for record in [*clean_records, *edge_cases]}
    assert (
        set(to_sorted_tuples(deduplicated_df, "doc_id", "text"))
        == {*expected_unchanged, pii_record[:2]}
        and deduplicated_df.count() == 43
    )
    expected_redacted = {
        *expected_unchanged,
        (160, pii_record[1].replace("jo@mail.example", "<EMAIL>")),
    }
    assert (
        set(
            to_sorted_tuples(
                redacted_df.filter("n_chars = length(text)"), "doc_id", "text"
            )
        )
        == expected_redacted
    )
    sampled_rows = to_sorted_tuples(mixed_df, "doc_id", "text")
    assert (
        set(sampled_rows) <= expected_redacted
        and sampled_rows.count(clean_records[0][:2]) == 2
    )
    assert (
        to_sorted_tuples(
            decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL)),
            "doc_id",
            "decoded",
        )
        == sampled_rows
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, stage):
    assert stage(spark, with_all_columns(spark, []), "").collect() == []
