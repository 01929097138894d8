import statistics

import pytest
import xxhash
from pyspark.sql import functions as F

from moodline.llm.fingerprints import (
    GEAR,
    LENGTH_MASK,
    ChunkingConfig,
    with_containment,
    with_fingerprint,
)
from tests.llm.corpus import (
    documents,
    edge_case_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_chunks(
    text: str | None, chunking: ChunkingConfig = ChunkingConfig()
) -> list[bytes]:
    data, gear, (strict_bits, relaxed_bits) = (
        (text or "").encode(),
        GEAR.tolist(),
        chunking.zero_bits(),
    )
    chunks, start, rolling_hash = [], 0, 0
    for end, byte in enumerate(data, 1):
        rolling_hash = ((rolling_hash << 1) + gear[byte]) & 0xFFFF
        size = end - start
        is_boundary = (
            rolling_hash
            >> (16 - (strict_bits if size < chunking.normal else relaxed_bits))
            == 0
        )
        if (
            size >= chunking.least
            and is_boundary
            or size == chunking.most
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start, rolling_hash = end, 0
    return chunks


def chunks_to_longs(chunks: list[bytes]) -> list[int]:
    unsigned_hashes = {
        xxhash.xxh3_64_intdigest(chunk) & ~LENGTH_MASK | len(chunk) for chunk in chunks
    }
    return sorted(value - (value >> 63 << 64) for value in unsigned_hashes)


def compute_containment(spark, pairs: list[tuple]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "part string, whole string")
    return [
        row.near_whole
        for row in with_containment(
            with_conflicting_columns(pairs_df), "whole", text="part"
        ).collect()
    ]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(32, 512, 1024, normalisation=1)]
)
def test_chunks_match_rolling_hash_reference(spark, chunking):
    records = [*edge_case_records(), (60, "a" * 5000)]
    result_df = with_fingerprint(
        with_conflicting_columns(documents(spark, records), "chunks"), chunking=chunking
    )
    expected = (
        (doc_id, chunks_to_longs(reference_chunks(text, chunking)))
        for doc_id, text in records
    )
    assert to_sorted_tuples(result_df, "doc_id", "chunks") == sort_records(expected)


def test_fingerprints_match_only_for_equal_texts_and_treat_null_as_empty(spark):
    texts = [
        generate_prose(0, 90),
        generate_prose(0, 90),
        generate_prose(0, 90) + ".",
        None,
        "",
    ]
    fingerprinted_df = with_fingerprint(documents(spark, list(enumerate(texts))))
    digests = [
        digest
        for _, digest in to_sorted_tuples(fingerprinted_df, "doc_id", "fingerprint")
    ]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 3]


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_prose(0, 2000)
    other = generate_prose(1, 2000)
    pairs = [
        (text, "x" + text),
        (text, other + text),
        (text + other, text),
        (text, other),
    ]
    assert compute_containment(spark, pairs) == pytest.approx([1, 1, 0.5, 0], abs=0.04)


def test_empty_text_is_contained_only_in_empty_text(spark):
    assert compute_containment(
        spark, [("", None), ("", "a"), ("a", ""), ("a", "a")]
    ) == [1, 0, 0, 1]


def test_normalisation_reduces_chunk_size_variance():
    def chunk_size_stdev(level: int) -> float:
        return statistics.stdev(
            map(
                len,
                reference_chunks(
                    generate_prose(0, 20_000), ChunkingConfig(normalisation=level)
                ),
            )
        )

    assert chunk_size_stdev(2) < chunk_size_stdev(0) / 2


def test_fingerprinting_avoids_shuffle_and_handles_empty_input(spark):
    result_df = with_fingerprint(
        spark.range(0).withColumn("text", F.col("id").cast("string"))
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert result_df.collect() == []


def test_rejects_min_chunk_size_below_hash_window():
    with pytest.raises(ValueError):
        ChunkingConfig(least=8)
