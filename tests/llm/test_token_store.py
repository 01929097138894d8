import itertools
import struct
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from moodline.llm.queries import BYTE_TOKENIZER, stored_tokens, get_tokenizer_path
from moodline.llm.token_store import TextEncoder, read_tokens, write_tokens
from moodline.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_input_records,
    edge_case_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import MULTI_TASK_CONF

TOKENIZER_PATH = get_tokenizer_path(BYTE_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = TextEncoder(TOKENIZER_PATH)
EDGE_CASE_FRAGMENTS = [*"aZ1's.é漢\0\x1c \t\n\r\u0085     　Àš", "'ll", "<|endoftext|>"]


def ids_of(text: str | None, tokenizer: Tokenizer = LIBRARY) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text())
)
@settings(max_examples=300, deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(ids_of, texts))


def test_supports_other_tokenizers_and_special_tokens_as_text():
    other_path = get_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    assert encode_to_lists(TextEncoder(other_path), texts) == list(
        map(ids_of, texts, itertools.repeat(Tokenizer.from_file(other_path)))
    )
    assert (
        50256
        not in encode_to_lists(
            TextEncoder(TOKENIZER_PATH, special_as_text=True), ["<|endoftext|>"]
        )[0]
    )


def test_store_round_trips_all_rows_in_doc_id_order(spark, folder):
    records = [
        *edge_case_records(),
        *((n, generate_prose(n, 30)) for n in range(100, 300)),
    ]
    with session_settings(spark, MULTI_TASK_CONF):
        write_tokens(
            with_conflicting_columns(documents(spark, records), "ids", "shard"),
            folder,
            TextEncoder(TOKENIZER_PATH),
        )
    stored_rows = sorted(
        read_tokens(spark, folder).toArrow().to_pylist(), key=lambda row: row["start"]
    )
    assert sort_records(
        (row["doc_id"], row["ids"]) for row in stored_rows
    ) == sort_records((doc_id, [*ids_of(text), 0]) for doc_id, text in records)
    assert [row["doc_id"] for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in records if doc_id is not None),
    ]
    assert [row["start"] for row in stored_rows[1:]] == list(
        itertools.accumulate(row["n_tokens"] for row in stored_rows[:-1])
    )

    files = sorted(Path(folder).glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == [row["ids"] for row in stored_rows]


def test_lookup_skips_rows_using_indexes_and_bloom_filters(spark, folder):
    write_tokens(
        documents(spark, [(2 * n, "word") for n in range(20_000)]),
        folder,
        TextEncoder(TOKENIZER_PATH),
    )

    def count_scanned_rows(doc_id: int) -> int:
        with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            lookup_df = read_tokens(spark, folder, [doc_id])
            assert [row.start for row in lookup_df.collect()] == [doc_id] * (
                doc_id % 2 == 0
            )
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(12_346) <= 1000
    assert count_scanned_rows(12_345) == 0


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, folder):
    write_tokens(documents(spark, []), folder, TextEncoder(TOKENIZER_PATH))
    assert read_tokens(spark, folder).collect() == []
    with pytest.raises(AnalysisException):
        write_tokens(documents(spark, []), folder, TextEncoder(TOKENIZER_PATH))


def test_query_matches_sequential_reference(spark, data_dir):
    expected, start = [], 0
    for doc in sorted(read_input_records(data_dir), key=lambda doc: doc["doc_id"]):
        ids = [*ids_of(doc["text"]), 0]
        expected.append(
            (
                doc["doc_id"],
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        start += len(ids)
    assert to_sorted_tuples(stored_tokens(spark, data_dir)) == sort_records(expected)
