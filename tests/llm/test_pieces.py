import itertools
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from moodline.llm.pieces import PieceModel, decode_pieces, encode_pieces
from moodline.llm.queries import PIECE_MODEL, piece_ids, get_tokenizer_path
from moodline.llm.viterbi import Lattice
from tests.llm.corpus import (
    documents,
    read_input_records,
    edge_case_records,
    sort_records,
    generate_prose,
    to_sorted_tuples,
    with_conflicting_columns,
)

TOKENIZER_PATH = get_tokenizer_path(PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=TOKENIZER_PATH)
MODEL = PieceModel(TOKENIZER_PATH)


def write_unigram_model(output_dir, scores: dict[str, float]) -> str:
    """Write a protobuf model file containing <unk> followed by the given pieces, and return its path."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        body = (
            bytes([0x0A, len(text.encode())])
            + text.encode()
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        return bytes([0x0A, len(body)]) + body

    path = output_dir / "unigram.model"
    path.write_bytes(
        serialize_piece("<unk>", 0, 2)
        + b"".join(serialize_piece(text, score, 1) for text, score in scores.items())
    )
    return str(path)


@given(
    st.lists(
        st.text("aeinrst  =-\n▁é漢🙂") | st.text() | st.integers(0, 70).map(" ".__mul__)
    )
)
@settings(max_examples=300, deadline=None)
def test_bpe_model_matches_sentencepiece(texts):
    ids = MODEL.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [LIBRARY.encode(text) for text in texts]
    assert MODEL.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_unigram_model_matches_sentencepiece(tmp_path):
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc▁", k=rng.randint(1, 5))) for _ in range(200)}
    model_path = write_unigram_model(
        tmp_path, {piece: -rng.randrange(16, 200) / 16 for piece in sorted(pieces)}
    )
    texts = [
        "".join(rng.choices("aabbcc xé", k=rng.randrange(200))) for _ in range(300)
    ]
    assert PieceModel(model_path).encode(
        pa.array(texts)
    ).to_pylist() == SentencePieceProcessor(model_path).encode(texts)


def test_path_ties_are_broken_by_longest_final_piece():
    lattice = Lattice({"a": -1, "b": -1, "c": -1, "ab": -1, "bc": -1}, by_merges=False)
    assert list(lattice.segment("abc")) == ["a", "bc"]


@pytest.mark.parametrize(
    "cycle", [generate_prose(0, 50).replace(" ", ""), "a", "=", "ab"]
)
def test_segments_infinite_stream_with_bounded_lookahead(cycle):
    read_counter = itertools.count()
    characters = (
        character for character, _ in zip(itertools.cycle(cycle), read_counter)
    )
    emitted_text = "".join(itertools.islice(MODEL.lattice.segment(characters), 500))
    assert (cycle * 10_000).startswith(emitted_text)
    assert next(read_counter) - len(emitted_text) <= 64


def test_round_trip_on_edge_case_rows(spark):
    records = [*edge_case_records(), (60, "unbroken" * 20_000), (61, "a▁b")]
    encoded_df = encode_pieces(
        with_conflicting_columns(documents(spark, records), "ids", "decoded"),
        TOKENIZER_PATH,
    )
    actual = to_sorted_tuples(
        decode_pieces(encoded_df, TOKENIZER_PATH),
        "doc_id",
        "ids",
        "n_tokens",
        "round_trip",
        "decoded",
    )
    assert actual == sort_records(
        (
            doc_id,
            ids := LIBRARY.encode(text or ""),
            len(ids),
            doc_id != 61,
            (text or "").replace("▁", " "),
        )
        for doc_id, text in records
    )


def test_decode_handles_null_special_and_invalid_ids(spark):
    word_ids = LIBRARY.encode("word")
    partial_utf8_id = LIBRARY.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, *word_ids, 2],),
        ([*word_ids, None, -1, 10**6],),
        ([partial_utf8_id],),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "ids array<int>"), TOKENIZER_PATH
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "�",
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), TOKENIZER_PATH), TOKENIZER_PATH
        ).collect()
        == []
    )


def test_query_matches_sentencepiece(spark, data_dir):
    expected = (
        (doc["doc_id"], LIBRARY.encode(doc["text"]), True)
        for doc in read_input_records(data_dir)
    )
    assert to_sorted_tuples(
        piece_ids(spark, data_dir), "doc_id", "ids", "round_trip"
    ) == sort_records(expected)
