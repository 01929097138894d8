"""SentencePiece encoding (using streaming Viterbi) and decoding.

The sentencepiece library provides the model's vocabulary and normaliser; `viterbi` does the segmentation.
All paths are guaranteed to converge between two bytes that are never adjacent in any piece. Texts are split
at these boundaries, and results are cached so that repeated segments are encoded once per worker.
"""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from moodline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    list_slices,
    sizes_to_offsets,
)
from moodline.llm.frames import share, text_or_empty, with_computed_columns
from moodline.llm.segments import SegmentCache
from moodline.llm.viterbi import Lattice

# The character that SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class PieceModel:
    """A unigram or BPE SentencePiece model. Lookup tables are built lazily, once per worker."""

    def __init__(self, model_file: str):
        self._definition = Path(model_file).read_bytes()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = flatten_bytes(
            pa.array(map(self._library.normalize, texts.to_pylist()), pa.string())
        )
        is_boundary = np.zeros(len(data), bool)
        is_boundary[1:] = self._never_joined.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        ids, offsets = self._cache.encode(data, offsets, is_boundary)
        # Without byte fallback, consecutive unknown characters collapse into a single unknown id.
        is_unknown = ids == self._library.unk_id()
        keep_mask = np.concatenate(
            [[True], ~(is_unknown[1:] & is_unknown[:-1]), [True]]
        )[: len(ids) + 1]
        keep_mask[offsets] = True
        return to_list_array(ids[keep_mask[:-1]], sizes_to_offsets(keep_mask)[offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        processor = self._library
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(processor)), ids, processor.unk_id())
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        texts = to_binary_array(
            data, byte_offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        ).to_pylist()
        dummy_prefix = b" " if processor.normalize("a").startswith(_SPACE_MARK) else b""
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in texts
            ],
            pa.string(),
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    @cached_property
    def _piece_ids(self) -> dict[str, int]:
        """Mapping from piece to id, excluding control, unknown, byte and unused pieces."""
        processor = self._library
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        return {
            processor.id_to_piece(i): i
            for i in range(len(processor))
            if not any(fn(i) for fn in reserved_checks)
        }

    @cached_property
    def _never_joined(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: the second starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        # 0xFF is a safe separator because it never occurs in UTF-8.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self._piece_ids), np.uint8
        )
        can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        return can_split.ravel()

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes for each token id."""
        processor = self._library

        def id_to_bytes(token_id: int) -> bytes:
            if processor.is_byte(token_id):
                return bytes.fromhex(processor.id_to_piece(token_id)[3:5])
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                return processor.decode([token_id]).encode()
            return processor.id_to_piece(token_id).replace(_SPACE_MARK, " ").encode()

        return pa.array(map(id_to_bytes, range(len(processor))), pa.binary())

    @cached_property
    def lattice(self) -> Lattice:
        scores = {
            piece: self._library.get_score(token_id)
            for piece, token_id in self._piece_ids.items()
        }
        try:
            # sentencepiece doesn't expose the model type, but only unigram models support n-best encoding.
            self._library.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return Lattice(scores, by_merges=True)
        return Lattice(scores, by_merges=False)

    @cached_property
    def _cache(self) -> SegmentCache:
        piece_ids = self._piece_ids
        segment = self.lattice.segment
        byte_ids = [self._library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

        def encode(text: str) -> list[int]:
            ids = []
            for piece in segment(text):
                if piece in piece_ids:
                    ids.append(piece_ids[piece])
                else:
                    ids += [byte_ids[byte] for byte in piece.encode()]
            return ids

        return SegmentCache(lambda texts: [encode(text) for text in texts])


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add each text's token `ids`, their count `n_tokens`, and `round_trip` (whether they decode to the input).

    For models without user-defined pieces, the ids match the sentencepiece library's output without BOS
    and EOS ids. The round trip fails only where the model is lossy: text changed by normalisation,
    out-of-vocabulary characters, or a literal U+2581, which decodes to a space.

    Rows are encoded independently without a shuffle, so duplicate rows get identical ids and empty input
    gives empty output. Null texts are treated as empty and have no ids. Ties between unigram paths are
    broken in favour of the longer last piece. Texts are never truncated. Input columns with the same name
    as an output column are overwritten; all others are preserved.
    """
    broadcast_model = share(docs.sparkSession, PieceModel(model_file))

    def encode_batch(texts: pa.Array) -> tuple:
        ids = broadcast_model.value.encode(texts)
        return (
            ids,
            ids.value_lengths(),
            pc.equal(broadcast_model.value.decode(ids), texts),
        )

    return with_computed_columns(
        docs,
        text_or_empty(text),
        encode_batch,
        "ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(
    encoded_df: DataFrame, model_file: str, ids: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a `decoded` text column.

    Null lists are treated as empty. Control ids decode to an empty string, null or out-of-range ids to the
    unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    broadcast_model = share(encoded_df.sparkSession, PieceModel(model_file))
    token_ids = F.col(ids).cast("array<long>")
    return with_computed_columns(
        encoded_df,
        token_ids,
        lambda id_lists: [broadcast_model.value.decode(id_lists)],
        "decoded string",
        list_slices,
    )
