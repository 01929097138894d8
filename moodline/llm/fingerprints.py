"""Document fingerprinting using content-defined chunking.

A rolling gear hash of the last 16 bytes determines chunk boundaries, so an insertion or deletion only moves
nearby boundaries. Chunk sizes are normalised as in FastCDC (Xia et al., 2016): a boundary requires more zero
bits before the normal size than after it. A fingerprint identifies a text's set of chunks. The containment
of one text in another is the length-weighted fraction of its chunks that also occur in the other.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodline.functions import ColumnOrName, as_column
from moodline.llm.arrays import flatten_bytes, mix64, text_slices
from moodline.llm.frames import text_or_empty, unique_column_name, with_struct_fields
from moodline.plans.columns import with_once

GEAR_WINDOW = 16
GEAR = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Each chunk is packed into a long, with its length in these low bits and its digest in the remaining bits.
LENGTH_MASK = (1 << 12) - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum (`least`), target (`normal`) and maximum (`most`) chunk sizes in bytes.

    Each `normalisation` level adds one bit to the strict mask, used below the target size, and removes one
    from the loose mask, used from the target size onwards.
    """

    least: int = 16
    normal: int = 64
    most: int = 256
    normalisation: int = 2

    def __post_init__(self):
        if not GEAR_WINDOW <= self.least <= self.normal <= self.most <= LENGTH_MASK:
            raise ValueError(
                f"Chunk sizes must ascend from {GEAR_WINDOW} to {LENGTH_MASK} at most."
            )
        if not 0 <= self.normalisation <= 3:
            raise ValueError("The level of normalisation must be from 0 to 3.")

    def zero_bits(self) -> tuple[int, int]:
        """Return the number of leading zero hash bits a boundary requires under the strict and loose masks."""
        bits = self.normal.bit_length() - 1
        return bits + self.normalisation, bits - self.normalisation


def with_fingerprint(
    docs: DataFrame, text: str = "text", chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add each text's `chunks`, a sorted set of longs, and `fingerprint`, the hex digest of that set.

    Rows are processed independently without a shuffle, so duplicate rows and identical texts get identical
    results, and empty input gives empty output. Null text is treated as empty and has no chunks. Texts are
    never truncated. Existing columns with the output names are overwritten; all others are preserved.
    """
    chunks = chunk_set(text, chunking)
    return with_struct_fields(
        docs, F.struct(chunks.alias("chunks"), set_digest(chunks).alias("fingerprint"))
    )


def with_containment(
    docs: DataFrame,
    *other_cols: str,
    text: str = "text",
    chunking: ChunkingConfig = ChunkingConfig(),
) -> DataFrame:
    """Compare each row's text with the texts in `other_cols`, such as revisions or suspected sources.

    Adds the text's `fingerprint` and, for each column NAME in `other_cols`, `NAME_fingerprint` and `near_NAME`
    (the `containment` of the text in that column). Edge cases are handled as in `with_fingerprint`.
    """
    chunk_sets = F.struct(
        *(
            chunk_set(column, chunking).alias(column)
            for column in dict.fromkeys([text, *other_cols])
        )
    )
    chunked, chunks = with_once(
        docs, temp_col := unique_column_name(), chunk_sets
    ), F.col(temp_col)
    output_cols = {
        "fingerprint": set_digest(chunks[text]),
        **{f"{other}_fingerprint": set_digest(chunks[other]) for other in other_cols},
        **{
            f"near_{other}": containment(chunks[text], chunks[other])
            for other in other_cols
        },
    }
    return chunked.withColumns(output_cols).drop(temp_col)


def chunk_set(
    text: ColumnOrName, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return the distinct chunks of a text of any length in ascending order, or an empty array for null."""

    @F.arrow_udf("array<long>")
    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunk_sets = [
            chunks
            for text_slice in text_slices(texts)
            for chunks in _iter_chunk_sets(texts[text_slice], chunking)
        ]
        return pa.array(chunk_sets, pa.list_(pa.int64()))

    return chunk_texts(text_or_empty(text))


def set_digest(chunks: ColumnOrName) -> Column:
    """Return the SHA-256 hex digest of a chunk set."""
    return F.sha2(as_column(chunks).cast("string"), 256)


def containment(chunks: ColumnOrName, other_chunks: ColumnOrName) -> Column:
    """Return the length-weighted fraction of `chunks` that also occur in `other_chunks`.

    If `chunks` is empty, the result is 1 when `other_chunks` is also empty and 0 otherwise.
    """
    chunks = as_column(chunks)
    other_chunks = as_column(other_chunks)
    ratio = F.try_divide(
        _total_length(F.array_intersect(chunks, other_chunks)), _total_length(chunks)
    )
    return F.coalesce(ratio, (F.size(other_chunks) == 0).cast("double"))


def _total_length(chunks: Column) -> Column:
    return F.aggregate(
        chunks,
        F.lit(0).cast("long"),
        lambda acc, chunk: acc + chunk.bitwiseAND(LENGTH_MASK),
    )


def _compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute `hash = (hash << 1) + GEAR[byte]` at every byte. Each vectorised pass doubles the window."""
    hashes = GEAR.take(data)
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def _iter_chunk_sets(texts: pa.Array, chunking: ChunkingConfig) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct chunks of each text.

    The minimum chunk size is at least the hash window, so texts can be hashed in one concatenated buffer
    without affecting each other's boundaries.
    """
    data, offsets = flatten_bytes(texts)
    hashes = _compute_gear_hashes(data)
    content = data.tobytes()
    # Byte `i` of each mask indicates whether a chunk may end just before byte `i` of the data.
    strict_mask, loose_mask = (
        b"\0" + (hashes >> (GEAR_WINDOW - bits) == 0).tobytes()
        for bits in chunking.zero_bits()
    )
    min_size = chunking.least
    target_size = chunking.normal
    max_size = chunking.most
    for start, text_end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        chunks = set()
        while start < text_end:
            end = strict_mask.find(1, start + min_size, start + target_size)
            if end < 0:
                end = loose_mask.find(1, start + target_size, start + max_size)
            end = min(text_end, end if end >= 0 else start + max_size)
            chunks.add(
                xxhash.xxh3_64_intdigest(content[start:end]) & ~LENGTH_MASK
                | end - start
            )
            start = end
        yield np.sort(np.fromiter(chunks, np.uint64, len(chunks)).view(np.int64))
