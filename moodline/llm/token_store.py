"""ORC storage for token ids, sorted by document id.

A store is a directory with two ORC tables. `tokens` has one row per document and one file per shard. Token
ids are run-length encoded integers, stripes can be read in parallel, and row indexes and Bloom filters on
`doc_id` let lookups skip files, stripes and row groups. `shards` records each shard's global token offset.
It is written last, so its presence marks the store as complete.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodline.llm.arrays import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    list_slices,
    text_slices,
)
from moodline.llm.frames import (
    share,
    text_or_empty,
    with_computed_columns,
    with_lookup_row,
)
from moodline.llm.segments import SegmentCache
from moodline.plans.prefix import with_prefix_aggregate
from moodline.plans.workspace import SHUFFLE_CLEANUP_CONF
from moodline.session import session_settings

_ENCODED_SCHEMA = "doc_id long, offset long, n_tokens long, ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, n_documents long, n_tokens long, start long"


class TextEncoder:
    """Wrapper around a Hugging Face tokenizer that caches encoded words on each worker.

    Texts are split into words only for byte-level tokenizers with the standard regex, and only where that
    regex always splits, so the ids match those of the full text. Other tokenizers receive unsplit texts.
    With `special_as_text`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str, special_as_text: bool = False):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        config = json.loads(self._definition)
        standard_byte_level = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_words = (
            not config.get("normalizer")
            and standard_byte_level.items() <= pre_tokenizer.items()
        )
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode `texts`, returning flattened token ids and per-text offsets."""
        data, offsets = flatten_bytes(texts)
        splittable = np.full(len(texts), self._splits_words)
        for token in self._added_tokens:
            splittable &= ~pc.match_substring(texts, token).to_numpy(
                zero_copy_only=False
            )
        return self._cache.encode(
            data,
            offsets,
            _find_word_boundaries(data) & np.repeat(splittable, np.diff(offsets)),
        )

    @cached_property
    def _cache(self) -> SegmentCache:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        return SegmentCache(
            lambda texts: [
                tokenizer.encode(t, add_special_tokens=False).ids for t in texts
            ]
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    eos_id: int = 0,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text in full, append `eos_id`, and write a new store at `path`, which must not exist.

    Only `doc_id` and `text` are read. Null text is treated as empty and encodes to just `eos_id`. Every row
    is stored, including duplicates. Null ids sort first, and rows with the same id are ordered by text hash.
    Empty input produces an empty store. Each stripe holds about `stripe_bytes`, and each index entry covers
    `row_index_stride` rows. A document is stored as a single row regardless of length.
    """
    spark = docs.sparkSession
    broadcast_encoder = share(spark, encoder)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], eos_id)
                offsets = offsets + np.arange(len(offsets))
                columns = (
                    batch["doc_id"][row_slice],
                    tokens_written + offsets[:-1],
                    np.diff(offsets),
                    to_list_array(ids, offsets),
                )
                yield pa.record_batch(
                    list(columns), names=["doc_id", "offset", "n_tokens", "ids"]
                )
                tokens_written += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    orc_options = {
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    encoded = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
    )
    with session_settings(
        spark,
        {**SHUFFLE_CLEANUP_CONF, "spark.sql.execution.arrow.maxBytesPerBatch": "8m"},
    ):
        encoded.withColumn("shard", F.spark_partition_id()).write.options(
            **orc_options
        ).orc(f"{path}/tokens")
    broadcast_encoder.unpersist()

    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shard_sizes = tokens.groupBy("shard").agg(
        F.count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    with_prefix_aggregate(shard_sizes, "start", F.sum, "n_tokens", ["shard"]).fillna(
        {"start": 0}
    ).write.orc(f"{path}/shards")


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start`, `n_tokens` and `ids` from a store, optionally filtered to `doc_ids`.

    `start` is the document's global token offset, and `n_tokens` includes the EOS token. Filters on `doc_id`
    are pushed down to the ORC statistics, row indexes and Bloom filters.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    joined = with_lookup_row(
        tokens,
        "place",
        F.col("shard"),
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards"),
    )
    return joined.select(
        "doc_id",
        (F.col("place.start") + F.col("offset")).alias("start"),
        "n_tokens",
        "ids",
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the unsigned CRC-32 of `ids` as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> list:
        ids, offsets = flatten_lists(id_lists)
        uint32_ids = ids.astype("<u4")
        return [
            [
                zlib.crc32(uint32_ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ]
        ]

    return with_computed_columns(
        tokens, F.col("ids"), compute_checksums, "ids_crc32 long", list_slices
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level regex always splits.

    It splits between an ASCII letter and an ASCII non-letter, and before ASCII whitespace that does not follow
    whitespace. Multi-byte whitespace always has 0xC2, 0x9A, 0x80 or 0x81 as its second-to-last byte.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii = data < 0x80
    is_space = (data == 0x20) | (data - np.uint8(9) < 5)
    ends_non_space = data > 0x20
    ends_non_space[1:] &= (
        is_ascii[1:] | ~((data == 0xC2) | (data == 0x9A) | (data >> 1 == 0x40))[:-1]
    )
    split_mask = np.zeros(len(data), bool)
    split_mask[1:] = (
        is_letter[:-1] & (is_ascii & ~is_letter)[1:]
        | ends_non_space[:-1] & is_space[1:]
    )
    return split_mask
