"""Exact substring deduplication using the suffix arrays from `suffix_index`.

The index narrows the corpus to candidate runs of windows whose anchored suffix matches another. Only those
bytes are shuffled, grouped by suffix, and compared to find each window's first occurrence. All other windows
in those runs are duplicates. Occurrences are aggregated to their minimum position, never compared pairwise,
so the cost of a shared passage is linear in the number of documents that contain it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodline.llm.anchors import AnchorConfig, merge_adjacent_runs
from moodline.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    text_slices,
)
from moodline.llm.frames import compute_id_bounds, text_or_empty, with_computed_columns
from moodline.llm.suffix_index import SuffixIndex, document_key
from moodline.plans.joins import build_hot_key_predicate, salted_lookup_join
from moodline.plans.workspace import Scratch, materialize
from moodline.session import get_shuffle_partitions

_TEXT_BYTES_PER_SHARD = 16 << 20
_WINDOW_BATCH_SIZE = 100_000

# Sort keys for occurrences: the document (its hash breaks ties between texts sharing an id), then byte offset.
_POSITION_KEYS = ("nameless", "doc_id", "doc", "start")
_DOCUMENT_KEYS = _POSITION_KEYS[:-1]
_RUNS_SCHEMA = "nameless boolean, doc_id long, doc long, start int, end int"


def remove_repeats(
    docs: DataFrame,
    anchoring: AnchorConfig = AnchorConfig(),
    batches: int = 4,
    skew_threshold: int = 4000,
) -> DataFrame:
    """Index the corpus in `batches` ascending id ranges, then deduplicate it with `remove_matched_repeats`."""
    spark = docs.sparkSession
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(0))
    (text_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    shards = max(
        get_shuffle_partitions(spark),
        math.ceil((text_bytes or 0) / _TEXT_BYTES_PER_SHARD),
    )
    with Scratch() as scratch:
        index, above_lower_bound = SuffixIndex(
            spark, scratch.folder(spark), shards, anchoring
        ), F.lit(True)
        for upper_bound in compute_id_bounds(docs, doc_id, batches):
            index.add(docs.filter(above_lower_bound & (doc_id <= upper_bound)))
            above_lower_bound = doc_id > upper_bound
        matches = materialize(index.matches())
    return remove_matched_repeats(docs, matches, anchoring, skew_threshold)


def remove_matched_repeats(
    docs: DataFrame,
    matches: DataFrame,
    anchoring: AnchorConfig,
    skew_threshold: int = 4000,
) -> DataFrame:
    """Remove all bytes covered by a window that also occurs earlier, using the index `matches` for `docs`.

    Earlier means a smaller id, or a smaller offset in the same text. Windows never cross documents, may
    overlap, and are evaluated against the original input. Returns one row per row of `docs`: `doc_id`,
    `n_bytes`, `n_removed`, `spans` (maximal removed byte ranges, `end` exclusive) and `kept` (the remaining
    bytes, which may not align with character boundaries).

    Only `doc_id` and the full, untruncated `text` are read, so other column names cannot conflict. Null text
    is treated as empty and null ids sort last. Different texts with the same id are ordered by hash, while
    duplicate rows count as one document and get identical results. Empty input returns no rows.
    `skew_threshold` controls task size and never changes the result.
    """
    texts = docs.select(
        F.col("doc_id").isNull().alias("nameless"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        document_key().alias("doc"),
        text_or_empty().cast("binary").alias("text"),
    )
    run = F.struct("start", "end")
    is_hot = build_hot_key_predicate(matches, ["doc"])
    with Scratch() as scratch:
        matches_by_doc = scratch.keep(
            matches.groupBy("doc").agg(F.collect_set(run).alias("matched"))
        )
        passages = scratch.keep(
            _extract_matched_passages(
                salted_lookup_join(texts, matches_by_doc, ["doc"], "inner", is_hot),
                anchoring,
            )
        )
        first_runs = _find_first_occurrences(
            passages, anchoring.window, skew_threshold, scratch
        )
        first_runs_by_doc = first_runs.groupBy("doc").agg(
            F.collect_list(F.struct(*_POSITION_KEYS, "end")).alias("firsts")
        )
        runs_by_doc = materialize(matches_by_doc.join(first_runs_by_doc, "doc", "left"))

    own_first_runs = F.filter(
        "firsts",
        lambda first_run: (first_run.doc_id == F.col("doc_id"))
        & (first_run.nameless == F.col("nameless")),
    )
    input_struct = F.struct("text", "matched", own_first_runs.alias("firsts"))
    result_schema = (
        "n_removed long, spans array<struct<start: long, end: long>>, kept binary"
    )
    deduplicated = with_computed_columns(
        salted_lookup_join(texts, runs_by_doc, ["doc"], "left", is_hot),
        input_struct,
        lambda rows: _remove_duplicate_windows(rows, anchoring.window),
        result_schema,
        lambda rows: text_slices(rows.field("text")),
    )
    doc_id = F.when(~F.col("nameless"), F.col("doc_id"))
    n_bytes = F.length("text").cast("long")
    return deduplicated.select(
        doc_id.alias("doc_id"), n_bytes.alias("n_bytes"), "n_removed", "spans", "kept"
    )


def _extract_matched_passages(
    matched_docs: DataFrame, anchoring: AnchorConfig
) -> DataFrame:
    """Extract the bytes and position of each matched run of windows that share an anchor.

    `suffix` is a hash of the anchored suffix, so passages with a window in common have the same value.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield from _iter_passages(
                    batch[row_slice].sort_by(
                        [(c, "ascending") for c in _DOCUMENT_KEYS]
                    ),
                    anchoring,
                )

    passages = matched_docs.mapInArrow(
        extract_passages,
        "nameless boolean, doc_id long, doc long, start int, lead int, bytes binary",
    )
    suffix_hash = F.xxhash64(F.substring("bytes", F.col("lead") + 1, anchoring.depth))
    return passages.withColumn("suffix", suffix_hash).drop("lead")


def _iter_passages(
    docs: pa.RecordBatch, anchoring: AnchorConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the matched passages of sorted documents, deduplicated within each output batch."""
    data, offsets = flatten_bytes(docs["text"])
    starts, ends = _edges(_build_coverage_mask(docs["matched"], offsets))
    sizes = ends - starts + anchoring.window - 1
    data = data[concat_ranges(starts, sizes)]
    span_offsets = sizes_to_offsets(sizes)
    all_runs = anchoring.runs(data, span_offsets)
    for batch_start in range(
        0, len(all_runs.row), batch_size := _WINDOW_BATCH_SIZE // 8
    ):
        span_idx, start, end, anchor = (
            column[batch_start : batch_start + batch_size] for column in all_runs
        )
        sizes = end - start + anchoring.window - 1
        passages = to_binary_array(
            data[concat_ranges(start, sizes)], sizes_to_offsets(sizes)
        )
        start_in_slice = starts[span_idx] + start - span_offsets[span_idx]
        row_idx = np.searchsorted(offsets, start_in_slice, "right") - 1
        int_columns = {
            "start": start_in_slice - offsets[row_idx],
            "lead": anchor - start,
        }
        yield _with_int_columns(docs, row_idx, int_columns).append_column(
            "bytes", passages
        ).filter(_is_first_occurrence(passages))


def _find_first_occurrences(
    passages: DataFrame, window_size: int, skew_threshold: int, scratch: Scratch
) -> DataFrame:
    """Return the runs of windows that are first occurrences.

    Passages with the same suffix are compared in a single task. Hot suffixes with more than `skew_threshold`
    passages (e.g. from boilerplate lines) use a distributed aggregation instead, taking the minimum position
    per distinct passage and then per distinct window.
    """
    hot_suffixes = scratch.keep(
        passages.groupBy("suffix")
        .count()
        .filter(F.col("count") > skew_threshold)
        .drop("count")
    )

    def compare_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_first_runs(batch, window_size)
            for batch in _rebatch_by_suffix(batches)
        )

    cold_passages = passages.join(hot_suffixes, "suffix", "left_anti").repartition(
        "suffix"
    )
    cold_runs = cold_passages.sortWithinPartitions(
        "suffix", *_POSITION_KEYS
    ).mapInArrow(compare_passages, _RUNS_SCHEMA)

    shift = F.col("shift")
    hot_runs = (
        passages.join(hot_suffixes, "suffix", "left_semi")
        .groupBy("bytes")
        .agg(F.min(F.struct(*_POSITION_KEYS)).alias("place"))
        .select("bytes", "place.*")
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - window_size))
        )
        .groupBy(F.substring("bytes", shift + 1, window_size))
        .agg(
            F.min(
                F.struct(*_DOCUMENT_KEYS, (F.col("start") + shift).alias("start"))
            ).alias("place")
        )
        .select("place.*", (F.col("place.start") + 1).alias("end"))
    )
    return cold_runs.unionByName(hot_runs)


def _rebatch_by_suffix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by suffix into small batches, keeping all rows for a suffix together."""
    pending = []
    for batch in batches:
        for row_slice in text_slices(batch["bytes"], 4 * _WINDOW_BATCH_SIZE):
            suffixes = (rows := pa.concat_batches([*pending, batch[row_slice]]))[
                "suffix"
            ].to_numpy()
            if last_group_start := int(np.searchsorted(suffixes, suffixes[-1])):
                yield rows[:last_group_start]
            pending = [rows[last_group_start:]]
    yield from pending


def _find_first_runs(passages: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return the runs of first-occurrence windows. `passages` must hold complete, sorted suffix groups."""
    passages = passages.filter(_is_first_occurrence(passages["bytes"]))
    data, offsets = flatten_bytes(passages["bytes"])
    window_counts = np.diff(offsets) - window_size + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    row_idx = offsets_to_run_ids(sizes_to_offsets(window_counts))
    windows = to_binary_array(
        sliding_window_view(data, window_size)[starts],
        np.arange(len(starts) + 1) * window_size,
    )
    is_first = _is_first_occurrence(windows)
    start = (passages["start"].to_numpy()[row_idx] + starts - offsets[row_idx])[
        is_first
    ]
    row_idx, start, end = merge_adjacent_runs(row_idx[is_first], start, start + 1)
    return _with_int_columns(passages, row_idx, {"start": start, "end": end})


def _remove_duplicate_windows(docs: pa.StructArray, window_size: int) -> tuple:
    """Remove the bytes covered by matched windows that are not first occurrences."""
    data, offsets = flatten_bytes(docs.field("text"))
    start, end = _edges(
        _build_coverage_mask(docs.field("matched"), offsets)
        & ~_build_coverage_mask(docs.field("firsts"), offsets)
    )
    end = np.minimum(end + window_size - 1, np.append(start[1:], len(data)))
    row_idx, start, end = merge_adjacent_runs(
        np.searchsorted(offsets, start, "right") - 1, start, end
    )
    n_removed = np.bincount(row_idx, end - start, len(docs)).astype(np.int64)
    spans = pa.StructArray.from_arrays(
        [start - offsets[row_idx], end - offsets[row_idx]], ["start", "end"]
    )
    remaining_bytes = to_binary_array(
        data[~_runs_to_mask(start, end, len(data))],
        offsets - sizes_to_offsets(n_removed),
    )
    return (
        n_removed,
        to_list_array(spans, np.searchsorted(row_idx, np.arange(len(offsets)))),
        remaining_bytes,
    )


def _build_coverage_mask(runs: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Build a mask over concatenated texts marking the positions in each text's runs. Runs may overlap."""
    base_offsets = np.repeat(offsets[:-1], runs.value_lengths().fill_null(0))
    flat_runs = runs.flatten()
    start, end = (
        np.sort(base_offsets + flat_runs.field(name).to_numpy())
        for name in ("start", "end")
    )
    return _runs_to_mask(
        start, np.minimum(end, np.append(start[1:], offsets[-1])), offsets[-1]
    )


def _runs_to_mask(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Convert sorted, non-overlapping runs to a boolean mask; the inverse of `_edges`."""
    lengths = np.diff(np.column_stack([start, end]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _edges(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end offsets of each run of True values in `mask`."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Mark each value's first occurrence. Relies on dictionary codes being assigned in first-seen order."""
    return (
        np.diff(
            np.maximum.accumulate(values.dictionary_encode().indices.to_numpy()),
            prepend=-1,
        )
        > 0
    )


def _with_int_columns(
    docs: pa.RecordBatch, row_idx: np.ndarray, int_columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Select the document keys at `row_idx` and append `int_columns` as int32."""
    key_columns = {name: docs[name].take(row_idx) for name in _DOCUMENT_KEYS}
    return pa.record_batch(
        {
            **key_columns,
            **{
                name: pa.array(values, pa.int32())
                for name, values in int_columns.items()
            },
        }
    )
