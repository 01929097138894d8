"""Incremental corpus index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each batch of documents gets a suffix array, which is merge-scanned against every level to find matching
suffixes. Levels hold 1, 2, 4, ... batches, and equal-sized levels merge like carries in a binary counter. So
n batches occupy at most log2(n) + 1 levels, and each suffix is rewritten at most that many times.

All levels are hash-partitioned into the same shards by the suffix's leading bytes, and each task scans one
shard. Suffixes are deduplicated within an array, so even a passage shared by a third of the corpus causes
no shard skew.
"""

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodline.llm.anchors import AnchorConfig, merge_adjacent_runs
from moodline.llm.arrays import to_binary_array, flatten_bytes, mix64, text_slices
from moodline.llm.frames import text_or_empty
from moodline.plans.workspace import SHUFFLE_CLEANUP_CONF
from moodline.session import session_settings
from moodline.sources.files import SUCCESS_MARKER_OPTIONS, FilePath

# A suffix's position: its document and the run of windows anchored at it.
_POSITION_DTYPE = np.dtype([("doc", "<i8"), ("start", "<i4"), ("windows", "<u2")])

# Each row is a page of index entries or a match. Level 0 is the new batch; stored levels are numbered by batch count.
_INDEX_SCHEMA = (
    "level int, shard int, suffixes binary, places binary, doc long, start int, end int"
)
_INDEX_ARROW_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "shard": pa.int32(),
        "suffixes": pa.binary(),
        "places": pa.binary(),
        "doc": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_MATCH, _NEW = -1, 0
_PAGE_ENTRIES = 64
_MAX_PENDING_ENTRIES = 1 << 19

# The sorted leading bytes of the suffixes, and their positions.
SuffixArray = tuple[np.ndarray, np.ndarray]


def document_key() -> Column:
    """Return the hash key identifying a document in the index. Collisions only add candidate matches to check."""
    return F.xxhash64(F.col("doc_id").cast("long"), text_or_empty())


class SuffixIndex:
    """A suffix index stored in `folder`, which may already contain batches from earlier runs.

    Each batch writes its matches and merged level to its own directory, and is committed once that write
    completes. An interrupted run therefore resumes at batch index `batches`.
    `shards` and `anchoring` are fixed for the lifetime of an index; aim for about 20 MB of text per shard.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        shards: int,
        anchoring: AnchorConfig = AnchorConfig(),
    ):
        self._spark = spark
        self._shards = shards
        self.anchoring = anchoring
        layout = f"shards-{shards}-window-{anchoring.window}-depth-{anchoring.depth}"
        if any(child.name != layout for child in FilePath(spark, folder).children()):
            raise ValueError(
                f"{folder} holds something other than an index with {layout}."
            )
        self._root = FilePath(spark, folder) / layout
        self._steps = [
            step_dir for step_dir in self._root.children() if step_dir.is_complete()
        ]
        self._inherited = len(self._steps)

    @property
    def batches(self) -> int:
        return len(self._steps)

    def levels(self) -> list[int]:
        """Return the number of batches in each level, in ascending order."""
        return [
            1 << bit
            for bit in range(self.batches.bit_length())
            if self.batches >> bit & 1
        ]

    def add(self, docs: DataFrame) -> None:
        """Index a batch by `doc_id` and full `text`, recording matches within it and against earlier batches."""
        anchoring = self.anchoring
        shards = self._shards
        batch_number = self.batches + 1
        merged_level = batch_number & -batch_number

        def sort_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["text"]):
                    yield from _sort_slice(batch[row_slice], anchoring, shards)

        def scan(
            shard_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            return _scan_shard(
                shard_key[0].as_py(), batches, merged_level, anchoring.depth
            )

        rows = docs.select(
            document_key().alias("doc"), text_or_empty().alias("text")
        ).mapInArrow(sort_batch, _INDEX_SCHEMA)
        for level in self.levels():
            rows = rows.unionByName(self._read(level, [self._step_of(level)]))
        scanned = (
            rows.repartitionById(shards, "shard")
            .groupBy("shard")
            .applyInArrow(scan, _INDEX_SCHEMA)
        )
        step_dir = self._root / f"{batch_number:08}-{uuid.uuid4().hex}"
        # Concurrent writers for the two output partitions avoid an extra sort.
        settings = {
            "spark.sql.maxConcurrentOutputFileWriters": "3",
            "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
        }
        with session_settings(self._spark, {**SHUFFLE_CLEANUP_CONF, **settings}):
            scanned.write.options(
                **SUCCESS_MARKER_OPTIONS, compression="zstd"
            ).partitionBy("level").parquet(str(step_dir))
        self._remove_own_levels(below=merged_level)
        self._steps.append(step_dir)

    def matches(self) -> DataFrame:
        """Return candidate runs of windows, [`start`, `end`) in `doc`, that cover every repeated window."""
        return self._read(_MATCH, range(self.batches)).select("doc", "start", "end")

    def _step_of(self, level: int) -> int:
        """Return the index of the step that wrote an active level, i.e. the level's last batch."""
        return self.batches // level * level - 1

    def _read(self, level: int, steps) -> DataFrame:
        folders = [self._steps[step] / f"level={level}" for step in steps]
        stored = self._spark.read.schema(_INDEX_SCHEMA).parquet(
            *(str(folder) for folder in folders if folder.exists())
        )
        return stored.withColumn("level", F.lit(level))

    def _remove_own_levels(self, below: int) -> None:
        """Delete merged levels, which are never read again. Levels from earlier runs are left to their owner."""
        for level in self.levels():
            if level < below and self._step_of(level) >= self._inherited:
                (self._steps[self._step_of(level)] / f"level={level}").remove()


def _sort_slice(
    docs: pa.RecordBatch, anchoring: AnchorConfig, shards: int
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array for `docs`, yielding the matches within it and then its pages by shard."""
    data, offsets = flatten_bytes(docs["text"])
    runs = anchoring.runs(data, offsets)
    if not len(runs.row):
        return
    positions = np.empty(len(runs.row), _POSITION_DTYPE)
    positions["doc"], positions["start"] = (
        docs["doc"].to_numpy()[runs.row],
        runs.start - offsets[runs.row],
    )
    positions["windows"] = runs.end - runs.start
    (suffixes, positions), matched_positions = _merge_suffix_arrays(
        [(anchoring.suffixes(data, runs.anchor), positions)]
    )
    yield _build_match_rows(matched_positions, shards)
    shard_ids = _assign_shards(suffixes, shards)
    order = np.argsort(shard_ids, kind="stable")
    yield _build_page_rows(_NEW, shard_ids[order], (suffixes[order], positions[order]))


def _scan_shard(
    shard_id: int, batches: Iterator[pa.RecordBatch], merged_level: int, depth: int
) -> Iterator:
    """Assemble one shard of the new suffix array, scan it against each level, and merge the smaller levels."""
    pages: dict[int, list[SuffixArray]] = defaultdict(list)
    pages[_NEW].append((np.empty(0, f"S{depth}"), np.empty(0, _POSITION_DTYPE)))
    for batch in batches:
        for level in batch["level"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["level"], level))
            if level == _MATCH:
                yield rows.cast(_INDEX_ARROW_SCHEMA)
            else:
                pages[level].append(_entries(rows, depth))
        if (
            sum(len(positions) for _, positions in pages[_NEW][1:])
            > _MAX_PENDING_ENTRIES
        ):
            new, matched_positions = _merge_suffix_arrays(pages.pop(_NEW))
            pages[_NEW].append(new)
            yield _build_match_rows(matched_positions)

    (suffixes, positions), matched_positions = _merge_suffix_arrays(pages.pop(_NEW))
    yield _build_match_rows(matched_positions)
    is_new = np.ones(len(positions), bool)
    arrays_to_merge = []
    for level in sorted(pages):
        for old_suffixes, old_positions in pages.pop(level):
            old, new = _intersect_suffixes(old_suffixes, suffixes)
            yield _build_match_rows(
                np.concatenate([old_positions[old], positions[new]])
            )
            is_new[new] = False
            if level < merged_level:
                old_positions["windows"][old] = 0
                arrays_to_merge.append((old_suffixes, old_positions))
    arrays_to_merge.append((suffixes[is_new], positions[is_new]))
    merged, _ = _merge_suffix_arrays(arrays_to_merge)
    yield _build_page_rows(merged_level, np.full(len(merged[0]), shard_id), merged)


def _intersect_suffixes(
    old_suffixes: np.ndarray, new_suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge-scan sorted pages of old suffixes against the new array and return the matching indices in each."""
    ranks = np.searchsorted(new_suffixes, old_suffixes)
    in_bounds_idx = np.flatnonzero(ranks < len(new_suffixes))
    matched_idx = in_bounds_idx[
        new_suffixes[ranks[in_bounds_idx]] == old_suffixes[in_bounds_idx]
    ]
    return matched_idx, ranks[matched_idx]


def _merge_suffix_arrays(arrays: list[SuffixArray]) -> tuple[SuffixArray, np.ndarray]:
    """Merge and deduplicate suffix arrays, also returning the positions of all non-unique suffixes.

    Clears `arrays` in place. The stable sort merges runs that are already sorted. The entry retained for a
    duplicated suffix has already been reported, so its window count is zeroed to avoid reporting it again.
    """
    suffixes, positions = map(np.concatenate, zip(*arrays))
    arrays.clear()
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = suffixes[1:] != suffixes[:-1]
    is_first = is_boundary[:-1]
    is_unique = is_boundary[:-1] & is_boundary[1:]
    matched_idx = np.sort(order[~is_unique])
    matched_positions = positions[matched_idx]
    positions["windows"][matched_idx] = 0
    return (
        suffixes if is_first.all() else suffixes[is_first],
        positions[order[is_first]],
    ), matched_positions


def _assign_shards(suffixes: np.ndarray, shards: int) -> np.ndarray:
    n_words = -(-suffixes.itemsize // 8)
    hashes = np.zeros(len(suffixes), np.uint64)
    for column in suffixes.astype(f"S{8 * n_words}").view("<u8").reshape(-1, n_words).T:
        hashes = mix64(hashes + column)
    return (hashes % shards).astype(np.int32)


def _entries(pages: pa.RecordBatch, depth: int) -> SuffixArray:
    return (
        flatten_bytes(pages["suffixes"])[0].view(f"S{depth}"),
        flatten_bytes(pages["places"])[0].view(_POSITION_DTYPE).copy(),
    )


def _build_page_rows(
    level: int, shard_ids: np.ndarray, suffix_array: SuffixArray
) -> pa.RecordBatch:
    """Pack entries into one row per page. Entries must be sorted by shard."""
    rank_in_shard = np.arange(len(shard_ids)) - np.searchsorted(shard_ids, shard_ids)
    page_starts = np.flatnonzero(rank_in_shard % _PAGE_ENTRIES == 0)
    suffixes, positions = (
        to_binary_array(
            a.view(np.uint8), np.append(page_starts, len(shard_ids)) * a.itemsize
        )
        for a in suffix_array
    )
    return _build_record_batch(
        level, shard=shard_ids[page_starts], suffixes=suffixes, places=positions
    )


def _build_match_rows(positions: np.ndarray, shards: int = 1) -> pa.RecordBatch:
    """Build match rows, distributed evenly across shards because they are shuffled along with the pages."""
    positions = positions[positions["windows"] > 0]
    doc, start, end = merge_adjacent_runs(
        positions["doc"], positions["start"], positions["start"] + positions["windows"]
    )
    return _build_record_batch(
        _MATCH, shard=(doc + start) % shards, doc=doc, start=start, end=end
    )


def _build_record_batch(level: int, **columns) -> pa.RecordBatch:
    n_rows = len(columns["shard"])
    columns["level"] = np.full(n_rows, level)
    arrays = [
        (
            pa.array(columns[f.name], f.type)
            if f.name in columns
            else pa.nulls(n_rows, f.type)
        )
        for f in _INDEX_ARROW_SCHEMA
    ]
    return pa.record_batch(arrays, schema=_INDEX_ARROW_SCHEMA)
