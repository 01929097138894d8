"""Segment-level tokenization cache, so that repeated segments are tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodline.llm.arrays import to_binary_array, flatten_lists, text_slices

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class SegmentCache:
    """Per-worker cache of token ids by segment, cleared once it exceeds `max_bytes`."""

    def __init__(
        self, encode: Callable[[list[str]], list[list[int]]], max_bytes: int = 48 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the concatenated texts in `data`, returning flattened token ids and per-text offsets.

        `split_mask` marks the bytes that are guaranteed to start a token, regardless of context.
        """
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        slots = self._slots(segments.dictionary)
        ids, id_offsets = flatten_lists(self._ids.take(slots).take(segments.indices))
        return ids, id_offsets[np.searchsorted(boundaries, offsets)]

    def _forget(self) -> None:
        self._segments, self._ids = pa.array([], pa.binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )

    def _slots(self, unique_segments: pa.Array) -> np.ndarray:
        """Return the cache slot of each segment, encoding and storing any cache misses."""
        if self._segments.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Build the hash table on the requested segments and probe with the larger cache to minimize memory.
        request_idx = (
            pc.index_in(self._segments, unique_segments).fill_null(-1).to_numpy()
        )
        slots = np.full(len(unique_segments), -1)
        slots[request_idx[request_idx >= 0]] = np.flatnonzero(request_idx >= 0)
        misses = unique_segments.filter(slots < 0).cast(pa.string())
        slots[slots < 0] = len(self._segments) + np.arange(len(misses))
        ids = [
            pa.array(self._encode(misses[row_slice].to_pylist()), TOKEN_IDS_TYPE)
            for row_slice in text_slices(misses, 1 << 14)
        ]
        self._segments = pa.concat_arrays([self._segments, misses.cast(pa.binary())])
        self._ids = pa.concat_arrays([self._ids, *ids])
        return slots
