"""Minimizer-based suffix sampling for a sparse suffix array that finds every long match.

Each window of `window` bytes is anchored at its minimizer: the position whose 8-byte n-gram has the lowest
hash, among positions with at least `depth` bytes left in the window. Identical windows have anchors at the
same offset, so their anchored suffixes share a `depth`-byte prefix (Grabowski and Raniszewski, 2015).
Adjacent windows usually share an anchor, so only about 2 / (window - depth + 2) of all suffixes are sampled.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASHED_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows: in text `row`, the windows starting in [`start`, `end`) share `anchor`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for finding matches of `window` bytes using suffixes sorted by their first `depth` bytes."""

    window: int = 100
    depth: int = 32

    def __post_init__(self):
        if not _HASHED_BYTES <= self.depth <= self.window:
            raise ValueError(
                f"The depth must be from {_HASHED_BYTES} to the length of the window."
            )

    def runs(self, data: np.ndarray, offsets: np.ndarray) -> AnchorRuns:
        """Return the anchor runs of all windows that do not cross a text boundary, as positions in `data`."""
        num_windows = len(data) - self.window + 1
        if num_windows <= 0:
            return AnchorRuns(*np.empty((4, 0), np.int64))
        batches = [
            self._changes(data, batch_start)
            for batch_start in range(0, num_windows, _WINDOW_BATCH_SIZE)
        ]
        change_points, anchors = map(np.concatenate, zip(*batches))
        is_new_anchor = np.diff(anchors, prepend=-1) != 0
        change_points = change_points[is_new_anchor]
        anchors = anchors[is_new_anchor]

        text_ends = offsets[1:] - self.window + 1
        boundaries = np.sort(
            np.concatenate([change_points, offsets, text_ends]).clip(0, num_windows)
        )
        start, end = boundaries[:-1], boundaries[1:]
        row = np.searchsorted(offsets[:-1], start, "right") - 1
        is_valid = (start < end) & (start < text_ends[row])
        return AnchorRuns(
            row[is_valid],
            start[is_valid],
            end[is_valid],
            anchors[np.searchsorted(change_points, start[is_valid], "right") - 1],
        )

    def suffixes(self, data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Return the first `depth` bytes at each anchor as fixed-width strings that sort bytewise."""
        return (
            sliding_window_view(data, self.depth)[anchors]
            .view(f"S{self.depth}")
            .ravel()
        )

    def _changes(
        self, data: np.ndarray, batch_start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the window positions where the anchor changes within one batch, and the new anchors."""
        num_candidates = self.window - self.depth + 1
        num_positions = (
            min(_WINDOW_BATCH_SIZE, len(data) - self.window + 1 - batch_start)
            + num_candidates
            - 1
        )
        ngrams = np.ndarray(num_positions, "<u8", data, batch_start, strides=(1,))
        # Pack the position into the low bits so hash ties resolve to the leftmost position.
        min_hashes = ngrams * np.uint64(
            0x9E3779B97F4A7C15
        ) & ~_POSITION_MASK | np.arange(num_positions, dtype=np.uint64)
        span = 1
        while span < num_candidates:
            step = min(span, num_candidates - span)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span = span + step
        change_points = np.flatnonzero(
            np.append(True, min_hashes[1:] != min_hashes[:-1])
        )
        return batch_start + change_points, batch_start + (
            min_hashes[change_points] & _POSITION_MASK
        ).astype(np.int64)


def merge_adjacent_runs(
    key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive runs that have the same key and are contiguous."""
    is_boundary = np.ones(len(key) + 1, bool)
    is_boundary[1:-1] = (key[1:] != key[:-1]) | (start[1:] != end[:-1])
    return key[is_boundary[:-1]], start[is_boundary[:-1]], end[is_boundary[1:]]
