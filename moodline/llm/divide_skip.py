"""T-occurrence search using DivideSkip (Li, Lu and Lu, 2008) over the inverted index of one bounded-size tile."""

import heapq
import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np

from moodline.llm.arrays import offsets_to_run_ids, concat_ranges

# Cost coefficient from the paper, used to choose the number of long posting lists.
_MU = 0.0085
_PROBE_BATCH_SIZE = 1 << 18


class InvertedIndex:
    """Maps each token to a posting list of the sets that contain it.

    Near-duplicates share most of their tokens, so each posting list is run-length encoded as the boundaries
    (edges) of its runs of consecutive set IDs. A set is in the list if an odd number of edges are at or below
    its ID. All lists are stored in one sorted array, each offset by its own multiple of `_stride`.
    """

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray):
        """Build the index from flattened sets, where set `i` is `tokens[offsets[i]:offsets[i + 1]]`."""
        self._stride = len(offsets)
        self._tokens, list_ids, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        postings = np.sort(list_ids * self._stride + offsets_to_run_ids(offsets))
        is_run_start = np.diff(postings, prepend=-2) != 1
        is_run_end = np.diff(postings, append=-2) != 1
        self._edges = np.column_stack(
            [postings[is_run_start], postings[is_run_end] + 1]
        ).ravel()
        self._first_edge = np.searchsorted(
            self._edges, np.arange(len(self._tokens) + 1) * self._stride
        )
        self._own_edges = (self._edges % self._stride).tolist()

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and overlap counts of sets that contain at least `min_overlap` query tokens.

        Only set IDs less than `id_limit` are considered. The longest posting lists are skipped at first.
        Any match must still appear in enough of the short lists, so these are heap-merged to generate
        candidates, and only the candidates are probed in the long lists.
        """
        positions = np.searchsorted(self._tokens, query).clip(max=len(self._tokens) - 1)
        list_ids = positions[self._tokens[positions] == query]
        if len(list_ids) < min_overlap:
            return np.empty(0, int), np.empty(0, int)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_MU * math.log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_lists = list_ids[:n_long]
        short_lists = list_ids[n_long:]

        edge_ranges = zip(
            self._first_edge[short_lists].tolist(),
            self._first_edge[short_lists + 1].tolist(),
        )
        runs = list(
            _merge_skip(
                self._own_edges, list(edge_ranges), min_overlap - n_long, id_limit
            )
        )
        starts, sizes, counts = np.array(runs, int).reshape(-1, 3).T
        candidates = concat_ranges(starts, sizes)
        counts = np.repeat(counts, sizes)
        while len(long_lists) and len(candidates):
            batch, long_lists = np.split(
                long_lists, [max(1, _PROBE_BATCH_SIZE // len(candidates))]
            )
            counts += (
                np.searchsorted(
                    self._edges, batch[:, None] * self._stride + candidates, "right"
                )
                & 1
            ).sum(0)
            can_match = counts + len(long_lists) >= min_overlap
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates, counts


def _merge_skip(
    edges: list[int],
    edge_ranges: list[tuple[int, int]],
    min_overlap: int,
    id_limit: int,
) -> Iterator[tuple]:
    """Yield (first set ID, run length, list count) for runs of sets in at least `min_overlap` posting lists.

    The heap holds each list's next edge. If k more lists must become active (inside a run) to reach the
    threshold, nothing can match before the k-th next edge, so the merge skips to it and advances the popped
    lists by binary search. Every list has an even number of edges, so a list is active if its next edge has
    an odd index.
    """
    heap = [(edges[start], start, end) for start, end in edge_ranges]
    heapq.heapify(heap)
    n_active = 0
    while len(heap) >= min_overlap:
        popped = [heapq.heappop(heap) for _ in range(max(1, min_overlap - n_active))]
        if (set_id := popped[-1][0]) >= id_limit:
            return
        while heap and heap[0][0] == set_id:
            popped.append(heapq.heappop(heap))
        for _, edge_index, end in popped:
            next_index = bisect_right(edges, set_id, edge_index, end)
            n_active += (next_index & 1) - (edge_index & 1)
            if next_index < end:
                heapq.heappush(heap, (edges[next_index], next_index, end))
        if n_active >= min_overlap:
            yield set_id, min(heap[0][0], id_limit) - set_id, n_active
