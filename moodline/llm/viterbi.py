"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece model."""

from collections.abc import Iterable, Iterator, Mapping

# A path is represented by its last node: (end offset, cumulative score, piece, backpointer). Committed
# nodes are released by setting the backpointer to None.
_END, _SCORE, _PIECE, _EARLIER = range(4)

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 300_000


class Lattice:
    """Segmentation lattice over a model's pieces and their scores.

    In a unigram model, scores are log-probabilities and the best path has the highest sum. In a BPE model
    (`by_merges`) they are merge ranks, so their sum is meaningless. Instead, a path matches the BPE output if
    and only if merging reproduces each pair of adjacent pieces (Berglund and van der Merwe, 2023). All other
    transitions are rejected, which leaves one path to each boundary.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores = dict(scores)
        self._by_merges = by_merges
        self._prefixes = {
            piece[:size] for piece in scores for size in range(1, len(piece))
        }
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._max_length = max(map(len, scores))
        self._stable: dict[str, dict[str, bool]] = {}
        self._remembered = 0

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path as soon as no further input can change them.

        The window holds the paths that can still be extended, each with its pending text, so it never spans
        more than the maximum piece length. At intervals of that length, the common prefix of these paths is
        committed and released. Out-of-vocabulary characters are yielded unchanged.
        """
        scores = self._scores
        prefixes = self._prefixes
        by_merges = self._by_merges
        pair_cache = self._stable
        best = [0, 0.0, "", None]
        window = [("", best)]
        for end, character in enumerate(characters, 1):
            best, next_window = None, []
            for text, path in window:
                text += character
                if text in prefixes:
                    next_window.append((text, path))
                if text not in scores and len(text) > 1:
                    continue
                if not by_merges:
                    score = path[_SCORE] + scores.get(text, self._unknown_score)
                    if best is None or score > best[_SCORE]:
                        best = [end, score, text, path]
                elif best is None:
                    try:
                        allowed = pair_cache[text][path[_PIECE]]
                    except KeyError:
                        allowed = self._try_pair(path[_PIECE], text)
                    if allowed:
                        best = [end, 0.0, text, path]
            next_window.append(("", best))
            window = next_window
            if end % self._max_length == 0:
                yield from _commit(_find_common_boundary([path for _, path in window]))
        yield from _commit(best)

    def _try_pair(self, left: str, right: str) -> bool:
        """Check and cache whether BPE merging (best rank first, leftmost on ties) reproduces these two pieces."""
        if self._remembered >= _MAX_CACHED_PAIRS:
            self._stable.clear()
            self._remembered = 0
        scores, parts = self._scores, list(left + right)
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        allowed = self._stable.setdefault(right, {})[left] = parts == (
            [left, right] if left else [right]
        )
        self._remembered += 1
        return allowed


def _find_common_boundary(paths: list[list]) -> list:
    """Return the node at the latest boundary shared by all paths. Each boundary has exactly one path to it."""
    heads = {path[_END]: path for path in paths}
    while len(heads) > 1:
        parent = heads.pop(max(heads))[_EARLIER]
        heads[parent[_END]] = parent
    return heads.popitem()[1]


def _commit(path: list) -> list[str]:
    """Return the path's pieces since the last commit and clear its backpointer in place."""
    pieces, node = [], path
    while node[_EARLIER] is not None:
        pieces.append(node[_PIECE])
        node = node[_EARLIER]
    path[_EARLIER] = None
    return pieces[::-1]
