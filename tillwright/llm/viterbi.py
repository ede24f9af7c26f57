"""Streaming Viterbi segmentation of text into vocabulary pieces."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from math import inf
from sys import intern

# Each cache takes about 25 MB when full.
_WINDOW_CACHE_SIZE = 1 << 16
_REMEMBERED_PAIRS = 1 << 19


class StreamingViterbi:
    """Finds the best path through the lattice of pieces, one character at a time.

    In a unigram model, a path's score is the sum of its pieces' `scores`, with ties broken by the longer last piece.
    With `merge_ranks`, as in a BPE model, a path is valid only if applying the merges leaves every adjacent pair of
    pieces unchanged. Exactly one valid path reaches each boundary, and it equals the output of the BPE merges.
    """

    def __init__(self, scores: dict[str, float], merge_ranks: bool) -> None:
        self.scores = scores
        self.merge_ranks = merge_ranks
        self.unknown_score = min(scores.values(), default=0.0) - 10.0
        self.prefixes = {
            piece[:end] for piece in scores for end in range(len(piece))
        } | {""}
        self._step = lru_cache(_WINDOW_CACHE_SIZE)(self._step)
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs_tried = 0

    def _step(self, window: str) -> tuple[list[str], str]:
        """Return the window's suffixes that are pieces, longest first, and the longest that is a proper piece prefix."""
        suffixes = [window[start:] for start in range(len(window) + 1)]
        pieces = [
            intern(suffix)
            for suffix in suffixes
            if suffix in self.scores or len(suffix) == 1
        ]
        return pieces, next(suffix for suffix in suffixes if suffix in self.prefixes)

    def stay_apart(self, left: str, right: str) -> bool:
        """Return whether applying BPE merges to the characters of two pieces, best rank first, reproduces those pieces."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self.scores.get(first + second, -inf)
                for first, second in pairwise(parts)
            ]
            if (best_rank := max(ranks)) == -inf:
                break
            merge_idx = ranks.index(best_rank)
            parts[merge_idx : merge_idx + 2] = [parts[merge_idx] + parts[merge_idx + 1]]
        return parts == ([left, right] if left else [right])

    def _try_pair(self, left: str, right: str) -> bool:
        self._pairs_tried += 1
        if self._pairs_tried % _REMEMBERED_PAIRS == 0:
            self._may_follow.clear()
        self._may_follow[left][right] = is_valid = self.stay_apart(left, right)
        return is_valid

    def segment(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece as soon as all surviving paths include it. Unknown characters are yielded individually.

        The window is shorter than the longest piece. Each boundary since the last commit stores the last piece of its
        best path, which serves as its backpointer, and a reference count covering the window and the boundaries that
        point to it. A boundary whose reference count drops to zero is pruned.
        """
        step = self._step
        pair_cache = self._may_follow
        merge_ranks = self.merge_ranks
        window = ""
        pieces = [""]
        path_scores = [0.0]
        ref_counts = [1]
        for character in characters:
            oldest_boundary = -len(window) - 2
            candidates, window = step(window + character)
            best_score = -inf
            if merge_ranks:
                for best_piece in candidates:
                    cached = pair_cache[previous_piece := pieces[-len(best_piece)]].get(
                        best_piece
                    )
                    if (
                        cached
                        or cached is None
                        and self._try_pair(previous_piece, best_piece)
                    ):
                        break
            else:
                for piece in candidates:
                    if (
                        score := path_scores[-len(piece)]
                        + self.scores.get(piece, self.unknown_score)
                    ) > best_score:
                        best_piece, best_score = piece, score
            ref_counts[-len(best_piece)] += 1
            pieces.append(best_piece)
            path_scores.append(best_score)
            ref_counts.append(1)
            while oldest_boundary < -len(window) - 1:
                boundary = oldest_boundary
                oldest_boundary = oldest_boundary + 1
                ref_counts[boundary] -= 1
                while not ref_counts[boundary]:
                    boundary -= len(pieces[boundary])
                    ref_counts[boundary] -= 1
            # Once the first boundary has left the window and has a single successor, commit up to that next live boundary.
            while ref_counts[0] == 1 and len(ref_counts) > len(window) + 1:
                next_live = 1
                while not ref_counts[next_live]:
                    next_live += 1
                yield pieces[next_live]
                del pieces[:next_live], path_scores[:next_live], ref_counts[:next_live]
        remaining_pieces, boundary = [], len(pieces) - 1
        while boundary:
            remaining_pieces.append(pieces[boundary])
            boundary -= len(pieces[boundary])
        yield from reversed(remaining_pieces)
