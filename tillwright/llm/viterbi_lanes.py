"""Vectorized `StreamingViterbi` search over a batch of short texts, with one NumPy array lane per text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwright.llm.batches import flatten_bytes, mix_hash64
from tillwright.llm.viterbi import StreamingViterbi

# Maximum text length: a path is stored as a bitmask of its token boundaries in one signed 64-bit integer.
LANE_CHARACTERS = 62


class _PairwiseCache:
    """Memoize a function over arrays of pairs, keeping the two latest results per hash bucket (12 MB by default)."""

    def __init__(self, compute: Callable[[int, int], int], bits: int = 20) -> None:
        self._compute = compute
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1)
        self._values = np.zeros(1 << bits, np.int32)

    def __call__(self, firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
        keys = firsts.astype(np.int64) << 32 | seconds
        slots = (mix_hash64(keys.view(np.uint64)) >> self._shift).view(np.int64) & -2
        slots += self._keys[slots] != keys
        values = self._values[slots]
        misses = np.flatnonzero(self._keys[slots] != keys)
        if len(misses):
            unique_keys, inverse = np.unique(keys[misses], return_inverse=True)
            values[misses] = np.array(
                [self._compute(*divmod(key, 1 << 32)) for key in unique_keys.tolist()]
            )[inverse]
            evicted_slots = slots[misses]
            for table, entries in ((self._keys, keys), (self._values, values)):
                table[evicted_slots], table[evicted_slots - 1] = (
                    table[evicted_slots - 1],
                    entries[misses],
                )
        return values


class BatchedViterbi:
    """Viterbi search that advances each lane one character per step. Windows and pieces are indices into `strings`."""

    def __init__(self, search: StreamingViterbi) -> None:
        pieces = search.scores.keys() | set("".join(search.scores))
        self.strings = strings = sorted(search.prefixes | pieces, key=len)
        string_ids = {string: string_id for string_id, string in enumerate(strings)}
        # For each string, the longest piece that is a suffix and the longest that is a proper suffix. 0 means none.
        longest, shorter = [0], [0]

        def find_longest_suffix_id(text: str) -> int:
            while text not in string_ids:
                text = text[1:]
            return string_ids[text]

        for string in strings[1:]:
            shorter.append(longest[find_longest_suffix_id(string[1:])])
            longest.append(string_ids[string] if string in pieces else shorter[-1])
        self._longest = np.array(longest)
        self._shorter = np.array(shorter)
        self._sizes = np.array([len(string) for string in strings])
        self._scores = np.array(
            [search.scores.get(string, search.unknown_score) for string in strings]
        )
        self._merge_ranks = search.merge_ranks
        self._advance = _PairwiseCache(
            lambda window, code_point: find_longest_suffix_id(
                strings[window] + chr(code_point)
            )
        )
        self._may_follow = _PairwiseCache(
            lambda left, right: search.stay_apart(strings[left], strings[right])
        )

    def _by_merges(self, windows: np.ndarray, prev_pieces: np.ndarray) -> np.ndarray:
        """For each lane, return the longest suffix piece of its window that does not merge with the previous piece."""
        best = self._longest[windows]
        lanes = np.arange(len(windows))
        while len(lanes := lanes[self._shorter[best[lanes]] > 0]):
            pieces = best[lanes]
            lanes = lanes[
                self._may_follow(prev_pieces[-self._sizes[pieces], lanes], pieces) == 0
            ]
            best[lanes] = self._shorter[best[lanes]]
        return best

    def _by_scores(
        self, windows: np.ndarray, prev_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each lane, return the suffix piece of its window that maximizes the path score, and that score."""
        pieces = self._longest[windows]
        lanes = np.arange(len(windows))
        best = pieces.copy()
        best_scores = np.full(len(windows), -np.inf)
        while len(lanes):
            scores = prev_scores[-self._sizes[pieces], lanes] + self._scores[pieces]
            is_better = scores > best_scores[lanes]
            best[lanes[is_better]], best_scores[lanes[is_better]] = (
                pieces[is_better],
                scores[is_better],
            )
            pieces = self._shorter[pieces]
            pieces, lanes = pieces[pieces > 0], lanes[pieces > 0]
        return best, best_scores

    def segment(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece IDs of all texts, and each text's offset into them.

        Each text must have at most `LANE_CHARACTERS` characters, and every character must occur in some piece.
        """
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lengths = pc.utf8_length(texts).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        # Sort by descending length so that the active lanes are always a prefix of the array.
        starts = offsets[np.argsort(-lengths)]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))
        pieces, paths, scores = (
            np.zeros((len(active_counts), len(lengths)), dtype)
            for dtype in (np.int32, np.int64, float)
        )
        windows = np.zeros(len(lengths), np.int32)
        committed = np.zeros(len(lengths), np.int64)
        selected_pieces = np.zeros(len(code_points), np.int32)
        for end, num_active in enumerate(active_counts[:-1], 1):
            windows = self._advance(
                windows[:num_active], code_points[starts[:num_active] + end - 1]
            )
            if self._merge_ranks:
                best = self._by_merges(windows, pieces[:end])
            else:
                best, scores[end, :num_active] = self._by_scores(windows, scores[:end])
            pieces[end, :num_active] = best
            paths[end, :num_active] = shared = (
                paths[end - self._sizes[best], np.arange(num_active)] | 1 << end
            )
            # Intersect the survivor paths: those ending within the window, or only the last for a finished text.
            lanes = np.arange(active_counts[end])
            lookback = 0
            window_sizes = self._sizes[windows]
            while len(lanes := lanes[window_sizes[lanes] > lookback]):
                lookback += 1
                shared[lanes] &= paths[end - lookback][lanes]
            pending = shared ^ committed[:num_active]
            committed = shared
            lanes = np.arange(num_active)
            while len(converged := np.flatnonzero(pending)):
                pending = pending[converged]
                lanes = lanes[converged]
                boundaries = np.bitwise_count((pending & -pending) - 1)
                selected_pieces[starts[lanes] + boundaries - 1] = pieces[
                    boundaries, lanes
                ]
                pending &= pending - 1
        piece_ends = np.flatnonzero(selected_pieces)
        return selected_pieces[piece_ends], np.searchsorted(piece_ends, offsets)
