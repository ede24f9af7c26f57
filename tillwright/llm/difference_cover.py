"""Suffix array construction with the difference cover {1, 2} modulo 3 (DC3), for the suffixes within one task.

See Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction" (JACM 2006).
"""

import numpy as np

from tillwright.llm.batches import sliding_byte_view

_PREFIXES_PER_BATCH = 1 << 12


def _encode_triples(
    base: int, first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Encode each triple of values below `base` as a single integer, preserving lexicographic order."""
    pairs = first * base + second
    if base**3 >= 1 << 63:
        pairs = np.unique(pairs, return_inverse=True)[1]
    return pairs * base + third


def _sort_sample_suffixes(padded: np.ndarray, length: int, base: int) -> np.ndarray:
    """Return the positions congruent to 1 or 2 modulo 3, sorted by suffix."""
    # The mod-1 positions may extend one past the end, so that their last triple always contains padding.
    sample = np.concatenate([np.arange(1, length + 1, 3), np.arange(2, length, 3)])
    triples = _encode_triples(
        base, padded[sample], padded[sample + 1], padded[sample + 2]
    )
    order = np.argsort(triples)
    dense_ranks = np.cumsum(np.diff(triples[order], prepend=-1) != 0)
    if dense_ranks[-1] < len(sample):
        reduced_string = np.empty_like(dense_ranks)
        reduced_string[order] = dense_ranks
        order = build_suffix_array(reduced_string)
    sample = sample[order]
    return sample[sample < length]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    length = len(symbols)
    if length < 2:
        return np.arange(length)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    base = max(length, int(symbols.max())) + 1
    sample = _sort_sample_suffixes(padded, length, base)
    ranks = np.zeros_like(padded)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Sort the non-sample (mod-0) suffixes. Each is one symbol followed by a sample suffix.
    mod0 = np.arange(0, length, 3)
    mod0_keys = padded[mod0] * base + ranks[mod0 + 1]
    order = np.argsort(mod0_keys)
    mod0 = mod0[order]

    # Merge: advancing a mod-0 and a sample suffix by one or two symbols puts both in the sample, so ranks break ties.
    insertion_points = np.empty_like(sample)
    is_mod1 = sample % 3 == 1
    mod1_indices = np.flatnonzero(is_mod1)
    mod2_indices = np.flatnonzero(~is_mod1)
    starts = sample[mod1_indices]
    insertion_points[mod1_indices] = np.searchsorted(
        mod0_keys[order], padded[starts] * base + ranks[starts + 1]
    )
    starts = np.concatenate([mod0, sample[mod2_indices]])
    keys = _encode_triples(base, padded[starts], padded[starts + 1], ranks[starts + 2])
    insertion_points[mod2_indices] = np.searchsorted(
        keys[: len(mod0)], keys[len(mod0) :]
    )

    merged = np.full(length, -1)
    merged[np.arange(len(sample)) + insertion_points] = sample
    merged[merged < 0] = mod0
    return merged


def compare_prefixes(
    data: np.ndarray, eligible: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the `eligible` suffixes of `data` and compare the first `length` bytes of adjacent suffixes.

    Return two boolean masks: the suffixes with a duplicate prefix, and the first occurrence of each distinct prefix.
    """
    order = build_suffix_array(data.astype(np.int64) + 1)
    order = order[eligible[order]]
    prefixes = sliding_byte_view(data, f"S{length}")
    equals_previous = np.zeros(len(order) + 1, bool)
    for start in range(0, len(order), _PREFIXES_PER_BATCH):
        batch = prefixes[order[start : start + _PREFIXES_PER_BATCH + 1]]
        equals_previous[start + 1 : start + len(batch)] = batch[1:] == batch[:-1]
    is_duplicate, is_first_occurrence = np.zeros((2, len(data)), bool)
    is_duplicate[order] = equals_previous[:-1] | equals_previous[1:]
    is_first_occurrence[
        np.minimum.reduceat(order, np.flatnonzero(~equals_previous[:-1]))
    ] = True
    return is_duplicate, is_first_occurrence
