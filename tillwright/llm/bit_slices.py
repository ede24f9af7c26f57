"""Bit-sliced Hamming distance comparison of 64-bit fingerprints, 64 at a time.

Fingerprints are stored as bit planes: word `b` of plane `p` holds bit `p` of the 64 fingerprints in block `b`, one
per lane. The distance counters for a block are also bit-sliced, with one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from tillwright.llm.batches import slice_by_weight, ragged_indices

_LANES = 64
_ALL_LANES_MASK = ~np.uint64(0)
_BLOCKS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose signed 64-bit fingerprints into 64 bit planes."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    return np.stack(
        [
            np.packbits(padded >> plane & 1, bitorder="little").view("<u8")
            for plane in range(64)
        ]
    )


def _compare_blocks(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    active_lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the active lanes of its block. Return the matching probe indices and their lane masks."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = (1 << counter_bits) - 1 - radius
    counters = [
        np.full(len(probes), _ALL_LANES_MASK * np.uint64(bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    probe_indices = np.arange(len(probes))
    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[bit][blocks] ^ (-(probes >> bit & 1)).view(np.uint64)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder accumulates two planes per step and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        active_lanes = active_lanes & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(active_lanes)
            probe_indices, probes, blocks, active_lanes, *counters = (
                array[active_indices]
                for array in (probe_indices, probes, blocks, active_lanes, *counters)
            )
            if not len(active_indices):
                break
    return probe_indices, active_lanes


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs `i < j < ends[i]` with a Hamming distance of at most `radius`, in bounded batches."""
    planes = to_bit_planes(fingerprints)
    probe_rows = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    block_counts = (ends[probe_rows] - 1) // _LANES - (probe_rows + 1) // _LANES + 1
    for batch_slice in slice_by_weight(block_counts, _BLOCKS_PER_BATCH):
        parent_indices, block_offsets = ragged_indices(block_counts[batch_slice])
        left = probe_rows[batch_slice][parent_indices]
        blocks = (left + 1) // _LANES + block_offsets
        skip_low = np.maximum(left + 1 - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - ends[left], 0).astype(np.uint64)
        matches, lane_masks = _compare_blocks(
            planes,
            fingerprints[left],
            blocks,
            _ALL_LANES_MASK << skip_low & _ALL_LANES_MASK >> skip_high,
            radius,
        )
        bits = np.unpackbits(lane_masks.astype("<u8").view(np.uint8), bitorder="little")
        match_indices, lanes = np.divmod(np.flatnonzero(bits), _LANES)
        yield left[matches[match_indices]], blocks[
            matches[match_indices]
        ] * _LANES + lanes
