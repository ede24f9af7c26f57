"""Helpers for processing Arrow batches within a Spark task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_weight(weights: np.ndarray, target_weight: int) -> Iterator[slice]:
    """Split a sequence into slices whose total weight, excluding the last item, is below `target_weight`."""
    chunk_ids = (np.cumsum(weights) - weights) // target_weight
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def chunk_texts(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Group consecutive texts into chunks of about `target_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[row_slice] for row_slice in slice_by_weight(sizes, target_bytes))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets. The inverse of `flatten_bytes`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a sliding-window view of `data` with one `dtype` value starting at every byte offset."""
    return np.ndarray(
        max(len(data) - np.dtype(dtype).itemsize + 1, 0), dtype, data, strides=(1,)
    )


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's parent index and position within its list, for flattened lists of the given lengths."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mixer that spreads unsigned 64-bit values over their full range."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the first row of each group in a batch sorted by `keys`."""
    is_group_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_group_start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by `keys` so that no group spans two batches. Group sizes must be bounded."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_group_starts(combined, keys)[-1]
        pending = [combined[last_group_start:]]
        if last_group_start:
            yield combined[:last_group_start]
    yield from pending
