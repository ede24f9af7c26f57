"""Exact substring deduplication with a distributed suffix array.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022). Only suffixes that
share their first `min_bytes` bytes (their *window*) need to be co-located, so they are partitioned by content:

1. A window's *anchor* is its minimizer, the minimum hash of its short substrings, so equal windows have equal anchors.
   Adjacent windows usually share an anchor and are grouped into one *run*.
2. An anchor that occurs only once in the corpus cannot be part of a duplicate, so its suffixes are not shuffled.
3. The runs of every other anchor go to one *bucket* (the `home` column), keyed by one of the anchor's locations. Runs
   along a duplicated passage pick the same location, so the passage is shuffled as one *segment*.
4. Each task sorts the suffixes in its buckets with the difference-cover algorithm and compares adjacent prefixes.
5. A skewed anchor is salted across several buckets. Each passes one copy of each distinct window to another pass with
   longer anchors. Once anchors are as long as a window, each pass shrinks a skewed group about a hundredfold.

Hashes are used only for partitioning. Duplicates are identified by comparing bytes.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import (
    slice_by_weight,
    flatten_bytes,
    find_group_starts,
    ragged_indices,
    mix_hash64,
    sliding_byte_view,
    align_batches_to_groups,
)
from tillwright.llm.difference_cover import compare_prefixes
from tillwright.llm.frames import (
    TEXT_KEY,
    slices_outside_spans,
    bind_once,
    checkpoint_and_release_shuffle,
    unique_column_name,
    text_bytes,
    text_key_columns,
)
from tillwright.operators.joins import lookup_join

# Together with the limit on runs per anchor, these bound the size of a bucket.
_WINDOWS_PER_RUN = 1024
_WINDOWS_PER_SEGMENT = 16_384
_BUCKET_BYTES = 2048

# Batch sizes that keep each step's arrays in the CPU cache.
_HASH_BATCH_BYTES = 1 << 15
_SORT_BATCH_BYTES = 1 << 16


def _widen_by_doubling(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from `width` items to `target_width` items by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, the new anchors, and the offsets where an anchor recurs."""
    word_bytes = 8 if anchor_bytes >= 8 else 1
    changes, anchors, recurrences = [], [], []
    for start in range(0, len(data) - window + 1, _HASH_BATCH_BYTES):
        words = sliding_byte_view(
            data[start : start + _HASH_BATCH_BYTES + window], f"<u{word_bytes}"
        ).astype(np.uint64)
        hashes = mix_hash64(
            _widen_by_doubling(
                words,
                word_bytes,
                anchor_bytes,
                lambda left, right: mix_hash64(left) + right,
            )
        )
        min_hashes = _widen_by_doubling(
            hashes, 1, window - anchor_bytes + 1, np.minimum
        )
        unchanged = min_hashes[1:] == min_hashes[:-1]
        changed = np.flatnonzero(np.concatenate([[start == 0], ~unchanged]))
        changes.append(start + changed)
        anchors.append(min_hashes[changed].view(np.int64))
        recurrences.append(
            start
            + 1
            + np.flatnonzero(
                unchanged & (hashes[window - anchor_bytes + 1 :] == min_hashes[1:])
            )
        )
    return np.concatenate(changes), np.concatenate(anchors), np.concatenate(recurrences)


def _with_columns(batch: pa.RecordBatch, **columns: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def _split_into_runs(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts of at least `window` bytes into runs. `echo` flags runs that may contain an internal duplicate."""
    for batch in batches:
        for chunk in slice_by_weight(
            pc.binary_length(batch["data"]).to_numpy(), 64 * _HASH_BATCH_BYTES
        ):
            data, offsets = flatten_bytes(batch["data"][chunk])
            changes, anchors, recurrences = _find_anchor_changes(
                data, window, anchor_bytes
            )
            limits = offsets[1:] - window + 1
            boundaries = np.union1d(changes, np.concatenate([offsets, limits]))
            text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            intervals, run_indices = ragged_indices(
                np.where(
                    boundaries[:-1] < limits[text_indices],
                    -(-np.diff(boundaries) // _WINDOWS_PER_RUN),
                    0,
                )
            )
            starts = boundaries[intervals] + run_indices * _WINDOWS_PER_RUN
            stops = np.minimum(starts + _WINDOWS_PER_RUN, boundaries[intervals + 1])
            text_indices = text_indices[intervals]
            yield _with_columns(
                batch[chunk].drop_columns("data").take(text_indices),
                start=(starts - offsets[text_indices]).astype(np.int32),
                stop=(stops - offsets[text_indices]).astype(np.int32),
                anchor=anchors[np.searchsorted(changes, starts, "right") - 1],
                echo=np.searchsorted(recurrences, stops)
                > np.searchsorted(recurrences, starts, "right"),
            )


def _sort_segments(segments: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of duplicate windows in the segments, then the ranges for the next pass with their `data`.

    Identical segments are dictionary-encoded and counted, so each is sorted only once.
    """
    encoded = segments["data"].dictionary_encode()
    (data, offsets), codes = (
        flatten_bytes(encoded.dictionary),
        encoded.indices.to_numpy(),
    )
    code_per_byte, positions = ragged_indices(np.diff(offsets))
    is_window_start = positions <= np.diff(offsets)[code_per_byte] - window
    is_repeated, is_first_occurrence = compare_prefixes(data, is_window_start, window)

    def build_ranges(
        mask: np.ndarray, rows: np.ndarray, with_data: bool
    ) -> pa.RecordBatch:
        contiguous = mask[1:] & mask[:-1] & (positions[1:] > 0)
        firsts = np.flatnonzero(mask & np.concatenate([[True], ~contiguous]))
        lasts = np.flatnonzero(mask & np.concatenate([~contiguous, [True]]))
        range_offsets = np.searchsorted(firsts, offsets)
        row_indices, range_indices = ragged_indices(np.diff(range_offsets)[codes[rows]])
        rows = rows[row_indices]
        firsts, lasts = (
            bounds[range_offsets[codes[rows]] + range_indices]
            for bounds in (firsts, lasts)
        )
        contents = (
            data[first : last + window].tobytes() for first, last in zip(firsts, lasts)
        )
        return _with_columns(
            segments.select(TEXT_KEY).take(rows),
            start=(segments["start"].to_numpy()[rows] + positions[firsts]).astype(
                np.int32
            ),
            stop=(segments["start"].to_numpy()[rows] + positions[lasts] + 1).astype(
                np.int32
            ),
            data=(
                pa.array(contents, pa.binary())
                if with_data
                else pa.nulls(len(rows), pa.binary())
            ),
        )

    yield build_ranges(
        is_repeated | is_window_start & (np.bincount(codes) > 1)[code_per_byte],
        np.arange(len(codes)),
        with_data=False,
    )
    distinct_rows = np.unique(codes, return_index=True)[1]
    if len(
        salted_rows := distinct_rows[
            segments["split"].to_numpy(zero_copy_only=False)[distinct_rows]
        ]
    ):
        yield build_ranges(is_first_occurrence, salted_rows, with_data=True)


def _sort_buckets(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, ["home"]):
        starts = find_group_starts(batch, ["home"])
        bucket_offsets = np.append(starts, len(batch))
        for buckets in slice_by_weight(
            np.add.reduceat(pc.binary_length(batch["data"]).to_numpy(), starts),
            _SORT_BATCH_BYTES,
        ):
            yield from _sort_segments(
                batch[bucket_offsets[buckets.start] : bucket_offsets[buckets.stop]],
                window,
            )


def _merge_adjacent_ranges(
    ranges: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive ranges that satisfy `should_merge`. Both starts and stops must be in ascending order."""

    def merge(sorted_ranges: Column) -> Column:
        def is_boundary(left: Column, right: Column) -> Column:
            return ~F.coalesce(should_merge(left, right), F.lit(False))

        firsts = F.filter(
            sorted_ranges, lambda x, i: is_boundary(F.get(sorted_ranges, i - 1), x)
        )
        lasts = F.filter(
            sorted_ranges, lambda x, i: is_boundary(x, F.get(sorted_ranges, i + 1))
        )
        return F.zip_with(
            firsts, lasts, lambda first, last: first.withField("stop", last.stop)
        )

    return bind_once(ranges, merge)


def _assign_buckets(
    texts: DataFrame, window: int, anchor_bytes: int, max_runs: int
) -> DataFrame:
    """Return each text's segments with repeated anchors (`stretches`), with bucket (`home`) and salt count (`ways`)."""
    keys = texts.drop("data")
    schema = f"{keys.schema.toDDL()}, start int, stop int, anchor long, echo boolean"
    runs = checkpoint_and_release_shuffle(
        texts.filter(F.length("data") >= window).mapInArrow(
            partial(_split_into_runs, window, anchor_bytes), schema
        )
    )
    location = F.shiftleft(F.xxhash64(*keys.columns), 20).bitwiseOR(
        F.expr(f"start DIV {_BUCKET_BYTES}")
    )
    # Round up to a power of two so that the anchors along a passage get the same salt count.
    num_salts = F.expr(
        f"shiftleft(1L, int(ceil(log2(ceil(runs / {max_runs}))))) AS ways"
    )
    buckets = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("runs"),
            F.bool_or("echo").alias("echo"),
            F.min(location).alias("home"),
        )
        .filter("runs > 1 OR echo")
        .select("anchor", "home", num_salts)
    )

    def in_same_segment(left: Column, right: Column) -> Column:
        same_block = F.floor(left.start / _WINDOWS_PER_SEGMENT) == F.floor(
            right.start / _WINDOWS_PER_SEGMENT
        )
        return (
            (left.stop == right.start)
            & (left.home == right.home)
            & (left.ways == right.ways)
            & same_block
        )

    segments = _merge_adjacent_ranges(
        F.sort_array(F.collect_set(F.struct("start", "stop", "home", "ways"))),
        in_same_segment,
    )
    return checkpoint_and_release_shuffle(
        lookup_join(runs, buckets, ["anchor"], "inner")
        .groupBy(*keys.columns)
        .agg(segments.alias("stretches"))
    )


def _extract_segments(
    texts: DataFrame, assignments: DataFrame, window: int
) -> DataFrame:
    """Extract each segment's bytes and salt skewed buckets. The salt is nondeterministic, so it is checkpointed."""
    segments = lookup_join(texts, assignments, [*TEXT_KEY, "part"], "inner").select(
        *texts.columns, F.inline("stretches")
    )
    return checkpoint_and_release_shuffle(
        segments.selectExpr(
            *TEXT_KEY,
            "int(shiftright(part, 32)) + start AS start",
            "xxhash64(home, pmod(xxhash64(monotonically_increasing_id()), ways)) AS home",
            "ways > 1 AS split",
            f"substring(data, start + 1, stop - start + {window - 1}) AS data",
        )
    )


def _find_repeated_windows(
    docs: DataFrame, window: int, max_runs: int
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass, with the `TEXT_KEY`, `start` and `stop` of each range of duplicate windows."""
    # `part` identifies a slice of a text by its offset (upper 32 bits) and length (lower 32). Part 0 is the full text.
    texts = docs.select(
        *text_key_columns(), F.expr("0L AS part"), text_bytes().alias("data")
    )
    schema = (
        f"{texts.select(*TEXT_KEY).schema.toDDL()}, start int, stop int, data binary"
    )
    for anchor_bytes in chain(
        [window - window * 21 // 25, window - window // 5], repeat(window)
    ):
        segments = _extract_segments(
            texts, _assign_buckets(texts, window, anchor_bytes, max_runs), window
        )
        partitioned = segments.repartition("home").sortWithinPartitions("home")
        ranges = checkpoint_and_release_shuffle(
            partitioned.mapInArrow(partial(_sort_buckets, window), schema)
        )
        yield ranges.filter("data IS NULL").drop("data")
        texts = ranges.filter("data IS NOT NULL")
        if not texts.count():
            return
        texts = texts.selectExpr(
            *TEXT_KEY, "shiftleft(bigint(start), 32) + length(data) AS part", "data"
        )


def with_repeats_removed(
    docs: DataFrame, min_bytes: int = 200, crowd: int = 256
) -> DataFrame:
    """Add `deduplicated`, a struct of the `removed` spans and the remaining bytes concatenated as `kept`.

    A byte of the UTF-8 text is removed if it is in a substring of `min_bytes` bytes that also starts at any other
    position, in this document or another. Every copy is removed, including the first. Spans are maximal, use 0-based
    byte offsets with an exclusive `end`, and may split a multi-byte character. Null text is treated as empty, duplicate
    rows count as copies of each other, and empty input gives empty output. `crowd` is the skew threshold, in runs of
    one anchor per bucket; it affects only partitioning, not the result.
    """
    if min_bytes < 1 or crowd < 2:
        raise ValueError("min_bytes must be at least 1, and crowd at least 2.")

    def to_byte_ranges(ranges: Column) -> Column:
        """Convert window ranges to byte ranges. They may nest across passes; zipping sorted bounds keeps coverage."""
        starts = F.sort_array(ranges["start"])
        stops = F.sort_array(ranges["stop"])
        return F.zip_with(
            starts,
            stops,
            lambda a, b: F.struct(a.alias("start"), (b + min_bytes - 1).alias("stop")),
        )

    windows = reduce(DataFrame.union, _find_repeated_windows(docs, min_bytes, crowd))
    merged = _merge_adjacent_ranges(
        bind_once(F.collect_set(F.struct("start", "stop")), to_byte_ranges),
        lambda a, b: a.stop >= b.start,
    )
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "found")
    spans = windows.groupBy(*TEXT_KEY).agg(merged.alias(spans_col))
    spans = checkpoint_and_release_shuffle(
        spans.select(F.struct(*TEXT_KEY).alias(key_col), spans_col)
    )
    removed = F.coalesce(spans_col, F.array()).cast(
        "array<struct<start: int, end: int>>"
    )
    kept = F.array_join(
        slices_outside_spans(text_bytes(), removed["start"], removed["end"]), ""
    ).cast("binary")
    joined = docs.join(spans, F.struct(*text_key_columns()) == F.col(key_col), "left")
    return joined.withColumn(
        "deduplicated", F.struct(removed.alias("removed"), kept.alias("kept"))
    ).drop(key_col, spans_col)
