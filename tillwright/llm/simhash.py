"""Near-duplicate detection with SimHash (Charikar, STOC 2002; Manku, Jain and Das Sarma, WWW 2007).

Two fingerprints within Hamming distance `r` match on at least one of any `r + 1` disjoint bands of bits. Distinct
fingerprints are therefore bucketed by each band, and oversized buckets are split recursively by banding the bits in
which their members still differ. No matching pair is missed, and every bucket fits in a task. Each bucket is compared
using bit slicing and reduced to a spanning forest, and the forests are then merged into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.llm.batches import find_group_starts, align_batches_to_groups
from tillwright.llm.bit_slices import find_hamming_pairs
from tillwright.llm.frames import (
    TEXT_KEY,
    broadcast_if_small,
    checkpoint_and_release_shuffle,
    unique_column_name,
    text_bytes,
    text_key_columns,
)
from tillwright.operators.components import connected_components
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import top_n_per_group

_SEED = 42
_SHINGLES_PER_BATCH = (1 << 16) - 1
_BUCKET_KEY = ["mask", "bits"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while hash_batch := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), signed=True)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Return the SimHash of binary `text`: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than a shingle is treated
    as a single shingle, and a text without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return simhash(text)


def _split_bits_round_robin(varying_bits: Column, num_bands: int) -> Column:
    """Distribute the set bits of `varying_bits` round-robin across `num_bands` masks."""

    def assign_bit(masks: Column, bit: Column) -> Column:
        return F.array_append(F.slice(masks, 2, num_bands - 1), masks[0].bitwiseOR(bit))

    bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda n: F.call_function("shiftleft", F.expr("1L"), n),
    )
    return F.aggregate(
        F.filter(bits, lambda bit: varying_bits.bitwiseAND(bit) != 0),
        F.array_repeat(F.expr("0L"), num_bands),
        assign_bit,
    )


def _build_bounded_buckets(
    nodes: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Yield bucketed `fingerprint` and `node` rows, such that any two within `radius` share at least one bucket."""
    members = nodes.withColumns(
        {
            "mask": F.expr("0L"),
            "hands": F.lit(_initial_band_masks(radius + 1)).cast("array<long>"),
        }
    )
    while True:
        members = (
            members.select(
                "fingerprint", "node", "mask", F.explode("hands").alias("hand")
            )
            .selectExpr("fingerprint", "node", "mask | hand AS mask")
            .withColumn("bits", F.expr("fingerprint & mask"))
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = members.groupBy(*_BUCKET_KEY).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        # A bucket with at most `radius` varying bits cannot be split, but it also has few members.
        oversized = bucket_stats.filter(
            (F.col("size") > max_bucket_size) & (F.bit_count("varying") > radius)
        )
        oversized = checkpoint_and_release_shuffle(
            oversized.select(
                *_BUCKET_KEY,
                _split_bits_round_robin(F.col("varying"), radius + 1).alias("hands"),
            )
        )
        if not oversized.count():
            yield members
            return
        members = checkpoint_and_release_shuffle(
            lookup_join(members, oversized, _BUCKET_KEY)
        )
        yield members.filter("hands IS NULL").drop("hands")
        members = members.filter("hands IS NOT NULL").distinct()


def _initial_band_masks(num_bands: int) -> list[int]:
    """Distribute all 64 bits round-robin across `num_bands` signed masks."""
    masks = (
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair in place, with full path compression so that every element points directly to its root."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, _BUCKET_KEY):
        bucket_offsets = np.append(find_group_starts(batch, _BUCKET_KEY), len(batch))
        roots = np.arange(len(batch))
        for left, right in find_hamming_pairs(
            batch["fingerprint"].to_numpy(),
            np.repeat(bucket_offsets[1:], np.diff(bucket_offsets)),
            radius,
        ):
            _union_pairs(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "root": batch["node"].take(roots[non_roots]),
            }
        )


def find_components(
    fingerprints: DataFrame, radius: int = 3, max_bucket_size: int = 4096
) -> DataFrame:
    """Given `doc_id` and `fingerprint` rows, return each distinct `fingerprint` with its `component_id` and `is_root`.

    Fingerprints within Hamming distance `radius` are connected. A component's id is its smallest `doc_id`, or null if
    all are null, and its single root is a fingerprint with that id. `max_bucket_size` does not affect the result.
    """
    if not 0 <= radius < 16:
        raise ValueError("radius must be from 0 to 15.")
    distinct_df = checkpoint_and_release_shuffle(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").cast("long").alias("first_id")
        )
    )
    # Sort null ids last, so that a component's minimum node holds its smallest id.
    node = F.struct(
        F.col("first_id").isNull().alias("nameless"), "first_id", "fingerprint"
    )
    nodes = distinct_df.select("fingerprint", node.alias("node"))
    node_type = nodes.schema["node"].dataType.simpleString()
    buckets = reduce(
        DataFrame.unionByName, _build_bounded_buckets(nodes, radius, max_bucket_size)
    )
    sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY
    )
    edges = sorted_buckets.mapInArrow(
        partial(_find_spanning_edges, radius), f"node {node_type}, root {node_type}"
    )
    roots = connected_components(edges).selectExpr("node.fingerprint", "root")
    return distinct_df.join(roots, "fingerprint", "left").selectExpr(
        "fingerprint",
        "coalesce(root.first_id, first_id) AS component_id",
        "root IS NULL AS is_root",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash` and `fingerprint`, joined with the output of `find_components`.

    Texts are read once and never shuffled. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are all returned, in the same component. Empty input returns no rows.
    """
    fingerprints = checkpoint_and_release_shuffle(
        docs.select(
            *text_key_columns(),
            fingerprint(text_bytes(), shingle_words).alias("fingerprint"),
        )
    )
    return lookup_join(
        fingerprints, find_components(fingerprints, radius), ["fingerprint"]
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per group from `find_near_duplicate_groups`, choosing one with the smallest id."""
    key_col, keep_col, rank_col = (
        unique_column_name(docs, base_name) for base_name in ("key", "stays", "place")
    )
    groups = checkpoint_and_release_shuffle(
        find_near_duplicate_groups(docs, shingle_words, radius)
    )
    representatives = groups.filter("is_root AND doc_id <=> component_id").groupBy(
        "fingerprint"
    )
    representatives = representatives.agg(
        F.min(F.struct(*TEXT_KEY)).alias(key_col)
    ).select(key_col, F.lit(True).alias(keep_col))
    flagged_keys = (
        groups.groupBy(F.struct(*TEXT_KEY).alias(key_col))
        .count()
        .join(representatives, key_col, "left")
    )
    duplicate_keys = broadcast_if_small(
        flagged_keys.filter(f"{keep_col} IS NULL OR count > 1").drop("count"), F.lit(1)
    )
    join_condition = F.struct(*text_key_columns()) == F.col(key_col)
    deduplicated_df = docs.join(duplicate_keys, join_condition, "anti")
    if not duplicate_keys.filter(keep_col).count():
        return deduplicated_df
    # Some representatives share their key with other rows, so the anti join dropped every copy. Add one back per key.
    tied_df = docs.join(duplicate_keys.filter(keep_col), join_condition)
    return deduplicated_df.union(
        top_n_per_group(
            tied_df, [key_col], [F.struct("*").cast("string")], 1, rank_col
        ).drop(key_col, keep_col, rank_col)
    )
