"""Size-balanced sharding using a fixed number of virtual slots.

A record's slot is a hash of its text and never changes. A small, versioned shard map assigns each slot to a shard.
Rebalancing or changing the shard count only updates that map, and only the reassigned slots need to be copied.
"""

import heapq
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.literals import create_literal_df
from tillwright.llm.frames import text_or_empty
from tillwright.operators.ordered import with_position
from tillwright.storage import exists, list_partition_numbers, mark

# Capped because the shard map and the per-slot sizes are held in memory.
MAX_SLOTS = 1 << 16

_SHARD_MAP_SCHEMA = (
    "version int, shards int, owners array<int>, spread_texts array<long>"
)


@dataclass(frozen=True)
class ShardMap:
    """`owners[slot]` is the slot's shard. `spread_texts` holds the hashes of hot texts, which are salted by `doc_id`."""

    version: int
    shards: int
    owners: list[int]
    spread_texts: list[int]

    def moved_slots(self, previous: "ShardMap") -> list[int]:
        return [
            slot
            for slot, owners in enumerate(zip(self.owners, previous.owners))
            if owners[0] != owners[1]
        ]


def with_weights(docs: DataFrame) -> DataFrame:
    """Add the `size` (UTF-8 bytes plus 1) and `text_hash` columns used for sharding. Null text is treated as empty."""
    return docs.withColumns(
        {
            "size": F.octet_length(text_or_empty()).cast("long") + 1,
            "text_hash": F.xxhash64(text_or_empty()),
        }
    )


def _virtual_slot(slots: int, hot_text_hashes: list[int]) -> Column:
    text_hash = F.col("text_hash")
    return F.pmod(
        F.when(
            text_hash.isin(hot_text_hashes), F.xxhash64(text_hash, "doc_id")
        ).otherwise(text_hash),
        slots,
    ).cast("int")


def _find_hot_text_hashes(records: DataFrame, shards: int) -> list[int]:
    """Return the hashes of duplicated texts whose total size exceeds the mean shard size (always fewer than `shards`)."""
    total_size = records.agg(F.sum("size")).first()[0] or 0
    text_stats = records.groupBy("text_hash").agg(
        F.sum("size").alias("size"), F.count("*").alias("copies")
    )
    hot_texts = text_stats.filter(
        (F.col("size") > total_size // shards) & (F.col("copies") > 1)
    )
    return sorted(row.text_hash for row in hot_texts.collect())


def balance(
    owners: Sequence[int], slot_sizes: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Reassign slots until every shard is within `tolerance` of the mean size, or no single move improves the balance.

    Slots without a valid owner are assigned first, in descending size order, each to the least loaded shard.
    """
    owners, loads = list(owners), [0] * shards
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]

    def assign_slot(slot: int, shard: int) -> None:
        owners[slot] = shard
        slots_by_shard[shard].add(slot)
        loads[shard] += slot_sizes[slot]

    unassigned_slots = []
    for slot, owner in enumerate(owners):
        if not slot_sizes[slot]:
            # Empty slots cost nothing to move, and assigning them round-robin distributes future records evenly.
            owners[slot] = slot % shards
        elif 0 <= owner < shards:
            assign_slot(slot, owner)
        else:
            unassigned_slots.append(slot)
    load_heap = sorted(zip(loads, range(shards)))
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assign_slot(slot, shard := load_heap[0][1])
        heapq.heapreplace(load_heap, (loads[shard], shard))

    mean_load = sum(loads) / shards
    while max(max(loads) - mean_load, mean_load - min(loads)) > tolerance * mean_load:
        target, *sources = sorted(range(shards), key=loads.__getitem__)
        candidates_by_source = (
            [
                slot
                for slot in slots_by_shard[source]
                if slot_sizes[slot] < loads[source] - loads[target]
            ]
            for source in reversed(sources)
        )
        candidates = next(filter(None, candidates_by_source), None)
        if candidates is None:
            break
        source = owners[candidates[0]]
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(
            candidates, key=lambda slot: (abs(slot_sizes[slot] - ideal_size), slot)
        )
        slots_by_shard[source].remove(slot)
        loads[source] -= slot_sizes[slot]
        assign_slot(slot, target)
    return owners


def load_shard_map(
    spark: SparkSession, map_path: str, version: int | None = None
) -> ShardMap | None:
    """Load a committed version of the shard map, by default the latest. Return None if there is no such version."""
    for stored_version in reversed(list_partition_numbers(spark, map_path, "version")):
        version_path = f"{map_path}/version={stored_version}"
        if version in (None, stored_version) and exists(
            spark, f"{version_path}/_COMMITTED"
        ):
            return ShardMap(
                *spark.read.schema(_SHARD_MAP_SCHEMA).parquet(version_path).first()
            )
    return None


def plan_shards(
    records: DataFrame,
    map_path: str,
    shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> ShardMap:
    """Rebalance the map at `map_path` for `records` from `with_weights`, and commit a new version if it changed.

    The first version fixes the number of `slots`, which should be a few hundred times the shard count. Identical texts
    share a slot, unless their total size exceeded the mean shard size at that time: those are salted by `doc_id`. Empty
    input produces a round-robin assignment. Concurrent runs on the same path are not supported.
    """
    spark = records.sparkSession
    previous_map = load_shard_map(spark, map_path)
    slots = len(previous_map.owners) if previous_map else slots
    if not 0 < shards <= slots <= MAX_SLOTS:
        raise ValueError(
            f"There must be at least one shard, a slot for each, and at most {MAX_SLOTS} slots."
        )
    previous_map = previous_map or ShardMap(
        0, shards, [-1] * slots, _find_hot_text_hashes(records, shards)
    )
    slot_sizes = dict(
        records.groupBy(_virtual_slot(slots, previous_map.spread_texts))
        .agg(F.sum("size"))
        .collect()
    )
    owners = balance(
        previous_map.owners,
        [slot_sizes.get(slot, 0) for slot in range(slots)],
        shards,
        tolerance,
    )
    if (shards, owners) == (previous_map.shards, previous_map.owners):
        return previous_map
    version = max(list_partition_numbers(spark, map_path, "version"), default=0) + 1
    new_map = replace(previous_map, version=version, shards=shards, owners=owners)
    create_literal_df(spark, [astuple(new_map)], _SHARD_MAP_SCHEMA).write.parquet(
        f"{map_path}/version={version}"
    )
    mark(spark, f"{map_path}/version={version}/_COMMITTED")
    return new_map


def with_shard(records: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add `virtual_slot` and `shard` to records from `with_weights`, without a shuffle. Duplicate rows share a shard."""
    slotted_df = records.withColumn(
        "virtual_slot", _virtual_slot(len(shard_map.owners), shard_map.spread_texts)
    )
    return slotted_df.withColumn(
        "shard", F.expr(f"array({','.join(map(str, shard_map.owners))})[virtual_slot]")
    )


def build_shard_manifest(
    sharded_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a manifest of `with_shard` records, with `extra_columns` and a contiguous, 0-based `position` per shard."""
    entries = sharded_df.select(
        "doc_id", "size", "text_hash", "virtual_slot", "shard", *extra_columns
    )
    numbered_df = with_position(
        entries, ["shard"], ["virtual_slot", "doc_id", "text_hash"], "position"
    )
    return numbered_df.withColumn("position", F.col("position") - 1)


def write_shards(docs: DataFrame, shard_map: ShardMap, output_path: str) -> None:
    """Write the documents to new `shard=N` partitions, in manifest order. Large shards span multiple files."""
    sort_columns = ["shard", "virtual_slot", "doc_id", "text_hash"]
    sharded_df = with_shard(with_weights(docs), shard_map)
    sharded_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    ).write.partitionBy("shard").parquet(output_path)
