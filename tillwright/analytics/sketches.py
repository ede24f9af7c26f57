"""Approximate queries using sketches and Bloom filters, for when exact results would need a full history scan."""

import math
import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.calendar import week_start
from tillwright.operators.event_time import event_date
from tillwright.operators.projection import format_date_columns
from tillwright.operators.values import has_kind

# 2^14 registers: at most 16 KB a day, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# A blocked Bloom filter. An id sets two bits in each of the four 64-bit words of one block. With 18 ids per block,
# which is under two bytes per id, the false positive rate is about 0.2%.
_BLOOM_WORD_COLUMNS = tuple(f"word_{i}" for i in range(4))
_IDS_PER_BLOCK = 18

# Caps the broadcast filter at 128 MB of bits. Beyond 75 million ids, the only effect is more false positives.
_MAX_BROADCAST_BLOCKS = 2**22


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return one row per day with an exact `events` count and a mergeable HyperLogLog `sketch` of its users."""
    sketch = F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K)
    return events.groupBy(event_date()).agg(
        F.count("*").alias("events"), sketch.alias("sketch")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into event counts and estimated distinct users per `day`, `week` (from Monday) and `all`."""
    date = F.col("event_date")
    all_label = F.lit("all")
    periods = F.stack(
        F.lit(3),
        *(F.lit("day"), date.cast("string")),
        *(F.lit("week"), week_start(date).cast("string")),
        *(all_label, all_label),
    )
    default_total_row = sketches.sparkSession.range(1, numPartitions=1).selectExpr(
        "'all' AS level", "'all' AS period"
    )
    # An unmerged sketch's estimate depends on update order. A union with itself makes it order-independent.
    user_estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        sketches.select("*", periods.alias("level", "period"))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("level", "period")
        .agg(F.sum("events").alias("events"), F.hll_union_agg("sketch").alias("sketch"))
        .select(
            "level",
            "period",
            F.coalesce("events", F.lit(0)).alias("events"),
            user_estimate.alias("users"),
        )
    )


def estimate_size_quantiles(
    events: DataFrame, quantiles: Mapping[str, float], accuracy: int = 2_000
) -> DataFrame:
    """Estimate named quantiles of absolute purchase and refund amounts per day.

    The relative rank error within each group is at most `1 / accuracy`.
    """
    estimates = F.percentile_approx(
        F.abs("amount_value"), list(quantiles.values()), accuracy
    )
    return format_date_columns(
        events.filter(~has_kind("view"))
        .groupBy(event_date(), "kind")
        .agg(F.count("*").alias("events"), estimates.alias("sizes"))
        .withColumns({name: F.col("sizes")[i] for i, name in enumerate(quantiles)})
        .drop("sizes")
    )


def find_heavy_hitters(event_log: DataFrame, min_share: float) -> DataFrame:
    """Find the users that account for at least `min_share` of the rows in a raw event log.

    The first pass keeps `2 / min_share` counters per task (the Misra-Gries summary), which has no false negatives.
    The second pass counts just those candidates, so their `estimated_rows` are in fact exact.
    """
    user_id = F.col("user_id")
    users = event_log.select(user_id).filter(user_id.isNotNull())
    (candidates,) = users.freqItems(["user_id"], min_share / 2).first()
    candidate_or_null = F.when(user_id.isin(candidates), user_id).alias("user_id")
    counts = users.groupBy(candidate_or_null).agg(F.count("*").alias("estimated_rows"))
    counts_array = F.collect_list(F.struct(*counts.columns)).alias("counts")
    return (
        counts.agg(counts_array, F.sum("estimated_rows").alias("total_rows"))
        .select(F.inline("counts"), "total_rows")
        .filter(
            user_id.isNotNull()
            & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
        )
    )


def _bloom_block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks).alias("block")


def _bloom_bit_mask(key: str, word: str) -> Column:
    key_hash = F.xxhash64(F.lit(word), key)
    one = F.lit(1).cast("bigint")
    # A shift uses only the lowest six bits of its distance.
    first_bit, second_bit = (
        F.call_function("shiftleft", one, F.shiftright(key_hash, offset).cast("int"))
        for offset in (32, 48)
    )
    return first_bit.bitwiseOR(second_bit)


def _build_bloom_blocks(ids: DataFrame, key: str, num_blocks: int) -> DataFrame:
    return ids.groupBy(_bloom_block_index(key, num_blocks)).agg(
        *(
            F.bit_or(_bloom_bit_mask(key, word)).alias(word)
            for word in _BLOOM_WORD_COLUMNS
        )
    )


def _all_bits_set(key: str) -> Column:
    return reduce(
        operator.and_,
        (
            F.bitwise_not(word).bitwiseAND(_bloom_bit_mask(key, word)) == 0
            for word in _BLOOM_WORD_COLUMNS
        ),
    )


def bloom_semi_join(
    df: DataFrame, lookup_keys: DataFrame, num_keys: int, key: str = "event_id"
) -> DataFrame:
    """Return the rows whose key is in `lookup_keys` (null-safe), plus a few false positives, without shuffling `df`."""
    num_blocks = min(num_keys // _IDS_PER_BLOCK + 1, _MAX_BROADCAST_BLOCKS)
    bloom_filter = F.broadcast(_build_bloom_blocks(lookup_keys, key, num_blocks))
    return df.join(
        bloom_filter,
        (_bloom_block_index(key, num_blocks) == F.col("block")) & _all_bits_set(key),
        "semi",
    )


def build_bloom_filter(event_log: DataFrame, key: str = "event_id") -> DataFrame:
    """Build a Bloom filter of the ids in a raw event log, as a table with one row per block.

    Unlike Spark's built-in Bloom filter it stays distributed, so it scales to any number of ids.
    """
    ids = event_log.select(key).filter(F.col(key).isNotNull())
    num_blocks = max(
        1, math.ceil(ids.agg(F.approx_count_distinct(key)).first()[0] / _IDS_PER_BLOCK)
    )
    return _build_bloom_blocks(ids, key, num_blocks).withColumn(
        "blocks", F.lit(num_blocks).cast("bigint")
    )


def probe_bloom_filter(
    batch: DataFrame, bloom_filter: DataFrame, key: str = "event_id"
) -> DataFrame:
    """Return each id in a batch with its count (`copies`) and `maybe_seen`. False means the id is definitely new."""
    first_row = bloom_filter.select("blocks").first()
    id_counts = (
        batch.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("copies"))
    )
    return (
        id_counts.select(
            "*", _bloom_block_index(key, first_row.blocks if first_row else 1)
        )
        .join(bloom_filter, "block", "left")
        .select(key, "copies", _all_bits_set(key).eqNullSafe(True).alias("maybe_seen"))
    )
