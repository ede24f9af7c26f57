"""Skew-tolerant running sums, row numbers and previous values over ordered groups.

A standard window sends a whole group to one task, and a single user or event ID can account for a third of a feed.
These operators range-partition by the group keys *and* sort order, which gives balanced partitions regardless of
skew, then run the window within each partition. Only the first and last group of a partition can span a boundary,
so at most two rows of state per partition are carried over, regardless of input size.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.actions import cached
from tillwright.operators.joins import lookup_join
from tillwright.storage import checkpoint

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    agg_func: Callable[[Column], Column],
    frame_end: int,
) -> DataFrame:
    """Compute a cumulative aggregate of `value` for each group from per-partition partial aggregates.

    Adds `_within` (the current partition, up to row offset `frame_end`), `_before` (earlier partitions, null if there
    are none) and `_whole` (the entire group). Range boundaries are sampled, so the partitioned data is checkpointed
    to ensure that both downstream consumers see the same partitions.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    partial_aggs = {
        "_within": agg_func(value).over(local_window.rowsBetween(_START, frame_end)),
        "_piece": agg_func(value).over(local_window.rowsBetween(_START, _END)),
    }
    # Cache the input so that sampling the range boundaries does not compute it twice.
    with cached(rows):
        partitioned_df = rows.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
        partial_df = checkpoint(partitioned_df.withColumns(partial_aggs))
    group_summary = F.struct(*keys, "_piece")
    cross_partition_window = Window.partitionBy(*keys).orderBy("_slice")
    carryover_df = (
        partial_df.groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_summary), F.max(group_summary))).alias(
                "outer_groups"
            )
        )
        .select("_slice", F.inline("outer_groups"))
        .select(
            "_slice",
            *keys,
            agg_func(F.col("_piece"))
            .over(cross_partition_window.rowsBetween(_START, -1))
            .alias("_before"),
            agg_func(F.col("_piece"))
            .over(cross_partition_window.rowsBetween(_START, _END))
            .alias("_whole"),
        )
    )
    return lookup_join(
        partial_df, F.broadcast(carryover_df), ["_slice", *keys]
    ).withColumn("_whole", F.coalesce("_whole", "_piece"))


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    name: str,
    total_name: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of `value` and, optionally, the group total. `value` must not be null."""
    new_columns = [(F.col("_within") + F.coalesce("_before", F.lit(0))).alias(name)]
    if total_name:
        new_columns.append(F.col("_whole").alias(total_name))
    return _prefix_scan(rows, keys, order, value, F.sum, Window.currentRow).select(
        *rows.columns, *new_columns
    )


def with_position(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    name: str,
    size_name: str | None = None,
) -> DataFrame:
    """Add the 1-based row number within each group and, optionally, the group size."""
    return with_running_sum(rows, keys, order, F.lit(1), name, size_name)


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows of the group.

    Equivalent to `lag` if `value` is never null, and to an as-of join if only some rows have a value.
    """
    scanned_df = _prefix_scan(
        rows, keys, order, value, lambda column: F.last(column, ignorenulls=True), -1
    )
    return scanned_df.select(
        *rows.columns, F.coalesce("_within", "_before").alias(name)
    )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    size: int,
    name: str,
) -> DataFrame:
    """Keep the first `size` rows of each group and add their 1-based row number.

    Up to `windowGroupLimitThreshold`, Spark applies the limit in each task before the shuffle, so large groups are
    never shuffled in full.
    """
    if size <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_position(rows, keys, order, name)
    return ranked_df.filter(F.col(name) <= size).withColumn(
        name, F.col(name).cast("int")
    )
