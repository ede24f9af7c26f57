"""Deduplication and duplicate-key diagnostics.

"First" always means first in input order, which `dropDuplicates` does not guarantee. Keys are compared exactly, and
null keys form one group. The ordering columns must uniquely identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.events import FIELDS
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import with_position
from tillwright.operators.validation import (
    is_valid,
    filter_usable_events,
    with_error_code,
)

_CONTENT_FIELDS = tuple(field for field in FIELDS if field != "event_id")


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("event_id",),
    order: Sequence[str | Column] = ("seq",),
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row for each key.

    Spark also applies the window group limit before the shuffle, so each task emits only one row for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_first_with_count(
    df: DataFrame, keys: Sequence[str] = ("event_id",), order: str = "seq"
) -> DataFrame:
    """Deduplicate like `keep_first` and add each key's row count as `copies`, in a single shuffle."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    first_rows = df.groupBy(*keys).agg(
        F.min_by(non_key_struct, order).alias("_first"), F.count("*").alias("copies")
    )
    return first_rows.select(*keys, "_first.*", "copies")


def clean_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and keep the valid ones with a finite amount, adding the `with_parsed_values` columns.

    Deduplication runs before validation, so a later duplicate never replaces an invalid first occurrence.
    """
    return filter_usable_events(keep_first(events))


def flag_first(
    df: DataFrame, key: str = "event_id", order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add `is_first` without dropping rows. Joins on the unique `order` columns, so a hot key cannot cause skew."""
    first_rows = (
        df.groupBy(key)
        .agg(F.min(F.struct(*order)).alias("first"))
        .selectExpr("first.*", "true AS is_first")
    )
    return df.join(first_rows, list(order), "left").select(
        *df.columns, F.col("is_first").isNotNull().alias("is_first")
    )


def find_duplicate_keys(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Return the keys that occur more than once, with their row count as `copies`."""
    return df.groupBy(key).agg(F.count("*").alias("copies")).filter("copies > 1")


def count_duplicate_versions(
    df: DataFrame, key: str = "event_id", content_cols: Sequence[str] = _CONTENT_FIELDS
) -> DataFrame:
    """Like `find_duplicate_keys`, but also count distinct content `versions`. One version indicates plain retries."""
    return (
        df.groupBy(key, *content_cols)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter("copies > 1")
    )


def find_duplicate_rows(
    df: DataFrame, key: str = "event_id", order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence, with a 1-based `copy_no`."""
    return with_position(
        lookup_join(df, find_duplicate_keys(df, key), [key], "semi"),
        [key],
        order,
        "copy_no",
    )


def find_dropped_duplicates(events: DataFrame) -> DataFrame:
    """Return the events that `keep_first` drops, each with the `kept_seq` of the retained row.

    `identical` is true when both rows have the same raw content. `hidden_valid` is true when the dropped row is valid
    and the retained row is not, meaning the event is lost. Only rows with duplicate IDs are validated.
    """
    events = events.select("seq", *FIELDS)
    retained_df = with_error_code(
        keep_first_with_count(events).filter("copies > 1")
    ).select(
        "event_id",
        F.col("seq").alias("kept_seq"),
        F.struct(*_CONTENT_FIELDS).alias("kept_content"),
        is_valid().alias("kept_valid"),
    )
    dropped_df = lookup_join(events, retained_df, ["event_id"], "inner").filter(
        "seq != kept_seq"
    )
    return with_error_code(dropped_df).select(
        "seq",
        "event_id",
        "kept_seq",
        F.struct(*_CONTENT_FIELDS).eqNullSafe(F.col("kept_content")).alias("identical"),
        (is_valid() & ~F.col("kept_valid")).alias("hidden_valid"),
    )


def compare_dedupe_totals(
    df: DataFrame, group_cols: Sequence[str], value: Column, key: str = "event_id"
) -> DataFrame:
    """Return each group's `rows_before`, `total_before`, `rows_after` and `total_after` deduplication.

    One grouping set finds the first occurrence of each key and the other aggregates the groups, so the input is read
    and parsed only once.
    """
    is_key_level = F.col("of_key")
    grouped_df = (
        df.select(key, "seq", *group_cols, value.alias("value"))
        .groupingSets([[key], list(group_cols)], key, *group_cols)
        .agg(
            (F.grouping(key) == 0).alias("of_key"),
            F.min_by(F.struct(*group_cols, "value"), "seq").alias("first"),
            F.count("*").alias("rows"),
            F.sum("value").alias("total"),
        )
    )
    return (
        grouped_df.select(is_key_level, "first.*", "rows", "total")
        .groupBy(*group_cols)
        .agg(
            F.sum(F.when(~is_key_level, F.col("rows"))).alias("rows_before"),
            F.sum(F.when(~is_key_level, F.col("total"))).alias("total_before"),
            F.count_if(is_key_level).alias("rows_after"),
            F.sum(F.when(is_key_level, F.col("value")).otherwise(0.0)).alias(
                "total_after"
            ),
        )
    )
