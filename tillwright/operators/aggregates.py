"""Counts and totals over raw events. All of them use map-side partial aggregation before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.amounts import total
from tillwright.functions.text import named
from tillwright.literals import create_literal_df
from tillwright.operators.dedupe import keep_first
from tillwright.operators.event_time import minute_columns, wall_clock_minute_index
from tillwright.operators.filters import is_kind
from tillwright.operators.values import (
    get_number_or_default,
    with_parsed_timestamp,
    ensure_outline_column,
)


def aggregate_group_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str = "amount",
    where: Column | str | None = None,
) -> DataFrame:
    """Return the `records` count and the `total` of an unparsed column for each group with a matching row.

    Null keys form their own group. Unparseable values count as 0, and NaN propagates to the total. With no grouping
    columns, the result has exactly one row.
    """
    df = ensure_outline_column(df if where is None else df.filter(where))
    return df.groupBy(*map(named, group_cols)).agg(
        F.count("*").alias("records"),
        total(get_number_or_default(value_col)).alias("total"),
    )


def kind_stats_by_user(events: DataFrame, kind: str) -> DataFrame:
    """Return each user's `<kind>_count` and `<kind>_total` for events whose normalized type is `kind`.

    Deduplication runs after the filter, so an earlier event of another kind cannot mask a matching one. Rows with a
    null user ID are excluded, rows with a null event ID are not counted, and NaN amounts are skipped.
    """
    deduped_df = keep_first(
        ensure_outline_column(events)
        .filter(is_kind(kind))
        .withColumn("value", get_number_or_default("amount"))
    )
    return (
        deduped_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("event_id").alias(f"{kind.lower()}_count"),
            total(F.col("value"), ~F.isnan("value")).alias(f"{kind.lower()}_total"),
        )
    )


def count_per_minute(events: DataFrame) -> DataFrame:
    """Count `records` per wall-clock minute. Rows with an unparseable `ts` are grouped under a null minute."""
    counts = (
        with_parsed_timestamp(events)
        .groupBy(wall_clock_minute_index().alias("minute_no"))
        .agg(F.count("*").alias("records"))
    )
    return counts.select(*minute_columns(F.col("minute_no")), "records")


def distinct_values(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Return one row per `field` and distinct `value`, including null, in a single pass."""
    stack_args = (
        arg
        for name, value in fields.items()
        for arg in (F.lit(name), value.cast("string"))
    )
    return df.select(
        F.stack(F.lit(len(fields)), *stack_args).alias("field", "value")
    ).distinct()


def fill_missing_groups(
    totals: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Return exactly one row of `totals` for each of the key's `values`, filling missing groups with zeros."""
    expected_keys = create_literal_df(
        totals.sparkSession, zip(values), totals.select(key).schema
    )
    measures = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in totals.columns
        if name != key
    )
    matched_df = totals.filter(F.col(key).isin(*values))
    return (
        matched_df.unionByName(expected_keys, allowMissingColumns=True)
        .groupBy(key)
        .agg(*measures)
    )
