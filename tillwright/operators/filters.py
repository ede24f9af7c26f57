"""Filter rows by event type, arbitrary condition or input position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.text import normalize_event_type
from tillwright.operators.values import with_parsed_values


def is_event(event_type: str) -> Column:
    """Return whether `event` equals `event_type`. The match is case- and whitespace-sensitive; null never matches."""
    return F.col("event").eqNullSafe(event_type)


def is_kind(event_type: str) -> Column:
    """Return whether the trimmed, lowercased `event` equals the lowercased `event_type`. Never null."""
    return normalize_event_type(F.col("event")).eqNullSafe(event_type.lower())


def filter_events(events: DataFrame, condition: Column | str) -> DataFrame:
    """Return the rows matching `condition`, unchanged. The condition may reference `with_parsed_values` columns."""
    return with_parsed_values(events).filter(condition).select(*events.columns)


def select_event(
    events: DataFrame, event_type: str, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` where `event` equals `event_type`. The filter and projection are pushed down to the scan."""
    return events.filter(is_event(event_type)).select(*columns)


def first_rows(df: DataFrame, count: int, order_by: str = "seq") -> DataFrame:
    """Return the first `count` rows in input order. Each task keeps only `count` rows, avoiding a full sort."""
    return df.orderBy(order_by).limit(count)


def last_rows(df: DataFrame, count: int, order_by: str = "seq") -> DataFrame:
    """Return the last `count` rows, preserving input order."""
    return df.orderBy(F.desc(order_by)).limit(count).orderBy(order_by)


def preview(df: DataFrame, head: int, tail: int, order_by: str = "seq") -> DataFrame:
    """Return the first and last rows, labeled with `side` (`head` or `tail`) and a 1-based `position` per side."""
    head_df = first_rows(df, head, order_by).withColumn("side", F.lit("head"))
    tail_df = last_rows(df, tail, order_by).withColumn("side", F.lit("tail"))
    position = F.row_number().over(Window.partitionBy("side").orderBy(order_by))
    return head_df.unionByName(tail_df).select(
        "side", position.alias("position"), *df.columns
    )
