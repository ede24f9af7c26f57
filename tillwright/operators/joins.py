"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.calendar import to_micros, micros_between, period_index


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join a possibly skewed `df` to a `lookup_df` with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution splits the hot key
    across tasks, but only when both sides are read directly from a shuffle. A table just aggregated by the same
    keys would normally skip that shuffle; the null-safe comparison hashes differently and so forces one.
    """
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def match_next_event(
    anchors: DataFrame, events: DataFrame, join_key: str, tolerance: timedelta
) -> DataFrame:
    """Replace each anchor's `instant` with that of the first strictly later event with the same key, within `tolerance`.

    Unmatched anchors are dropped. Time is bucketed into periods of length `tolerance`, so an event joins only to
    anchors in its own period and the previous one. Each key should have few anchors per period, but may have any
    number of events.
    """
    group_columns = [name for name in anchors.columns if name != "instant"]
    period = period_index(F.col("instant"), tolerance)
    anchor_periods_df = anchors.withColumn(
        "period", F.explode(F.array(period, period + 1))
    ).withColumnRenamed("instant", "since")
    event_times_df = (
        events.select(join_key, "instant").distinct().withColumn("period", period)
    )
    return (
        lookup_join(event_times_df, anchor_periods_df, [join_key, "period"], "inner")
        .filter(
            micros_between(F.col("since"), F.col("instant")).between(
                1, to_micros(tolerance)
            )
        )
        .groupBy(*group_columns)
        .agg(F.min("instant").alias("instant"))
    )
