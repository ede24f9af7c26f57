"""Batch and incremental sessionization of user events.

A *span* summarizes a run of one user's events with no gap longer than the session gap. It has `user_id`,
`session_start`, `session_end` and the measures `events`, `purchases` and `purchase_total`. Sessions are built by
merging overlapping or nearby spans until no more can be merged.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.calendar import to_micros, micros_between, period_index
from tillwright.operators.values import count_of, sum_amount_for_kind

SESSION_GAP = timedelta(minutes=30)

_MEASURES = ("events", "purchases", "purchase_total")


def build_activity_spans(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Pre-aggregate clean events into one span per user and time bucket of length `gap`.

    Events in the same bucket always belong to the same session. With the default gap, this leaves at most 48 rows
    per user per day, which limits skew in downstream windows partitioned by user.
    """
    return (
        events.groupBy("user_id", period_index(F.col("instant"), gap).alias("period"))
        .agg(
            F.min("instant").alias("session_start"),
            F.max("instant").alias("session_end"),
            F.count("*").alias("events"),
            count_of("purchase"),
            sum_amount_for_kind("purchase"),
        )
        .drop("period")
    )


def merge_spans(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge spans that overlap or are at most `gap` apart into sessions, numbered per user as `session_no`."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(
        max_previous_end, F.col("session_start")
    ) <= to_micros(gap)
    return (
        spans.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("starts").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in _MEASURES),
        )
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group clean events into sessions with no maximum duration. Inactivity of exactly `gap` continues a session."""
    return merge_spans(build_activity_spans(events, gap), gap)
