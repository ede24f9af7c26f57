"""Per-user tables maintained incrementally from a streaming event log.

Each micro-batch is pre-aggregated by user and then merged with the stored rows it affects. This avoids shuffling all
of a user's events to a single task, as a per-key stateful function would.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached
from tillwright.functions.calendar import WEEK, to_micros, micros_between, period_index
from tillwright.jobs import job
from tillwright.operators.filters import is_event
from tillwright.operators.joins import lookup_join
from tillwright.operators.sessions import SESSION_GAP, merge_spans, build_activity_spans
from tillwright.operators.validation import (
    is_valid,
    filter_usable_events,
    with_error_code,
)
from tillwright.operators.values import has_kind
from tillwright.sinks.parquet import replace_table
from tillwright.sinks.upsert import VersionedUpsertTable, hash_bucket
from tillwright.streaming.feeds import event_stream
from tillwright.streaming.first_arrivals import for_each_deduplicated_batch
from tillwright.streaming.runner import run_streams

_SESSION_KEY = ["user_id", "session_start", "session_end"]
_PURCHASES_SCHEMA = "user_id string, week bigint, earliest timestamp, latest timestamp"


def get_user_revenue_table(output_path: str) -> VersionedUpsertTable:
    """Return the output table of `user_revenue_stream`."""
    schema = "user_id string, purchases bigint, purchase_total double, last_seq bigint"
    return VersionedUpsertTable(
        f"{output_path}/revenue", schema, ["user_id"], hash_bucket("user_id")
    )


def get_live_sessions_table(output_path: str) -> VersionedUpsertTable:
    """Return the output table of `sessions_stream`.

    The key includes both the session start and end, so a batch only needs to read recent sessions.
    """
    schema = (
        "user_id string, session_start timestamp, session_end timestamp, "
        "events bigint, purchases bigint, purchase_total double"
    )
    return VersionedUpsertTable(f"{output_path}/sessions", schema, _SESSION_KEY)


def get_unmatched_refunds_table(output_path: str) -> VersionedUpsertTable:
    """Return the output table of `unmatched_refunds_stream`, partitioned by each refund's `week` index."""
    schema = "event_id string, user_id string, amount double, event_time timestamp, week bigint"
    return VersionedUpsertTable(
        f"{output_path}/refunds", schema, ["event_id", "user_id", "week"], F.col("week")
    )


def _aggregate_by_user(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user_id").agg(
        F.sum("purchases").alias("purchases"),
        F.sum("purchase_total").alias("purchase_total"),
        F.max("last_seq").alias("last_seq"),
    )


@job
def user_revenue_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Maintain per-user revenue totals from deduplicated, valid events whose `event` is exactly `purchase`."""
    table = get_user_revenue_table(output_path)

    def upsert_revenue(deduped_df: DataFrame, batch_id: int) -> None:
        purchases_df = with_error_code(deduped_df.filter(is_event("purchase"))).filter(
            is_valid()
        )
        revenue_df = purchases_df.selectExpr(
            "user_id",
            "1 AS purchases",
            "amount_value AS purchase_total",
            "seq AS last_seq",
        )
        with cached(_aggregate_by_user(revenue_df)) as batch_totals_df:
            table.apply(
                batch_id,
                _aggregate_by_user(
                    table.read_keys(batch_totals_df).unionByName(batch_totals_df)
                ),
            )

    writer = for_each_deduplicated_batch(
        event_stream(spark, input_path, max_batch_bytes),
        upsert_revenue,
        done=table.has_version,
    )
    run_streams({"revenue": writer}, state_path, every_seconds)


def _compute_session_changes(stored_df: DataFrame, events: DataFrame) -> DataFrame:
    """Return upserts for the sessions that `events` create, extend or merge, and tombstones for those they replace."""
    min_micros, max_micros = events.agg(
        F.min(F.unix_micros("instant")), F.max(F.unix_micros("instant"))
    ).first()
    gap_micros = to_micros(SESSION_GAP)
    is_within_gap = (
        F.col("session_end") >= F.timestamp_micros(F.lit(min_micros) - gap_micros)
    ) & (F.col("session_start") <= F.timestamp_micros(F.lit(max_micros) + gap_micros))
    existing_df = stored_df.filter(is_within_gap)
    merged_df = merge_spans(
        build_activity_spans(events).unionByName(existing_df)
    ).select(*existing_df.columns)
    # A session left unchanged by the merge appears on both sides of the union and does not need to be rewritten.
    combined_df = merged_df.withColumn("withdrawn", F.lit(False)).unionByName(
        existing_df.withColumn("withdrawn", F.lit(True))
    )
    value_struct = F.struct(
        *(name for name in combined_df.columns if name not in _SESSION_KEY)
    )
    return (
        combined_df.groupBy(*_SESSION_KEY)
        .agg(
            F.min_by(value_struct, "withdrawn").alias("row"),
            F.expr("count(*) = 1 OR min(events) != max(events) AS changed"),
        )
        .filter("changed")
        .select(*_SESSION_KEY, "row.*")
    )


@job
def sessions_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    max_skew_minutes: float = 120,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Sessionize clean events that may arrive out of order. An event between two sessions may merge them.

    Events whose event time is more than `max_skew_minutes` before or after their arrival time are quarantined in
    `set_aside/`.
    """
    table = get_live_sessions_table(output_path)
    skew_micros = F.abs(micros_between(F.col("instant"), F.col("received_at")))
    is_within_max_skew = skew_micros <= to_micros(timedelta(minutes=max_skew_minutes))

    def upsert_sessions(deduped_df: DataFrame, batch_id: int) -> None:
        with cached(
            filter_usable_events(deduped_df).select(
                *deduped_df.columns, "kind", "amount_value", "instant"
            )
        ) as events_df:
            replace_table(
                events_df.filter(~is_within_max_skew).select(*deduped_df.columns),
                f"{output_path}/set_aside/batch={batch_id}",
            )
            table.apply(
                batch_id,
                _compute_session_changes(
                    table.read(deduped_df.sparkSession),
                    events_df.filter(is_within_max_skew),
                ),
            )

    writer = for_each_deduplicated_batch(
        event_stream(spark, input_path, max_batch_bytes),
        upsert_sessions,
        done=table.has_version,
    )
    run_streams({"sessions": writer}, state_path, every_seconds)


def _week_number_column() -> Column:
    return period_index(F.col("event_time"), WEEK).alias("week")


def _compute_weekly_purchase_bounds(
    bounds_table: VersionedUpsertTable, payments_df: DataFrame
) -> DataFrame:
    """Return the `earliest` and `latest` purchase times so far for each user and week relevant to `payments_df`."""
    lookup_weeks = F.when(
        has_kind("refund"), F.array(_week_number_column(), _week_number_column() - 1)
    ).otherwise(F.array(_week_number_column()))
    event_time = F.col("event_time")
    return (
        bounds_table.read_keys(
            payments_df.select(
                "user_id", F.explode(lookup_weeks).alias("week")
            ).distinct()
        )
        .union(
            payments_df.filter(has_kind("purchase")).select(
                "user_id", _week_number_column(), event_time, event_time
            )
        )
        .groupBy("user_id", "week")
        .agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))
    )


def _with_prior_purchase_flag(
    refunds: DataFrame, weekly_bounds_df: DataFrame
) -> DataFrame:
    """Add a `covered` column indicating whether the user made a purchase in the seven days up to each refund.

    The lookback window overlaps two weekly buckets, so only the earliest purchase in the refund's week and the
    latest purchase in the previous week need to be checked.
    """
    lookup_df = (
        weekly_bounds_df.selectExpr(
            "user_id",
            "stack(2, week, earliest, NULL, week + 1, NULL, latest) AS (week, own, prior)",
        )
        .groupBy("user_id", "week")
        .agg(F.min("own").alias("own"), F.max("prior").alias("prior"))
    )
    event_time = F.col("event_time")
    has_prior_purchase = (
        (F.col("own") <= event_time)
        | (micros_between(F.col("prior"), event_time) <= to_micros(WEEK))
    ).eqNullSafe(True)
    joined_df = lookup_join(refunds, lookup_df, ["user_id", "week"])
    return joined_df.select(*refunds.columns, has_prior_purchase.alias("covered"))


def _compute_unmatched_refund_changes(
    new_df: DataFrame, stored_df: DataFrame, weekly_bounds_df: DataFrame
) -> DataFrame:
    """Return upserts for new refunds with no matching purchase, and tombstones for stored refunds that now have one."""
    refunds_df = new_df.withColumn("withdrawn", F.lit(False)).unionByName(
        stored_df.withColumn("withdrawn", F.lit(True))
    )
    return (
        _with_prior_purchase_flag(refunds_df, weekly_bounds_df)
        .filter("withdrawn = covered")
        .drop("covered")
    )


@job
def unmatched_refunds_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Maintain a table of clean refunds with no purchase by the same user in the preceding seven days.

    A refund is deleted from the table if a matching purchase arrives late.
    """
    table = get_unmatched_refunds_table(output_path)
    bounds_table = VersionedUpsertTable(
        f"{state_path}/purchases", _PURCHASES_SCHEMA, ["user_id", "week"], F.col("week")
    )

    def upsert_refunds(deduped_df: DataFrame, batch_id: int) -> None:
        select_exprs = (
            "event_id",
            "user_id",
            "amount_value AS amount",
            "instant AS event_time",
            "kind",
        )
        payments_df = (
            filter_usable_events(deduped_df)
            .filter(~has_kind("view"))
            .selectExpr(*select_exprs)
        )
        with cached(payments_df), cached(
            _compute_weekly_purchase_bounds(bounds_table, payments_df)
        ) as weekly_bounds_df:
            bounds_table.apply(batch_id, weekly_bounds_df)
            refunds_df = (
                payments_df.filter(has_kind("refund"))
                .select("*", _week_number_column())
                .drop("kind")
            )
            affected_keys_df = weekly_bounds_df.selectExpr(
                "user_id", "explode(array(week, week + 1)) AS week"
            )
            table.apply(
                batch_id,
                _compute_unmatched_refund_changes(
                    refunds_df,
                    table.read_keys(affected_keys_df, ["user_id", "week"]),
                    weekly_bounds_df,
                ),
            )

    writer = for_each_deduplicated_batch(
        event_stream(spark, input_path, max_batch_bytes),
        upsert_refunds,
        done=table.has_version,
    )
    run_streams({"refunds": writer}, state_path, every_seconds)
