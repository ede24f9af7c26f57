"""Revenue aggregations by hour, day, time zone and user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.amounts import total
from tillwright.functions.calendar import format_date, format_hour, local_date
from tillwright.operators.event_time import event_date, local_hour_index
from tillwright.operators.filters import is_event
from tillwright.operators.ordered import top_n_per_group
from tillwright.operators.projection import format_date_columns
from tillwright.operators.values import has_kind, sum_amount_for_kind


def compute_revenue_rollup(events: DataFrame) -> DataFrame:
    """Roll up events, distinct buyers, purchases, refunds and net revenue at each `level`: `hour`, `day` and `all`.

    Events are pre-aggregated to one row per hour and buyer, so only those rows are replicated for the three levels.
    """
    hour_index = F.col("hour_no")
    buyer_totals = events.groupBy(
        local_hour_index().alias("hour_no"),
        F.when(has_kind("purchase"), F.col("user_id")).alias("buyer"),
    ).agg(
        F.count("*").alias("events"),
        sum_amount_for_kind("purchase"),
        sum_amount_for_kind("refund"),
    )
    all_label = F.lit("all")
    levels = F.stack(
        F.lit(3),
        *(F.lit("hour"), format_date(hour_index), format_hour(hour_index)),
        *(F.lit("day"), format_date(hour_index), all_label),
        *(all_label, all_label, all_label),
    )
    keys = ("level", "event_date", "event_hour")
    default_total_row = events.sparkSession.range(1, numPartitions=1).select(
        *(all_label.alias(key) for key in keys)
    )
    return (
        buyer_totals.select("*", levels.alias(*keys))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("events"), F.lit(0)).alias("events"),
            F.count_distinct("buyer").alias("buyers"),
            total(F.col("purchase_total")).alias("purchase_total"),
            total(F.col("refund_total")).alias("refund_total"),
        )
        .withColumn("net", F.round(F.col("purchase_total") + F.col("refund_total"), 2))
    )


def compute_missed_revenue(events: DataFrame) -> DataFrame:
    """Summarize the daily purchases `counted` and `missed` by a report that filters on an exact `event` match."""
    is_exact_match = is_event("purchase")
    amount = F.col("amount_value")
    return format_date_columns(
        events.filter(has_kind("purchase"))
        .groupBy(event_date())
        .agg(
            F.count_if(is_exact_match).alias("counted"),
            total(amount, is_exact_match).alias("counted_total"),
            F.count_if(~is_exact_match).alias("missed"),
            total(amount, ~is_exact_match).alias("missed_total"),
        )
        .withColumn(
            "missed_share", F.expr("missed_total / (counted_total + missed_total)")
        )
    )


def rank_top_spenders(events: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top spenders with their rank as `place`. Totals are rounded to cents; user id breaks ties."""
    daily_spend = (
        events.filter(has_kind("purchase"))
        .groupBy(event_date(), "user_id")
        .agg(F.round(F.sum("amount_value"), 2).alias("purchase_total"))
    )
    top_spenders = top_n_per_group(
        daily_spend,
        ["event_date"],
        [F.desc("purchase_total"), "user_id"],
        top_n,
        "place",
    )
    return format_date_columns(
        top_spenders.select("event_date", "place", "user_id", "purchase_total")
    )


def summarize_date_shifts(events: DataFrame) -> DataFrame:
    """Aggregate events and revenue by wall-clock, UTC and Bangkok date. `shifted` is true if the dates differ."""
    instant = F.col("instant")
    return format_date_columns(
        events.groupBy(
            local_date(F.col("wall_clock"), "UTC").alias("wall_date"),
            local_date(instant, "UTC").alias("utc_date"),
            local_date(instant, "Asia/Bangkok").alias("bangkok_date"),
        )
        .agg(F.count("*").alias("events"), sum_amount_for_kind("purchase"))
        .withColumn(
            "shifted", F.expr("wall_date != utc_date OR utc_date != bangkok_date")
        )
    )


def compute_daily_totals_by_zone(events: DataFrame, zones: Sequence[str]) -> DataFrame:
    """Aggregate events, distinct users and revenue by local date in each time zone, accounting for daylight saving."""
    zones = list(dict.fromkeys(zones))
    stack_args = (
        arg
        for zone in zones
        for arg in (F.lit(zone), local_date(F.col("instant"), zone))
    )
    return format_date_columns(
        events.select(
            "*", F.stack(F.lit(len(zones)), *stack_args).alias("zone", "local_date")
        )
        .groupBy("zone", "local_date")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("user_id").alias("users"),
            sum_amount_for_kind("purchase"),
        )
    )
