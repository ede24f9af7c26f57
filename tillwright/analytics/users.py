"""User behavior analytics: summaries, balances, funnels, cohorts and rolling activity.

The data is skewed: one user may account for a third of all events. Before any window partitioned by user, events are
pre-aggregated to one row per user and day or week, so the date range bounds the partition size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.calendar import DAY, WEEK, week_start
from tillwright.operators.event_time import event_date
from tillwright.operators.joins import match_next_event
from tillwright.operators.ordered import with_running_sum
from tillwright.operators.projection import format_date_columns
from tillwright.operators.values import count_of, has_kind, sum_amount_for_kind
from tillwright.storage import checkpoint


def summarize_users(events: DataFrame) -> DataFrame:
    """Summarize each user's first and last activity, active days, counts by kind, and purchase and refund totals."""
    return events.groupBy("user_id").agg(
        F.min("instant").alias("first_seen"),
        F.max("instant").alias("last_seen"),
        F.max_by("kind", F.struct("instant", "seq")).alias("last_kind"),
        F.count_distinct(event_date()).alias("active_days"),
        count_of("view"),
        count_of("purchase"),
        count_of("refund"),
        sum_amount_for_kind("purchase"),
        sum_amount_for_kind("refund"),
    )


def compute_running_balance(events: DataFrame) -> DataFrame:
    """Return each purchase and refund with the user's running net spend in event-time order, rounded to cents."""
    payments = events.filter(~has_kind("view")).selectExpr(
        "event_id", "user_id", "instant AS event_time", "amount_value AS amount", "seq"
    )
    return (
        with_running_sum(
            payments, ["user_id"], ["event_time", "seq"], F.col("amount"), "balance"
        )
        .withColumn("balance", F.round("balance", 2))
        .withColumn("overdrawn", F.col("balance") < 0)
        .drop("seq")
    )


def compute_funnel(
    events: DataFrame, purchase_window: timedelta = DAY, refund_window: timedelta = WEEK
) -> DataFrame:
    """Count the users at each step of the daily view, purchase and refund funnel.

    `purchase_window` starts at the user's first view of the day, and `refund_window` at the first matching purchase.
    Later steps may fall on later days.
    """
    events = checkpoint(events.select("user_id", "kind", "instant"))
    first_views = (
        events.filter(has_kind("view"))
        .groupBy("user_id", event_date())
        .agg(F.min("instant").alias("instant"))
    )
    first_purchases = match_next_event(
        first_views, events.filter(has_kind("purchase")), "user_id", purchase_window
    )
    first_refunds = match_next_event(
        first_purchases, events.filter(has_kind("refund")), "user_id", refund_window
    )
    steps = {
        "viewers": first_views,
        "buyers": first_purchases,
        "refunders": first_refunds,
    }
    viewers, buyers, refunders = (
        df.withColumnRenamed("instant", name) for name, df in steps.items()
    )
    return format_date_columns(
        viewers.unionByName(buyers, allowMissingColumns=True)
        .unionByName(refunders, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(*(F.count(name).alias(name) for name in steps))
        .withColumn("conversion", F.col("buyers") / F.col("viewers"))
    )


def compute_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention and spend per cohort, grouping users by the Monday of their first active week."""
    week = F.col("week")
    cohort_week = F.min(week).over(Window.partitionBy("user_id"))
    # Every user is active in their cohort's first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return format_date_columns(
        events.withColumn("event_date", event_date())
        .groupBy("user_id", week_start(F.col("event_date")).alias("week"))
        .agg(sum_amount_for_kind("purchase"))
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            (F.datediff(week, "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(
            F.count("*").alias("active_users"),
            F.sum("purchase_total").alias("purchase_total"),
        )
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_users",
            "retention",
            "purchase_total",
        )
    )


def compute_rolling_activity(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute daily active users, and exact users and revenue over the trailing `window_days`, for days with events.

    A user's active day counts toward the rolling user count only until their next active day. Each user is therefore
    counted once per window, which avoids a distinct count over every trailing window.
    """
    lag = F.col("lag")
    next_active_date = F.lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    days_to_next = F.datediff(next_active_date, "event_date")
    return format_date_columns(
        events.groupBy("user_id", event_date())
        .agg(sum_amount_for_kind("purchase"))
        .withColumn("stands_for", F.coalesce(days_to_next, F.lit(window_days)))
        .withColumn("lag", F.explode(F.lit(list(range(window_days)))))
        .groupBy(F.date_add("event_date", lag).alias("event_date"))
        .agg(
            F.count_if(lag == 0).alias("daily_users"),
            F.count_if(lag < F.col("stands_for")).alias("weekly_users"),
            F.sum("purchase_total").alias("weekly_purchase_total"),
        )
        .filter("daily_users > 0")
    )
