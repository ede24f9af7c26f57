"""Revenue and user reports over the clean events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import matching, revenue, users
from tillwright.operators.sessions import sessionize
from tillwright.queries.data import clean_shop_events

REPORTING_ZONES = ("Asia/Bangkok", "Asia/Kolkata", "America/New_York")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity, purchases, refunds and net revenue by hour, by day and overall."""
    return revenue.compute_revenue_rollup(clean_shop_events(spark, data_dir))


def missed_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue missed by reports that filter on an exact event name match."""
    return revenue.compute_missed_revenue(clean_shop_events(spark, data_dir))


def top_spenders_daily(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the top spenders for each day."""
    return revenue.rank_top_spenders(clean_shop_events(spark, data_dir), places)


def date_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the event counts and revenue that shift between the as-written, UTC and Bangkok dates."""
    return revenue.summarize_date_shifts(clean_shop_events(spark, data_dir))


def daily_totals_by_zone(
    spark: SparkSession, data_dir: str, zones: Sequence[str] = REPORTING_ZONES
) -> DataFrame:
    """Aggregate activity by local date in each reporting time zone."""
    return revenue.compute_daily_totals_by_zone(
        clean_shop_events(spark, data_dir), zones
    )


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per user."""
    return users.summarize_users(clean_shop_events(spark, data_dir))


def user_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's running net spend, flagging rows where refunds exceed purchases."""
    return users.compute_running_balance(clean_shop_events(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their duration and purchases."""
    return sessionize(clean_shop_events(spark, data_dir))


def view_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily user funnel from view to purchase to refund."""
    return users.compute_funnel(clean_shop_events(spark, data_dir))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its most likely original purchase."""
    return matching.match_refunds(clean_shop_events(spark, data_dir))


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and spend for users grouped into cohorts by their first active week."""
    return users.compute_weekly_cohorts(clean_shop_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and trailing seven-day active users and purchase totals."""
    return users.compute_rolling_activity(clean_shop_events(spark, data_dir))
