"""Operational diagnostics for the load jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import diagnostics
from tillwright.operators.dedupe import clean_events
from tillwright.operators.validation import with_error_code
from tillwright.plans.reports import validated_revenue
from tillwright.queries.data import (
    clean_shop_events,
    event_lines,
    event_resends,
    shop_events,
    table_path,
)
from tillwright.sinks.quarantine import read_quarantine
from tillwright.sources.jsonl import parse_lines
from tillwright.storage import new_scratch_dir


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue job and read back its quarantined lines with recomputed error codes."""
    output_dir = new_scratch_dir(spark, "revenue")
    validated_revenue(spark, table_path(spark, data_dir, "event_lines"), output_dir)
    return with_error_code(
        parse_lines(read_quarantine(spark, f"{output_dir}/quarantine"))
    ).select("line", "error_code")


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion outcomes for each file in the feed."""
    return diagnostics.summarize_ingestion_by_file(event_lines(spark, data_dir))


def reject_rates_by_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("channel", "build")
) -> DataFrame:
    """Compute the reject rate for each value of `keys`, by default sales channel and client build."""
    return diagnostics.compute_reject_rates_by_value(event_lines(spark, data_dir), keys)


def retry_delays(
    spark: SparkSession, data_dir: str, placeholder_ids: Sequence[str] = ("e0",)
) -> DataFrame:
    """Compute the delay between an event's first arrival and its duplicates, excluding placeholder IDs."""
    return diagnostics.compute_retry_delays(
        shop_events(spark, data_dir), placeholder_ids
    )


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a backfill from the resent events would retain, add and remove in each hour."""
    resends_df = clean_events(event_resends(spark, data_dir))
    return diagnostics.compute_reload_impact(
        clean_shop_events(spark, data_dir), resends_df
    )
