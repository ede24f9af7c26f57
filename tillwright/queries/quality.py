"""Data quality queries for validation, cleaning and profiling."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.events import FIELDS
from tillwright.operators import cleaning, validation
from tillwright.operators.dedupe import keep_first
from tillwright.operators.profiling import profile_coercion
from tillwright.plans import gates
from tillwright.queries.data import event_lines, shop_events, table_path
from tillwright.sources.jsonl import parse_records
from tillwright.storage import new_scratch_dir


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validation result, including the first rule it fails."""
    results_df = validation.with_validation_result(
        parse_records(event_lines(spark, data_dir))
    )
    return results_df.select("seq", "ok", "error_code", "error_type", "message")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events and rejects per error code after deduplication."""
    return validation.count_by_error_code(keep_first(shop_events(spark, data_dir)))


def audit_all_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rule violations for each invalid row, not just the first."""
    return validation.audit_rules(shop_events(spark, data_dir)).drop(
        "received_at", *FIELDS
    )


def sample_rejects(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of invalid rows per error code for manual review."""
    return validation.sample_by_error_code(shop_events(spark, data_dir), size, seed)


def quality_gate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reject rate, quality gate result and published row count for each arrival date."""
    return gates.gate_by_day(
        spark,
        table_path(spark, data_dir, "shop_events"),
        new_scratch_dir(spark, "gate"),
    )["days"]


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce amounts to numbers, defaulting unparseable values to 0."""
    return cleaning.with_clean_amounts(
        shop_events(spark, data_dir).select("seq", "amount")
    )


def normalize_events_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row without applying defaults, and report any failure that blocks publishing the table."""
    output_dir = new_scratch_dir(spark, "normalized")
    report = gates.publish_normalized(
        spark, table_path(spark, data_dir, "shop_events"), output_dir
    )
    return report["rows"].select("seq", "failure", "event", "amount")


def flag_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's normalized event type and whether it is a purchase."""
    return cleaning.flag_kind(
        shop_events(spark, data_dir).select("seq", "event"), "purchase"
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event log's size and each field's type and null count before and after coercion."""
    return profile_coercion(shop_events(spark, data_dir))
