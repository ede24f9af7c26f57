"""End-to-end jobs over the JSON Lines and CSV feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.extras import explode_extra_values
from tillwright.operators.values import with_parsed_values
from tillwright.plans import exports, intake, loads, reports
from tillwright.queries.data import table_path
from tillwright.sinks.quarantine import read_quarantine
from tillwright.sources.jsonl import parse_records
from tillwright.sources.parquet import read_table
from tillwright.storage import new_scratch_dir


def _event_lines_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "event_lines")


def job_validated_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per user from valid, deduplicated events and quarantine rejected records."""
    return reports.validated_revenue(
        spark, _event_lines_path(spark, data_dir), new_scratch_dir(spark, "revenue")
    )["revenue"]


def job_purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record counts and purchase amounts, overall and per user, after deduplicating by event ID."""
    return reports.purchase_report(spark, _event_lines_path(spark, data_dir))["metrics"]


def job_purchase_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated purchase total and the raw purchase record count per user."""
    return reports.purchase_activity(spark, _event_lines_path(spark, data_dir))[
        "metrics"
    ]


def job_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw counts, amounts and deduplicated counts per user and event type."""
    return reports.duplicate_audit(spark, _event_lines_path(spark, data_dir))[
        "by_user_event"
    ]


def job_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records by the wall-clock date, hour and minute of their timestamps."""
    return reports.minute_counts(spark, _event_lines_path(spark, data_dir))["minutes"]


def job_user_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count and total per user, matching on the normalized event type."""
    return reports.user_stats(spark, "purchase", _event_lines_path(spark, data_dir))[
        "users"
    ]


def job_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated events into the daily table and read it back."""
    output_dir = new_scratch_dir(spark, "daily")
    loads.daily_load(spark, _event_lines_path(spark, data_dir), output_dir)
    return _read_output_events(spark, output_dir, loads.DAILY_SCHEMA)


def job_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated events into a table partitioned by Bangkok date and hour, and read it back."""
    output_dir = new_scratch_dir(spark, "hourly")
    loads.hourly_load(spark, _event_lines_path(spark, data_dir), output_dir)
    return _read_output_events(spark, output_dir, loads.HOURLY_SCHEMA)


def job_route_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route records to the daily table or the date-partitioned quarantine, and return both, labeled by `side`."""
    output_dir = new_scratch_dir(spark, "routed")
    loads.route_by_date(spark, _event_lines_path(spark, data_dir), output_dir)
    valid_df = _read_output_events(spark, output_dir, loads.ROUTED_SCHEMA).select(
        F.lit("valid").alias("side"), "*"
    )
    rejects_df = with_parsed_values(
        parse_records(read_quarantine(spark, f"{output_dir}/quarantine", ["date"]))
    )
    invalid_df = rejects_df.select(
        F.lit("invalid").alias("side"), "date", *intake.loaded_fields()
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)


def job_clean_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated, type-coerced events to a table and read it back."""
    output_dir = new_scratch_dir(spark, "cleaned")
    exports.clean_and_profile(spark, _event_lines_path(spark, data_dir), output_dir)
    return _read_output_events(spark, output_dir, exports.CLEANED_SCHEMA)


def job_daily_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated, unvalidated events by wall-clock date and read them back."""
    output_dir = new_scratch_dir(spark, "export")
    exports.daily_export(spark, _event_lines_path(spark, data_dir), output_dir)
    return _read_output_events(spark, output_dir, exports.DAILY_EXPORT_SCHEMA)


def csv_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid, deduplicated events from the CSV feed into a daily table and read it back."""
    output_dir = new_scratch_dir(spark, "csv-daily")
    loads.csv_daily_load(spark, table_path(spark, data_dir, "csv_files"), output_dir)
    return _read_output_events(spark, output_dir, loads.CSV_DAILY_SCHEMA).withColumn(
        "file_id", F.col("file_id").cast("bigint")
    )


def load_typed_extras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extra keys and JSON types of valid, deduplicated events, read only from the loaded daily table."""
    output_dir = new_scratch_dir(spark, "typed")
    loads.typed_daily_load(spark, _event_lines_path(spark, data_dir), output_dir)
    return explode_extra_values(
        read_table(spark, f"{output_dir}/events", loads.TYPED_DAILY_SCHEMA)
    )


def load_basket_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the basket items of clean purchases into a table and read it back."""
    output_dir = new_scratch_dir(spark, "baskets")
    loads.basket_load(spark, _event_lines_path(spark, data_dir), output_dir)
    return read_table(spark, f"{output_dir}/items", loads.ITEMS_SCHEMA)


def _read_output_events(spark: SparkSession, output_dir: str, schema: str) -> DataFrame:
    return read_table(spark, f"{output_dir}/events", schema).drop("extra")
