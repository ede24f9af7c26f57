"""Queries that read, convert and export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.events import FIELDS
from tillwright.operators.dedupe import flag_first
from tillwright.operators.profiling import count_non_nulls
from tillwright.plans import exports
from tillwright.queries.data import event_lines, table_path
from tillwright.sources.csv import read_csv
from tillwright.sources.inference import describe_drift
from tillwright.sources.jsonl import inspect_lines, read_jsonl_table
from tillwright.sources.parquet import read_date_partition
from tillwright.storage import new_scratch_dir


def scan_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's fields, its missing and extra keys, and whether it is malformed."""
    return inspect_lines(event_lines(spark, data_dir))


def infer_jsonl_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the JSON-lines feed's schema from all records, write them to Parquet, and return the columns and types."""
    input_path = table_path(spark, data_dir, "event_lines")
    return exports.jsonl_to_parquet(
        spark, input_path, new_scratch_dir(spark, "inferred")
    )["keys"]


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when keys are added, removed or change type across the feed's files."""
    return describe_drift(event_lines(spark, data_dir))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event fields and `note` from every CSV record, parsing each file with its own header."""
    return read_csv(spark, table_path(spark, data_dir, "csv_files"), [*FIELDS, "note"])


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export selected fields of every record to CSV and read them back."""
    columns = ["ts", "event_id", "user_id", "event", "amount", "note", "store"]
    output_path = new_scratch_dir(spark, "csv")
    exports.export_csv(
        spark, table_path(spark, data_dir, "event_lines"), output_path, columns
    )
    return read_csv(spark, output_path, columns).select(*columns)


def export_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event log to JSON lines and read it back."""
    output_path = new_scratch_dir(spark, "jsonl")
    exports.export_jsonl(spark, table_path(spark, data_dir, "shop_events"), output_path)
    return read_jsonl_table(spark, output_path, exports.JSONL_SCHEMA)


def append_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two deliveries to a JSON-lines dataset and read it back, flagging the first occurrence of each id."""
    output_path = new_scratch_dir(spark, "deliveries")
    for table in ("shop_events", "event_resends"):
        exports.append_jsonl(spark, table_path(spark, data_dir, table), output_path)
    dataset = read_jsonl_table(
        spark, output_path, f"{exports.JSONL_SCHEMA}, delivery int"
    )
    return flag_first(
        dataset.select("delivery", "seq", *FIELDS), order=["delivery", "seq"]
    )


def jsonl_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the feed to a Parquet table with one column per key and return each column's non-null count."""
    output_path = new_scratch_dir(spark, "parquet")
    report = exports.jsonl_to_parquet(
        spark, table_path(spark, data_dir, "event_lines"), output_path
    )
    return count_non_nulls(
        spark.read.parquet(f"{output_path}/events")
        if report["columns"]
        else spark.range(0).select()
    )


def slice_by_date(
    spark: SparkSession, data_dir: str, date: str = "2026-03-01"
) -> DataFrame:
    """Write the event log partitioned by date and read back one partition without scanning the others."""
    output_path = new_scratch_dir(spark, "dated-log")
    exports.store_log_by_date(
        spark, table_path(spark, data_dir, "shop_events"), output_path
    )
    return (
        read_date_partition(spark, output_path, exports.DATED_LOG_SCHEMA, date)
        .filter(F.col("event_date") == date)
        .select("seq", *FIELDS, "event_date")
    )
