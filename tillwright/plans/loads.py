"""Jobs that load raw files into validated Parquet tables.

Each job writes its table to `events/` under the output path and overwrites only the partitions present in its input,
so table writes are idempotent. With `strict`, a malformed line fails the job before anything is written.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.events import BUSINESS_ZONE, FIELDS
from tillwright.functions.amounts import is_finite
from tillwright.functions.records import EXTRA_COLUMN
from tillwright.functions.timestamps import extract_valid_date
from tillwright.jobs import Report, job
from tillwright.operators.dedupe import keep_first_with_count
from tillwright.operators.event_time import (
    hourly_time_columns,
    event_date,
    local_hour_index,
)
from tillwright.operators.extras import (
    TYPED_EXTRA_TYPE,
    explode_basket_items,
    with_typed_extra,
)
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.operators.values import has_kind
from tillwright.plans import intake
from tillwright.plans.intake import LOADED_SCHEMA
from tillwright.sinks.parquet import replace_partitions
from tillwright.sinks.quarantine import append_lines, to_json_line, replace_lines
from tillwright.sources.csv import read_csv
from tillwright.sources.jsonl import parse_whole_lines
from tillwright.sources.lines import read_lines

DAILY_SCHEMA = f"date string, {LOADED_SCHEMA}"
TYPED_DAILY_SCHEMA = DAILY_SCHEMA.replace("map<string, string>", TYPED_EXTRA_TYPE)
ITEMS_SCHEMA = "event_id string, item_no int, user_id string, event_date string, sku string, qty bigint"
ROUTED_SCHEMA = f"date string, ingest_date date, {LOADED_SCHEMA}"
HOURLY_SCHEMA = f"{LOADED_SCHEMA}, event_dt_utc string, event_date string, event_hour string, date string, hour string"
CSV_DAILY_SCHEMA = "date string, file_id string, event_id string, user_id string, event string, amount double, ts string"


def _replace_rejects(validated_df: DataFrame, counts: Report, output_path: str) -> None:
    if counts["invalid"]:
        replace_lines(
            intake.select_rejected_rows(validated_df), f"{output_path}/rejects"
        )


def _load_by_date(
    deduped_df: DataFrame,
    output_df: DataFrame,
    output_path: str,
    table: str,
    strict: bool,
) -> Report:
    """Count outcomes in `deduped_df`, then write its rejects, its malformed lines and the derived `output_df`."""
    with cached(deduped_df):
        counts = intake.count_outcomes(deduped_df, strict)
        run_concurrently(
            deduped_df.sparkSession,
            lambda: replace_partitions(output_df, f"{output_path}/{table}", ["date"]),
            lambda: _replace_rejects(deduped_df, counts, output_path),
            lambda: intake.write_malformed_lines(deduped_df, counts, output_path),
        )
    return counts


@job
def daily_load(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Deduplicate, validate, and write valid events partitioned by the date as written in their timestamp.

    `rejects/` is overwritten only if the run has rejected records.
    """
    deduped_df = intake.validate_and_deduplicate(
        parse_whole_lines(read_lines(spark, input_path)), intake.dated_columns()
    )
    return _load_by_date(
        deduped_df, intake.select_valid_rows(deduped_df), output_path, "events", strict
    )


@job
def typed_daily_load(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Run the daily load, preserving the JSON type of every extra key so that `3` and `"3"` remain distinct.

    The table schema is the same regardless of the keys and types in the input.
    """
    parsed_df = with_typed_extra(parse_whole_lines(read_lines(spark, input_path)))
    deduped_df = intake.validate_and_deduplicate(parsed_df, intake.dated_columns())
    return _load_by_date(
        deduped_df, intake.select_valid_rows(deduped_df), output_path, "events", strict
    )


@job
def basket_load(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Write the basket items of clean purchases to `items/`, partitioned by business date, for per-product sales."""
    is_sale = is_valid() & has_kind("purchase") & is_finite(F.col("amount_value"))
    parsed_df = parse_whole_lines(read_lines(spark, input_path))
    parsed_df = with_typed_extra(
        parsed_df.withColumn(
            EXTRA_COLUMN, F.map_filter(EXTRA_COLUMN, lambda key, _: key == "basket")
        )
    )
    date = event_date().cast("string").alias("event_date")
    extra = F.when(is_sale, F.col(EXTRA_COLUMN)).alias("extra")
    deduped_df = intake.validate_and_deduplicate(
        parsed_df, ["event_id", "user_id", date, extra]
    )
    items_df = explode_basket_items(intake.select_valid_rows(deduped_df)).withColumn(
        "date", F.col("event_date")
    )
    return _load_by_date(deduped_df, items_df, output_path, "items", strict)


@job
def hourly_load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    zone: str = BUSINESS_ZONE,
    strict: bool = False,
) -> Report:
    """Deduplicate, validate, and write valid events with their UTC time, partitioned by date and hour in `zone`.

    The same instant always maps to the same partition, regardless of its original UTC offset. `rejects/` is
    overwritten only if the run has rejected records.
    """
    parsed_df = parse_whole_lines(read_lines(spark, input_path))
    columns = [
        *intake.loaded_columns(),
        "instant",
        local_hour_index(zone).alias("hour_no"),
    ]
    with cached(intake.validate_and_deduplicate(parsed_df, columns)) as validated_df:
        counts = intake.count_outcomes(validated_df, strict)
        valid_df = intake.select_valid_rows(validated_df)
        output_df = (
            valid_df.select("*", *hourly_time_columns(zone))
            .withColumns({"date": F.col("event_date"), "hour": F.col("event_hour")})
            .drop("instant", "hour_no")
        )
        *_, partition_count = run_concurrently(
            spark,
            lambda: replace_partitions(
                output_df, f"{output_path}/events", ["date", "hour"]
            ),
            lambda: _replace_rejects(validated_df, counts, output_path),
            lambda: intake.write_malformed_lines(validated_df, counts, output_path),
            valid_df.select("hour_no").distinct().count,
        )
    return counts | {"folders": partition_count}


@job
def route_by_date(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Validate all records without deduplicating, and partition them by the date as written in their timestamp.

    Valid records are written to the table with an `ingest_date`. Rejected records are appended unchanged to
    `quarantine/`, so a rerun duplicates them; use `compact_quarantine` to deduplicate.
    """
    parsed_df = parse_whole_lines(read_lines(spark, input_path))
    with cached(
        intake.validate_lines(parsed_df, intake.dated_columns())
    ) as validated_df:
        counts = intake.count_outcomes(validated_df, strict)
        output_df = intake.select_valid_rows(validated_df).withColumn(
            "ingest_date", F.col("date").try_cast("date")
        )
        run_concurrently(
            spark,
            lambda: replace_partitions(output_df, f"{output_path}/events", ["date"]),
            lambda: append_lines(
                intake.select_rejected_rows(validated_df),
                f"{output_path}/quarantine",
                ["date"],
            ),
            lambda: intake.write_malformed_lines(validated_df, counts, output_path),
        )
    return {name: count for name, count in counts.items() if name != "deduped"}


@job
def csv_daily_load(spark: SparkSession, input_path: str, output_path: str) -> Report:
    """Run the daily load on CSV files, parsing each with its own header. Rows retain their source `file_id`.

    `rejects/` is overwritten with the rejected records as JSON lines.
    """
    records = read_csv(spark, input_path, FIELDS).select(
        F.struct("file_id", "record_no").alias("seq"), *FIELDS
    )
    validated_df = with_error_code(
        keep_first_with_count(records).select("seq.*", *FIELDS, "copies")
    ).select(
        extract_valid_date(F.col("ts")).alias("date"),
        F.col("file_id").cast("string"),
        *intake.loaded_fields(),
        "error_code",
        "copies",
        F.when(~is_valid(), to_json_line("file_id", "record_no", *FIELDS)).alias(
            "line"
        ),
    )
    with cached(validated_df):
        counts = intake.count_outcomes(validated_df)
        run_concurrently(
            spark,
            lambda: replace_partitions(
                intake.select_valid_rows(validated_df),
                f"{output_path}/events",
                ["date"],
            ),
            lambda: replace_lines(
                intake.select_rejected_rows(validated_df), f"{output_path}/rejects"
            ),
        )
    return counts
