"""Streaming ingestion jobs.

A micro-batch never modifies another batch's files, so late rows are added to their date or hour partition without
overwriting earlier rows. Most outputs are partitioned by `batch=N`, and a retried batch overwrites its own partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.functions.records import MALFORMED_COLUMN
from tillwright.jobs import job
from tillwright.operators.event_time import date_hour_columns, local_hour_index
from tillwright.operators.validation import is_valid
from tillwright.plans import intake
from tillwright.sinks.parquet import append_rows, replace_partitions, replace_table
from tillwright.sinks.quarantine import replace_lines
from tillwright.sources.jsonl import parse_ids, parse_whole_lines
from tillwright.sources.parquet import read_table
from tillwright.storage import exists, mark
from tillwright.streaming.feeds import event_stream, line_stream
from tillwright.streaming.first_arrivals import for_each_deduplicated_batch
from tillwright.streaming.runner import for_each_batch, run_streams

STREAMED_HOURLY_SCHEMA = (
    f"{intake.LOADED_SCHEMA}, event_time timestamp, date string, hour string"
)


@job
def dedupe_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Stream an event log into a table, keeping the first occurrence of each event ID. Rows are not validated."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        replace_table(batch_df, f"{output_path}/batch={batch_id}")

    writer = for_each_deduplicated_batch(
        event_stream(spark, input_path, max_batch_bytes), write_batch
    )
    run_streams({"firsts": writer}, state_path, every_seconds)


def _exclude_stored_rows(rows: DataFrame, table_path: str) -> DataFrame:
    """Drop rows that a previous attempt at this batch already wrote to the hourly table."""
    dates = [row.date for row in rows.select("date").distinct().collect()]
    existing_rows = read_table(
        rows.sparkSession, table_path, STREAMED_HOURLY_SCHEMA
    ).filter(F.col("date").isin(dates))
    return rows.join(existing_rows, "event_id", "anti")


@job
def hourly_load_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Stream JSON Lines into a table partitioned by business date and hour, writing each valid event exactly once.

    The table is `events/`. Its IDs are unique, so it needs no per-batch partitions: a retried batch appends only
    the missing rows. Invalid first occurrences and malformed lines are written to `quarantine/`.
    """
    table_path = f"{output_path}/events"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        start_marker_path = f"{state_path}/begun/{batch_id}"
        with cached(batch_df.drop(MALFORMED_COLUMN)) as validated:
            replace_lines(
                validated.filter(~is_valid()),
                f"{output_path}/quarantine/batch={batch_id}",
            )
            valid_rows = intake.select_valid_rows(validated)
            if exists(session, start_marker_path):
                valid_rows = _exclude_stored_rows(valid_rows, table_path)
            mark(session, start_marker_path)
            append_rows(valid_rows, table_path, ["date", "hour"])

    # Validate before the shuffle so valid rows are shuffled without their raw text. The counts need only the IDs.
    lines = line_stream(spark, input_path, max_batch_bytes)
    time_columns = [
        F.col("instant").alias("event_time"),
        *date_hour_columns(local_hour_index(), prefix=""),
    ]
    columns = [
        *intake.loaded_columns(),
        *time_columns,
        "file_name",
        "block_start",
        MALFORMED_COLUMN,
    ]
    validated_stream = intake.validate_lines(parse_whole_lines(lines), columns)
    writer = for_each_deduplicated_batch(
        validated_stream, write_batch, exempt=MALFORMED_COLUMN, ids=parse_ids(lines)
    )
    run_streams({"hourly_load": writer}, state_path, every_seconds)


@job
def route_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Validate streaming JSON Lines without deduplicating, and partition them by the date as written in each record.

    Valid records are written to `events/`. All other lines are written unchanged, with their `outcome`, to
    `quarantine.parquet/`, a line archive that the quarantine jobs can read.
    """

    def route_batch(lines: DataFrame, batch_id: int) -> None:
        columns = [*intake.dated_columns(), "file_name", F.lit(batch_id).alias("batch")]
        partition_columns = ["date", "batch"]
        with cached(
            intake.validate_lines(parse_whole_lines(lines), columns)
        ) as validated:
            rejected = validated.filter(~is_valid()).selectExpr(
                "file_name", "line", "error_code AS outcome", *partition_columns
            )
            run_concurrently(
                lines.sparkSession,
                lambda: replace_partitions(
                    intake.select_valid_rows(validated),
                    f"{output_path}/events",
                    partition_columns,
                ),
                lambda: replace_partitions(
                    rejected, f"{output_path}/quarantine.parquet", partition_columns
                ),
            )

    writer = for_each_batch(
        line_stream(spark, input_path, max_batch_bytes), route_batch
    )
    run_streams({"routes": writer}, state_path, every_seconds)
