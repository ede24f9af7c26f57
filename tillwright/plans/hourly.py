"""Backfill and daily compaction jobs for the clean events table partitioned by date and hour."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached
from tillwright.functions.calendar import format_hour
from tillwright.jobs import Report, job
from tillwright.literals import create_literal_df
from tillwright.operators.dedupe import clean_events
from tillwright.operators.event_time import date_hour_columns, local_hour_index
from tillwright.plans import intake
from tillwright.sinks.parquet import replace_partitions
from tillwright.sources.parquet import read_event_log, read_table
from tillwright.storage import list_child_names, exists, list_partition_numbers, mark

CLEAN_HOURLY_SCHEMA = (
    "event_id string, user_id string, event string, amount double, ts string, kind string, source string, "
    "date string, hour string"
)

# Within these bounds, files are made as large as possible while still giving every core a file to write.
MIN_ROWS_PER_FILE = 100_000
MAX_ROWS_PER_FILE = 5_000_000

_PUBLISHED = "_PUBLISHED"


class CompactionError(RuntimeError):
    """Raised when the compacted table's row counts differ from the source's. The table is not published."""


def build_hourly_rows(events: DataFrame, source: str) -> DataFrame:
    """Clean an event log and project it to `CLEAN_HOURLY_SCHEMA`."""
    partition_cols = date_hour_columns(local_hour_index(), prefix="")
    return clean_events(events).select(
        *intake.loaded_fields(), "kind", F.lit(source).alias("source"), *partition_cols
    )


@job
def reload_hours(
    spark: SparkSession, input_path: str, table_path: str, source: str
) -> Report:
    """Backfill clean events from an event log, overwriting only the hourly partitions they belong to."""
    with cached(build_hourly_rows(read_event_log(spark, input_path), source)) as df:
        incoming = {
            (f"date={row.date}", f"hour={row.hour}")
            for row in df.select("date", "hour").distinct().collect()
        }
        date_dirs = {day for day, _ in incoming} & set(
            list_child_names(spark, table_path)
        )
        existing = {
            (day, hour)
            for day in date_dirs
            for hour in list_child_names(spark, f"{table_path}/{day}")
        }
        replace_partitions(df, table_path, ["date", "hour"])
    return {
        "replaced": sorted(map("/".join, incoming & existing)),
        "added": sorted(map("/".join, incoming - existing)),
    }


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Read a table partitioned by date and hour, merging file schemas and returning partition values as strings."""
    if not any(name.startswith("date=") for name in list_child_names(spark, path)):
        return spark.read.schema(CLEAN_HOURLY_SCHEMA).parquet(path)
    partition_cols = {
        "date": F.col("date").cast("string"),
        "hour": format_hour(F.col("hour").cast("int")),
    }
    return spark.read.parquet(path, mergeSchema=True).withColumns(partition_cols)


def _count_rows_and_files(df: DataFrame) -> DataFrame:
    per_file = df.groupBy("date", "_metadata.file_path").count()
    return per_file.groupBy("date").agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )


def _repartition_by_target_files(
    df: DataFrame, sizes: dict[str, Row], rows_per_file: int | None
) -> DataFrame:
    """Repartition each date's rows into one partition per target output file."""
    rows_per_core = (
        sum(size.rows for size in sizes.values())
        // df.sparkSession.sparkContext.defaultParallelism
    )
    rows_per_file = rows_per_file or min(
        max(rows_per_core, MIN_ROWS_PER_FILE), MAX_ROWS_PER_FILE
    )
    file_counts = [
        min(size.files, math.ceil(size.rows / rows_per_file)) for size in sizes.values()
    ]
    layout = zip(sizes, accumulate(file_counts, initial=0), file_counts)
    layout_df = create_literal_df(
        df.sparkSession, layout, "date string, _first_file int, _files int"
    )
    partition_id = (
        F.col("_first_file") + F.pmod(F.xxhash64("event_id"), "_files")
    ).cast("int")
    repartitioned = df.join(F.broadcast(layout_df), "date").repartitionById(
        max(sum(file_counts), 1), partition_id
    )
    return repartitioned.select(*df.columns)


def get_published_path(spark: SparkSession, daily_path: str) -> str:
    """Return the path of the latest daily table version published by `compact_to_daily`."""
    for version in reversed(list_partition_numbers(spark, daily_path, "version")):
        if exists(spark, f"{daily_path}/version={version}/{_PUBLISHED}"):
            return f"{daily_path}/version={version}"
    raise FileNotFoundError(f"No daily table has been published in {daily_path}.")


@job
def compact_to_daily(
    spark: SparkSession,
    input_path: str,
    daily_path: str,
    rows_per_file: int | None = None,
) -> Report:
    """Compact an hourly table into daily partitions with fewer, larger files, keeping `hour` as a regular column.

    Each date gets one file per `rows_per_file` rows, capped at its original file count, so large dates are still
    written in parallel. The output goes to a new `version=N` directory, which is published only if the row count of
    every date matches the source. Readers locate it with `get_published_path`.
    """
    hourly = read_hourly(spark, input_path)
    before = {row.date: row for row in _count_rows_and_files(hourly).collect()}
    target = f"{daily_path}/version={max(list_partition_numbers(spark, daily_path, 'version'), default=0) + 1}"
    _repartition_by_target_files(hourly, before, rows_per_file).write.partitionBy(
        "date"
    ).parquet(target)

    after = {
        row.date: row
        for row in _count_rows_and_files(
            read_table(spark, target, hourly.schema)
        ).collect()
    }
    if {date: row.rows for date, row in before.items()} != {
        date: row.rows for date, row in after.items()
    }:
        raise CompactionError(
            f"The row counts of {target} differ from those of {input_path}."
        )
    mark(spark, f"{target}/{_PUBLISHED}")
    return {
        "published": target,
        "files_before": {date: before[date].files for date in sorted(before)},
        "files_after": {date: after[date].files for date in sorted(after)},
    }
