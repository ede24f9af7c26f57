"""Quarantine maintenance jobs: compaction, and replay of records that simple repairs make valid.

Both jobs read date-partitioned and unpartitioned quarantine files, and write to a new location.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.events import BUSINESS_OFFSET_MINUTES
from tillwright.functions.json_text import strip_line
from tillwright.functions.text import normalized, strip_whitespace
from tillwright.functions.timestamps import (
    DATE_LENGTH,
    extract_local_datetime,
    extract_valid_date,
)
from tillwright.jobs import Report, job
from tillwright.operators.dedupe import keep_first
from tillwright.operators.event_time import event_date
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.plans import intake
from tillwright.sinks.parquet import replace_partitions
from tillwright.sinks.quarantine import replace_lines
from tillwright.sources.jsonl import parse_lines, parse_whole_lines
from tillwright.sources.lines import read_lines
from tillwright.storage import checkpoint

RECOVERED_SCHEMA = f"{intake.LOADED_SCHEMA}, date string"


@job
def compact_quarantine(
    spark: SparkSession, input_path: str, output_path: str
) -> Report:
    """Deduplicate lines, partition them by timestamp date, and report each line's copies, file count and error code."""
    distinct_df = (
        read_lines(spark, input_path)
        .groupBy(strip_line(F.col("line")).alias("line"), "file_name")
        .count()
        .groupBy("line")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("files"))
    )
    validated_df = with_error_code(parse_lines(distinct_df))
    lines = checkpoint(
        validated_df.select(
            *distinct_df.columns,
            "error_code",
            extract_valid_date(F.col("ts")).alias("date"),
        )
    )
    replace_lines(lines, output_path, ["date"], whole=True)
    return {"lines": lines.drop("date")}


def _format_offset(minutes: int) -> str:
    return (
        f"{'-' if minutes < 0 else '+'}{abs(minutes) // 60:02}:{abs(minutes) % 60:02}"
    )


def _append_missing_offset(ts: Column, minutes: int) -> Column:
    lacks_offset = (extract_local_datetime(ts) == ts) & (F.length(ts) > DATE_LENGTH)
    return F.when(lacks_offset, F.concat(ts, F.lit(_format_offset(minutes)))).otherwise(
        ts
    )


def repair_records(
    records: DataFrame, offset_minutes: int = BUSINESS_OFFSET_MINUTES
) -> DataFrame:
    """Trim and lowercase the ids, trim `ts`, and append a UTC offset if it is missing, except to date-only values."""
    clean_cols = {name: normalized(F.col(name)) for name in ("event_id", "user_id")} | {
        "ts": strip_whitespace(F.col("ts"))
    }
    return records.withColumns(clean_cols).withColumn(
        "ts", _append_missing_offset(F.col("ts"), offset_minutes)
    )


@job
def replay_quarantine(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    offset_minutes: int = BUSINESS_OFFSET_MINUTES,
) -> Report:
    """Repair and revalidate quarantined records.

    Recovered events are deduplicated by id, keeping the line that sorts first in code point order, and written to
    `events/` partitioned by business date. Lines that still fail are deduplicated and written unchanged to a new
    `quarantine/`.
    """
    lines = (
        read_lines(spark, input_path)
        .groupBy(strip_line(F.col("line")).alias("text"))
        .agg(F.min("line").alias("line"))
    )
    validated_df = with_error_code(
        repair_records(parse_whole_lines(lines), offset_minutes)
    ).select(
        *intake.loaded_columns(),
        event_date().cast("string").alias("date"),
        "text",
        "line",
        "error_code",
    )
    with cached(validated_df):
        counts = validated_df.agg(
            F.count_if(is_valid()).alias("recovered"),
            F.count("error_code").alias("rejected"),
        ).first()
        recovered_df = keep_first(
            intake.select_valid_rows(validated_df), order=["text"]
        ).drop("text")
        run_concurrently(
            spark,
            lambda: replace_partitions(recovered_df, f"{output_path}/events", ["date"]),
            lambda: replace_lines(
                validated_df.filter(~is_valid()), f"{output_path}/quarantine"
            ),
        )
    return {"lines_recovered": counts.recovered, "lines_rejected": counts.rejected}
