"""Streaming counts over time windows. State is one row per window, so it grows with the time range, not data volume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.functions.calendar import (
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
)
from tillwright.jobs import job
from tillwright.operators.projection import with_column_no_pushdown
from tillwright.operators.validation import with_error_code
from tillwright.operators.values import count_of, with_parsed_values
from tillwright.sinks.upsert import VersionedUpsertTable
from tillwright.streaming.feeds import event_stream
from tillwright.streaming.runner import for_each_batch, run_streams


def get_minute_counts_table(output_path: str) -> VersionedUpsertTable:
    """Return the output table of `minute_counts_stream`."""
    schema = "minute_start timestamp, events bigint, purchases bigint"
    return VersionedUpsertTable(f"{output_path}/minutes", schema, ["minute_start"])


def get_reject_windows_table(output_path: str) -> VersionedUpsertTable:
    """Return the output table of `reject_alerts_stream`."""
    schema = "window_start timestamp, received bigint, rejected bigint, alert boolean"
    return VersionedUpsertTable(f"{output_path}/windows", schema, ["window_start"])


def _upsert_into(
    table: VersionedUpsertTable, updates_df: DataFrame
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, batch_df)

    return for_each_batch(updates_df, upsert_batch, done=table.has_version)


@job
def minute_counts_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    late_after_minutes: float = 10,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Count streaming events per minute of event time, including duplicates and invalid rows.

    Lateness is based on each row's own arrival time, not on a watermark advanced by other rows. Late rows and rows
    with a null `instant` are quarantined in `set_aside/` with a `reason` column.
    """
    events_df = event_stream(spark, input_path, max_batch_bytes)
    event_time = F.col("instant")
    reason = F.col("reason")
    is_late = micros_between(event_time, F.col("received_at")) > to_micros(
        timedelta(minutes=late_after_minutes)
    )
    flagged_df = with_column_no_pushdown(
        with_parsed_values(events_df),
        "reason",
        F.when(event_time.isNull(), "no_instant").when(is_late, "late"),
    )
    counts_df = (
        flagged_df.filter(reason.isNull())
        .groupBy(
            period_start(period_index(event_time, MINUTE), MINUTE).alias("minute_start")
        )
        .agg(F.count("*").alias("events"), count_of("purchase"))
    )
    quarantined_df = flagged_df.filter(reason.isNotNull()).select(
        *events_df.columns, reason
    )
    writers = {
        "minutes": _upsert_into(get_minute_counts_table(output_path), counts_df),
        "set_aside": quarantined_df.writeStream.format("parquet").option(
            "path", f"{output_path}/set_aside"
        ),
    }
    run_streams(writers, state_path, every_seconds)


@job
def reject_alerts_stream(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    state_path: str,
    max_reject_rate: float = 0.2,
    min_received: int = 20,
    every_seconds: float | None = None,
    max_batch_bytes: int | None = None,
) -> None:
    """Monitor the reject rate over 60-minute arrival-time windows that slide every 15 minutes.

    A window is flagged when it has at least `min_received` rows and its reject rate exceeds `max_reject_rate`.
    """
    received = F.col("received")
    should_alert = (received >= min_received) & (
        F.col("rejected") / received > max_reject_rate
    )
    windows_df = (
        with_error_code(event_stream(spark, input_path, max_batch_bytes))
        .groupBy(F.window("received_at", "60 minutes", "15 minutes"))
        .agg(F.count("*").alias("received"), F.count("error_code").alias("rejected"))
        .select(
            F.col("window.start").alias("window_start"),
            received,
            "rejected",
            should_alert.alias("alert"),
        )
    )
    run_streams(
        {"windows": _upsert_into(get_reject_windows_table(output_path), windows_df)},
        state_path,
        every_seconds,
    )
