"""Maintenance jobs for stored tables and the quarantine."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import run_concurrently
from tillwright.events import FIELDS
from tillwright.functions.amounts import total
from tillwright.functions.timestamps import extract_valid_date
from tillwright.operators.changes import reconcile
from tillwright.operators.event_time import event_date
from tillwright.operators.values import has_kind
from tillwright.plans import batches, deliveries, erasure, history, hourly, quarantine
from tillwright.queries.data import (
    clean_shop_events,
    event_resends,
    shop_events,
    table_path,
)
from tillwright.sinks.parquet import replace_table
from tillwright.sinks.quarantine import append_lines
from tillwright.sources.jsonl import parse_lines
from tillwright.sources.lines import read_lines
from tillwright.sources.parquet import read_table
from tillwright.storage import new_scratch_dir
from tillwright.streaming.replay import split_by_seq


def _purchase_total() -> Column:
    return total(F.col("amount"), has_kind("purchase")).alias("purchase_total")


def _create_hourly_table(spark: SparkSession, data_dir: str) -> str:
    hourly_path = new_scratch_dir(spark, "hourly")
    replace_table(
        hourly.build_hourly_rows(shop_events(spark, data_dir), "shop_events"),
        hourly_path,
        ["date", "hour"],
    )
    return hourly_path


def _create_event_store(spark: SparkSession, data_dir: str) -> str:
    store_path = new_scratch_dir(spark, "store")
    deliveries.start_store(
        spark, table_path(spark, data_dir, "shop_events"), store_path, "shop_events"
    )
    return store_path


def _resends_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "event_resends")


def reload_hourly_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the hourly partitions covered by the resent events and summarize the table by hour."""
    hourly_path = _create_hourly_table(spark, data_dir)
    hourly.reload_hours(
        spark, _resends_path(spark, data_dir), hourly_path, "event_resends"
    )
    by_hour = read_table(spark, hourly_path, hourly.CLEAN_HOURLY_SCHEMA).groupBy(
        "date", "hour", "source"
    )
    return by_hour.agg(F.count("*").alias("events"), _purchase_total())


def compact_hourly_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the hourly table into daily partitions and summarize each date, with file counts before and after."""
    report = hourly.compact_to_daily(
        spark, _create_hourly_table(spark, data_dir), new_scratch_dir(spark, "daily")
    )

    def lookup_file_count(metric: str) -> Column:
        counts_by_date = F.map_from_arrays(
            F.lit(list(report[metric])), F.lit(list(report[metric].values()))
        )
        return counts_by_date.cast("map<string, bigint>")[F.col("date")]

    return (
        read_table(spark, report["published"], hourly.CLEAN_HOURLY_SCHEMA)
        .groupBy("date")
        .agg(
            F.count("*").alias("events"),
            F.size(F.collect_set("hour")).cast("bigint").alias("hours"),
            F.count_distinct("user_id").alias("users"),
            _purchase_total(),
        )
        .withColumns(
            {
                metric: lookup_file_count(metric)
                for metric in ("files_before", "files_after")
            }
        )
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify resent events as new, unchanged or changed, and list the changed fields."""
    return reconcile(shop_events(spark, data_dir), event_resends(spark, data_dir))


def merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert resent events with new IDs into the event store and return the stored events."""
    store_path = _create_event_store(spark, data_dir)
    deliveries.merge_new_events(
        spark, _resends_path(spark, data_dir), store_path, "event_resends", delivery=1
    )
    return deliveries.read_stored_events(spark, store_path).select(
        *FIELDS, "source", "seq"
    )


def upsert_corrected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections from the resent events and return each stored event with its change state."""
    store_path = _create_event_store(spark, data_dir)
    deliveries.upsert_corrections(
        spark, _resends_path(spark, data_dir), store_path, "event_resends", delivery=1
    )
    return deliveries.read_stored_events(spark, store_path).select(
        *FIELDS, F.col("date").alias("event_date"), "state"
    )


def refresh_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored per-user purchase totals from the corrections and return them."""
    store_path = _create_event_store(spark, data_dir)
    deliveries.refresh_user_totals(spark, store_path)
    deliveries.upsert_corrections(
        spark, _resends_path(spark, data_dir), store_path, "event_resends", delivery=1
    )
    return deliveries.refresh_user_totals(spark, store_path)["totals"]


def resume_batch_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that fails halfway with one batch written but not recorded, resume it and return its batches."""
    output_dir = new_scratch_dir(spark, "batches")
    interrupted_loader = batches.BatchLoader(shop_events(spark, data_dir), output_dir)
    pending_dates = interrupted_loader.pending()
    interrupted_loader.record(
        interrupted_loader.write(pending_dates[: len(pending_dates) // 2 + 1])[:-1]
    )
    return batches.resume_load(
        spark, table_path(spark, data_dir, "shop_events"), output_dir
    )["batches"]


def compact_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate quarantined lines and return each with its occurrence count, source files and rejection reason."""
    output_dir = new_scratch_dir(spark, "quarantine")
    return quarantine.compact_quarantine(
        spark, table_path(spark, data_dir, "reject_lines"), output_dir
    )["lines"]


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine with simple repairs applied and read back the recovered events."""
    output_dir = new_scratch_dir(spark, "recovered")
    quarantine.replay_quarantine(
        spark, table_path(spark, data_dir, "reject_lines"), output_dir
    )
    recovered_df = read_table(
        spark, f"{output_dir}/events", quarantine.RECOVERED_SCHEMA
    )
    return recovered_df.select(*FIELDS, F.col("date").alias("event_date"))


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the resent events in two batches and return every event version with its validity period."""
    history_path = new_scratch_dir(spark, "history")
    history.start_history(
        spark, table_path(spark, data_dir, "shop_events"), history_path
    )
    for batch_df in split_by_seq(event_resends(spark, data_dir), 2):
        history.apply_delivery(batch_df, history_path)
    return history.read_history(spark, history_path)


def erase_user_events(
    spark: SparkSession, data_dir: str, user_ids: Sequence[str] = ("u7026", "u7039")
) -> DataFrame:
    """Erase the given users from the stored clean events and the quarantine, and report the deletions per date."""
    events_path = new_scratch_dir(spark, "events")
    quarantine_path = new_scratch_dir(spark, "quarantine")
    events_df = clean_shop_events(spark, data_dir).select(
        *FIELDS, event_date().cast("string").alias("date")
    )
    rejects_df = parse_lines(
        read_lines(spark, table_path(spark, data_dir, "reject_lines"))
    )
    run_concurrently(
        spark,
        lambda: replace_table(events_df, events_path, ["date"]),
        lambda: append_lines(
            rejects_df.withColumn("date", extract_valid_date(F.col("ts"))),
            quarantine_path,
            ["date"],
        ),
    )
    return erasure.erase_users(spark, events_path, quarantine_path, list(user_ids))[
        "dates"
    ]
