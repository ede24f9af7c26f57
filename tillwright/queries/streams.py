"""Streaming jobs, run by replaying a table in several deliveries and restarting the stream after each."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.events import EVENT_LOG_SCHEMA, FIELDS
from tillwright.queries.data import shop_events, table_path
from tillwright.sources.parquet import read_table
from tillwright.storage import new_scratch_dir
from tillwright.streaming import loads, monitors, users
from tillwright.streaming.replay import replay_events, replay_lines

DELIVERIES = 3

StreamJob = Callable[[SparkSession, str, str, str], None]


def _run_replay(job: StreamJob, replay_fn: Callable, rows: DataFrame) -> str:
    """Run a job over the replayed rows and return its output path."""
    spark = rows.sparkSession
    root_dir = new_scratch_dir(spark, "stream")
    input_dir, output_dir, state_dir = (
        f"{root_dir}/{name}" for name in ("arriving", "output", "state")
    )
    replay_fn(
        rows,
        input_dir,
        lambda: job(spark, input_dir, output_dir, state_dir),
        DELIVERIES,
    )
    return output_dir


def _run_on_events(spark: SparkSession, data_dir: str, job: StreamJob) -> str:
    return _run_replay(job, replay_events, shop_events(spark, data_dir))


def _run_on_lines(spark: SparkSession, data_dir: str, job: StreamJob) -> str:
    return _run_replay(
        job,
        replay_lines,
        spark.read.parquet(table_path(spark, data_dir, "event_lines")),
    )


def stream_dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by event ID, keeping the first arrival."""
    output_dir = _run_on_events(spark, data_dir, loads.dedupe_stream)
    return read_table(spark, output_dir, EVENT_LOG_SCHEMA).select("seq", *FIELDS)


def stream_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming hourly load and return the final table."""
    output_dir = _run_on_lines(spark, data_dir, loads.hourly_load_stream)
    return read_table(spark, f"{output_dir}/events", loads.STREAMED_HOURLY_SCHEMA).drop(
        "extra"
    )


def stream_route_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count routed lines by date and outcome across the events table and the quarantine."""
    output_dir = _run_on_lines(spark, data_dir, loads.route_stream)
    valid_df = read_table(
        spark, f"{output_dir}/events", "event_id string, date string"
    ).select("date", F.lit("valid"))
    quarantined_df = read_table(
        spark, f"{output_dir}/quarantine.parquet", "date string, outcome string"
    )
    return (
        quarantined_df.union(valid_df)
        .groupBy("date", "outcome")
        .agg(F.count("*").alias("line_count"))
    )


def stream_user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validated revenue per user, updated incrementally in each micro-batch."""
    return users.get_user_revenue_table(
        _run_on_events(spark, data_dir, users.user_revenue_stream)
    ).read(spark)


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user events, merging sessions as out-of-order events arrive."""
    return (
        users.get_live_sessions_table(
            _run_on_events(spark, data_dir, users.sessions_stream)
        )
        .read(spark)
        .drop("purchases")
    )


def stream_unmatched_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refunds with no purchase by the same user in the preceding week."""
    output_dir = _run_on_events(spark, data_dir, users.unmatched_refunds_stream)
    return users.get_unmatched_refunds_table(output_dir).read(spark).drop("week")


def stream_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per minute of event time, dropping rows that arrive too late."""
    return monitors.get_minute_counts_table(
        _run_on_events(spark, data_dir, monitors.minute_counts_stream)
    ).read(spark)


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals and rejects over a one-hour sliding window and flag spikes in the reject rate."""
    return monitors.get_reject_windows_table(
        _run_on_events(spark, data_dir, monitors.reject_alerts_stream)
    ).read(spark)
