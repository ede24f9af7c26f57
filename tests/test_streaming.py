"""Test that streaming jobs neither lose nor duplicate rows on batch replay, and that late data updates past results."""

import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, get_query_plan, run_sql
from tests.made_up import (
    list_data_files,
    event,
    corrupt_files,
    read_output_lines,
    write_lines,
    write_log,
)
from tillwright.queries import streams
from tillwright.queries.restated import load_sql_queries
from tillwright.streaming import first_arrivals, loads, monitors, runner, users
from tillwright.streaming.feeds import event_stream, line_stream


@pytest.fixture
def stop_after_second_batch(monkeypatch) -> list[int]:
    """Fail the job after its second micro-batch is written but before it is committed, then restart it."""
    failed_batch_ids = []

    def for_each_batch(stream, handle, done=None):
        def handle_then_fail(batch, batch_id):
            handle(batch, batch_id)
            if batch_id == 1 and not failed_batch_ids:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped on purpose")

        return runner.for_each_batch(stream, handle_then_fail, done)

    def run_streams(*args):
        try:
            runner.run_streams(*args)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            runner.run_streams(*args)

    for module in (first_arrivals, loads, monitors):
        monkeypatch.setattr(module, "for_each_batch", for_each_batch)
    for module in (loads, monitors, users):
        monkeypatch.setattr(module, "run_streams", run_streams)
    return failed_batch_ids


@pytest.mark.parametrize(
    "name", [name for name in load_sql_queries() if name.startswith("stream_")]
)
def test_results_are_unaffected_by_batching_and_replay(
    spark, odd_data, monkeypatch, stop_after_second_batch, name
):
    monkeypatch.setattr(streams, "DELIVERIES", 2)
    assert_same_rows(
        getattr(streams, name)(spark, odd_data),
        run_sql(load_sql_queries()[name], odd_data)[1],
    )
    assert stop_after_second_batch == [1]


class FileFeeder:
    """Write input files one at a time, running the streaming job after each."""

    def __init__(self, spark, base_dir: Path, job):
        self.arriving = base_dir / "arriving"
        self.output = str(base_dir / "output")
        self.run = lambda: job(
            spark, str(self.arriving), self.output, str(base_dir / "state")
        )
        self.rows = 0

    def deliver(self, *events: dict) -> None:
        write_log(self.arriving / f"{self.rows:04}.parquet", events, self.rows)
        self.rows += len(events)
        self.run()


def timestamp_at_minute(minute: int) -> datetime:
    return datetime(2026, 3, 1, 2 + minute // 60, minute % 60)


def test_late_event_merges_two_sessions(spark, tmp_path):
    def make_event(event_id: str, minute: int) -> dict:
        return event(event_id, ts=f"{timestamp_at_minute(minute):%FT%T}Z")

    feeder = FileFeeder(spark, tmp_path, users.sessions_stream)
    sessions = users.get_live_sessions_table(feeder.output)
    feeder.deliver(make_event("e1", 0), make_event("e2", 60), make_event("e3", 121))
    assert sessions.read(spark).count() == 2
    feeder.deliver(make_event("e4", 30), make_event("e1", 90))
    feeder.deliver(make_event("e5", 10))
    assert_same_rows(
        sessions.read(spark),
        [("u1", timestamp_at_minute(0), timestamp_at_minute(60), 4, 4, 40.0)],
    )
    assert [
        row.event_id
        for row in spark.read.parquet(f"{feeder.output}/set_aside").collect()
    ] == ["e3"]


def test_late_purchase_retracts_matching_refunds(spark, tmp_path):
    def make_refund(event_id: str, ts: str) -> dict:
        return event(event_id, event="refund", amount="-1", ts=ts)

    feeder = FileFeeder(spark, tmp_path, users.unmatched_refunds_stream)
    unmatched_refunds = users.get_unmatched_refunds_table(feeder.output)
    feeder.deliver(
        make_refund("e1", "2026-03-08T00Z"),
        make_refund("e2", "2026-03-08T00:00:01Z"),
        make_refund("e3", "2026-02-28T23Z"),
    )
    assert unmatched_refunds.read(spark).count() == 3
    feeder.deliver(event("e4", ts="2026-03-01T00Z"))
    assert_same_rows(
        unmatched_refunds.read(spark).select("event_id"), [("e2",), ("e3",)]
    )


def test_future_timestamp_does_not_mark_other_rows_late(spark, tmp_path):
    feeder = FileFeeder(spark, tmp_path, monitors.minute_counts_stream)
    feeder.deliver(event(ts="2037-01-01T00Z"), event(), event(ts="2026-03-01"))
    feeder.deliver(
        event(), event(received_at=timestamp_at_minute(11).replace(tzinfo=UTC))
    )
    assert_same_rows(
        monitors.get_minute_counts_table(feeder.output).read(spark),
        [(datetime(2037, 1, 1), 1, 1), (timestamp_at_minute(0), 2, 2)],
    )
    excluded = spark.read.parquet(f"{feeder.output}/set_aside").select("seq", "reason")
    assert_same_rows(excluded, [(2, "no_instant"), (4, "late")])


def test_hourly_stream_quarantines_all_malformed_lines_and_deduplicates_rejects(
    spark, tmp_path
):
    # Synthetic input: a record without an ID and a non-JSON log line.
    reject = '{"event": "view"}'
    log_text = "WARN restarted"
    feeder = FileFeeder(spark, tmp_path, loads.hourly_load_stream)
    for index, lines in enumerate(
        [[log_text, log_text, event("e1")], [reject, log_text, reject, event("e2")]]
    ):
        write_lines(feeder.arriving / f"{index}.jsonl", lines)
        feeder.run()
    assert read_output_lines(Path(feeder.output) / "quarantine") == [log_text] * 3 + [
        reject
    ]
    assert (
        spark.read.parquet(f"{feeder.output}/events/date=2026-03-01/hour=09").count()
        == 2
    )


def test_batch_handlers_run_with_adaptive_execution(spark, tmp_path):
    plans = []

    def record_plan(batch, _):
        batch.collect()
        plans.append(get_query_plan(batch))

    write_log(tmp_path / "arriving" / "0.parquet", [event()])
    writer = first_arrivals.for_each_deduplicated_batch(
        event_stream(spark, str(tmp_path / "arriving")), record_plan
    )
    runner.run_streams({"plans": writer}, str(tmp_path / "state"))
    assert "AdaptiveSparkPlan" in plans[0]


@pytest.mark.parametrize(
    ("stream", "write"), [(event_stream, write_log), (line_stream, write_lines)]
)
def test_file_with_old_mtime_is_processed_exactly_once(spark, tmp_path, stream, write):
    batch_sizes = []
    for num_rows, days_old in [(1, 0), (2, 60), (3, 0)]:
        path = write(tmp_path / "arriving" / str(num_rows), [event()] * num_rows)
        os.utime(path, (time.time() - days_old * 86_400,) * 2)
        stream_df = stream(spark, str(tmp_path / "arriving"))
        writer = runner.for_each_batch(
            stream_df, lambda batch, _: batch_sizes.append(batch.count())
        )
        runner.run_streams({"sizes": writer}, str(tmp_path / "state"))
    assert batch_sizes == [1, 2, 3]


def test_backlog_is_processed_in_bounded_batches(spark, tmp_path):
    for index in range(3):
        write_log(
            tmp_path / "in" / f"{index}.parquet",
            [event(f"e{index}"), event("e9")],
            index * 2,
        )
    loads.dedupe_stream(
        spark,
        f"{tmp_path}/in",
        f"{tmp_path}/out",
        f"{tmp_path}/state",
        max_batch_bytes=1,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out").groupBy("batch").count(),
        [(0, 2), (1, 1), (2, 1)],
    )


def test_payment_batch_reads_only_relevant_week_partitions(spark, tmp_path):
    refund = {"event": "refund", "amount": "-1"}
    feeder = FileFeeder(spark, tmp_path, users.unmatched_refunds_stream)
    feeder.deliver(
        event("e1", ts="2026-01-20T00Z"), event("e2", ts="2026-01-10T00Z", **refund)
    )
    backups = {
        path: path.read_bytes()
        for path in list_data_files(tmp_path)
        if path.parent.name.startswith("bucket=")
    }
    assert corrupt_files(backups) == 2
    feeder.deliver(
        event("e3", ts="2026-03-20T00Z"), event("e4", ts="2026-03-10T00Z", **refund)
    )
    for path, content in backups.items():
        path.write_bytes(content)
    assert_same_rows(
        users.get_unmatched_refunds_table(feeder.output).read(spark).select("event_id"),
        [("e2",), ("e4",)],
    )


def test_raw_text_of_valid_lines_is_dropped_before_shuffle(
    spark, tmp_path, monkeypatch
):
    raw_lines = []

    def capture_lines(stream, *_):
        return runner.for_each_batch(
            stream,
            lambda batch, _: raw_lines.extend(row.line for row in batch.collect()),
        )

    monkeypatch.setattr(first_arrivals, "for_each_batch", capture_lines)
    feeder = FileFeeder(spark, tmp_path, loads.hourly_load_stream)
    write_lines(feeder.arriving / "0.jsonl", [event("e1"), "{}"])
    feeder.run()
    assert set(raw_lines) == {None, "{}"}
