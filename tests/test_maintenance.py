"""Tests that stored tables stay correct across incremental deliveries, reruns and mid-job crashes."""

import json
import shutil
from collections import defaultdict
from datetime import UTC, datetime

import pytest

from tests import plain
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.made_up import (
    list_data_files,
    event,
    create_log_df,
    corrupt_files,
    read_output_lines,
    write_lines,
    write_log,
)
from tillwright.plans import batches, deliveries, gates, hourly, loads, quarantine
from tillwright.queries import maintenance
from tillwright.queries.restated import load_sql_queries
from tillwright.sinks.parquet import replace_table
from tillwright.sinks.upsert import VersionedUpsertTable
from tillwright.sources.parquet import read_table


class SimulatedCrash(Exception):
    """Simulates a crash of the whole application."""


def stop(*_, **__):
    raise SimulatedCrash


def make_timestamp(day: int, hour: int = 9) -> str:
    return f"2026-03-{day:02}T{hour:02}:00:00+07:00"


@pytest.fixture
def store(spark, tmp_path) -> str:
    events = [
        event("e1", ts=make_timestamp(1)),
        event("e2", ts=make_timestamp(2)),
        event("e3", ts=make_timestamp(2), user_id="u3"),
        event("e4", ts=make_timestamp(4)),
    ]
    deliveries.start_store(
        spark,
        write_log(tmp_path / "first.parquet", events),
        str(tmp_path / "store"),
        "first",
    )
    return str(tmp_path / "store")


@pytest.fixture
def corrections(tmp_path) -> str:
    events = [
        event("e1", ts=make_timestamp(7)),
        event("e1", ts=make_timestamp(3)),
        event("e1", ts=make_timestamp(8), amount="nan"),
        event("e3", ts=make_timestamp(2), amount="25"),
        event("e4", ts=make_timestamp(4)),
        event("e5", ts=make_timestamp(2)),
    ]
    return write_log(tmp_path / "corrections.parquet", events)


EXPECTED_CORRECTIONS = [
    ("e1", "2026-03-03", "updated"),
    ("e2", "2026-03-02", "unchanged"),
    ("e3", "2026-03-02", "updated"),
    ("e4", "2026-03-04", "unchanged"),
    ("e5", "2026-03-02", "inserted"),
]


def test_merge_is_idempotent(spark, store, corrections):
    reports = [
        deliveries.merge_new_events(spark, corrections, store, "later", 1)
        for _ in range(2)
    ]
    assert [(report["added"], report["already_present"]) for report in reports] == [
        (1, 3),
        (0, 4),
    ]
    assert deliveries.read_stored_events(spark, store).count() == 5


def test_merge_ignores_uncommitted_files_from_killed_job(
    spark, store, corrections, tmp_path
):
    orphaned_task_dir = (
        tmp_path
        / "store"
        / "events"
        / "_temporary"
        / "0"
        / "task_202603010000_0001_m_000000"
    )
    write_log(
        orphaned_task_dir / "date=2026-03-02" / "part-00000.parquet",
        [event("e5", ts=make_timestamp(2))],
    )
    deliveries.merge_new_events(spark, corrections, store, "later", 1)
    assert (
        deliveries.read_stored_events(spark, store).filter("event_id = 'e5'").count()
        == 1
    )


def test_upsert_clears_old_partition_and_preserves_unaffected_partitions(
    spark, store, corrections, tmp_path
):
    untouched_files = list_data_files(tmp_path / "store" / "events" / "date=2026-03-04")
    for delivery in (1, 1, 2):
        deliveries.upsert_corrections(spark, corrections, store, "later", delivery)
        assert_same_rows(
            deliveries.read_stored_events(spark, store).select(
                "event_id", "date", "state"
            ),
            EXPECTED_CORRECTIONS,
        )
    assert (
        list_data_files(tmp_path / "store" / "events" / "date=2026-03-04")
        == untouched_files
    )
    (reject,) = read_output_lines(tmp_path / "store" / "quarantine" / "delivery=1")
    assert json.loads(reject)["error_code"] == "amount_not_finite"


def test_upsert_recovers_partition_left_empty_by_crash(
    spark, store, corrections, monkeypatch
):
    def truncate_partition_and_crash(df, path, _):
        replace_table(df.drop("date").limit(0), f"{path}/date=2026-03-02")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(deliveries, "replace_partitions", truncate_partition_and_crash)
        deliveries.upsert_corrections(spark, corrections, store, "later", 1)
    deliveries.upsert_corrections(spark, corrections, store, "later", 1)
    assert_same_rows(
        deliveries.read_stored_events(spark, store).select("event_id", "date", "state"),
        EXPECTED_CORRECTIONS,
    )


def test_delivery_numbers_cannot_decrease_or_be_reused(
    spark, store, corrections, tmp_path
):
    deliveries.merge_new_events(spark, corrections, store, "later", 2)
    with pytest.raises(ValueError, match="other rows"):
        deliveries.merge_new_events(
            spark,
            write_log(tmp_path / "other.parquet", [event("e9")]),
            store,
            "later",
            2,
        )
    with pytest.raises(ValueError, match="above 2"):
        deliveries.upsert_corrections(spark, corrections, store, "later", 1)
    with pytest.raises(FileExistsError):
        deliveries.start_store(spark, corrections, store, "again")


def test_upsert_rejects_used_delivery_number_unless_rerun(
    spark, store, corrections, tmp_path
):
    other_log_path = write_log(tmp_path / "other.parquet", [event("e9")])
    deliveries.merge_new_events(spark, other_log_path, store, "later", 1)
    deliveries.upsert_corrections(spark, corrections, store, "later", 2)
    files_before = list_data_files(tmp_path / "store")
    for path, delivery in [(corrections, 1), (other_log_path, 1), (other_log_path, 2)]:
        with pytest.raises(ValueError, match="already used"):
            deliveries.upsert_corrections(spark, path, store, "later", delivery)
    deliveries.upsert_corrections(
        spark,
        shutil.copy(corrections, f"{tmp_path}/renamed.parquet"),
        store,
        "later",
        2,
    )
    assert list_data_files(tmp_path / "store") == files_before


def test_user_totals_reflect_corrections_after_crash_and_rerun(
    spark, store, corrections, tmp_path, monkeypatch
):
    deliveries.refresh_user_totals(spark, store)
    deliveries.upsert_corrections(spark, corrections, store, "later", 1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr("tillwright.sinks.upsert.mark", stop)
        deliveries.refresh_user_totals(spark, store)
    assert_same_rows(
        deliveries.user_totals_table(store).read(spark),
        [("u1", 3, 30.0), ("u3", 1, 10.0)],
    )

    for _ in range(2):
        deliveries.upsert_corrections(spark, corrections, store, "later", 1)
        assert_same_rows(
            deliveries.refresh_user_totals(spark, store)["totals"], [("u1", 5, 65.0)]
        )

    second_log_path = write_log(
        tmp_path / "second.parquet",
        [event("e3", user_id="u3"), event("e5", event="view", amount="0")],
    )
    deliveries.upsert_corrections(spark, second_log_path, store, "later", 2)
    deliveries.merge_new_events(
        spark,
        write_log(tmp_path / "third.parquet", [event("e6", user_id="u6")]),
        store,
        "",
        3,
    )
    expected = [("u1", 3, 30.0), ("u3", 1, 10.0), ("u6", 1, 10.0)]
    assert_same_rows(deliveries.refresh_user_totals(spark, store)["totals"], expected)


def test_retracting_extreme_amount_preserves_total_precision(spark, store, tmp_path):
    for delivery, amount in enumerate(["1e30", "1.5"], 1):
        correction_path = write_log(
            tmp_path / f"{delivery}.parquet", [event("e1", amount=amount)]
        )
        deliveries.upsert_corrections(spark, correction_path, store, "later", delivery)
        totals_df = deliveries.refresh_user_totals(spark, store)["totals"]
    assert_same_rows(totals_df, [("u1", 3, 21.5), ("u3", 1, 10.0)])


def test_upsert_table_skips_versions_before_latest_snapshot(spark, tmp_path):
    table = VersionedUpsertTable(
        str(tmp_path), "key string, value int", ["key"], snapshot_every=2
    )
    change_batches = [
        "('a', 1, false), ('b', 1, false)",
        "('a', 2, false)",
        "('b', 0, true)",
        "('c', 4, false)",
    ]
    for version, values in enumerate(change_batches):
        table.apply(
            version,
            spark.sql(f"SELECT * FROM VALUES {values} AS t(key, value, withdrawn)"),
        )
    current_df = table.read(spark)
    assert_same_rows(current_df, [("a", 2), ("c", 4)])
    assert {path.split("/")[-2] for path in current_df.inputFiles()} == {
        "version=2",
        "version=3",
    }


def test_read_keys_prunes_unrelated_buckets(spark, tmp_path):
    table = deliveries.user_totals_table(str(tmp_path))
    users_df = spark.range(500).selectExpr(
        "concat('u', id) AS user_id", "id AS purchases", "1D AS purchase_total"
    )
    table.apply(0, users_df)
    keys_df = users_df.filter("user_id = 'u7'")
    target_bucket = f"bucket={keys_df.select(table.bucket).first()[0]}"
    assert (
        corrupt_files(
            path
            for path in list_data_files(tmp_path)
            if path.parent.name != target_bucket
        )
        > 20
    )
    assert_same_rows(table.read_keys(keys_df), [("u7", 7, 1.0)])


def test_reload_overwrites_only_affected_hour_partitions(spark, tmp_path):
    table_path = tmp_path / "hourly"
    first_log_path = write_log(
        tmp_path / "a.parquet",
        [
            event("e1", ts=make_timestamp(1, 8)),
            event("e2", ts=make_timestamp(1)),
            event("e3", ts=make_timestamp(1)),
        ],
    )
    later_log_path = write_log(
        tmp_path / "b.parquet",
        [event("e4", ts=make_timestamp(1)), event("e1", ts=make_timestamp(2))],
    )
    hourly.reload_hours(spark, first_log_path, str(table_path), "first")
    untouched_files = list_data_files(table_path / "date=2026-03-01" / "hour=08")

    report = hourly.reload_hours(spark, later_log_path, str(table_path), "later")

    assert report == {
        "replaced": ["date=2026-03-01/hour=09"],
        "added": ["date=2026-03-02/hour=09"],
    }
    assert (
        list_data_files(table_path / "date=2026-03-01" / "hour=08") == untouched_files
    )
    stored_df = read_table(spark, str(table_path), "event_id string, hour string")
    assert_same_rows(stored_df, [("e1", "08"), ("e4", "09"), ("e1", "09")])


def test_compaction_preserves_every_date(spark, data_dir):
    rows_by_date = defaultdict(list)
    for row in plain.clean_events(data_dir):
        rows_by_date[plain.bangkok_date(row)].append(row)
    expected = [
        (
            date,
            len(rows),
            len({row.instant.astimezone(plain.BANGKOK).hour for row in rows}),
            len({row.user_id for row in rows}),
            float(sum(row.value for row in rows if row.kind == "purchase")),
        )
        for date, rows in rows_by_date.items()
    ]
    result = collect_rows(maintenance.compact_hourly_to_daily(spark, data_dir))
    assert_same_rows([row[:5] for row in result], expected)
    assert all(
        files_before >= hours and files_after == 1
        for _, _, hours, _, _, files_before, files_after in result
    )


def test_compaction_splits_large_partition_and_publishes_only_verified_output(
    spark, tmp_path, monkeypatch
):
    hourly_path = str(tmp_path / "hourly")
    daily_path = str(tmp_path / "daily")
    events = [
        event(f"e{number}", ts=make_timestamp(1 if number else 2, number % 8))
        for number in range(401)
    ]
    hourly.reload_hours(
        spark, write_log(tmp_path / "log.parquet", events), hourly_path, "log"
    )
    report = hourly.compact_to_daily(spark, hourly_path, daily_path, rows_per_file=100)
    assert report["files_after"] == {"2026-03-01": 4, "2026-03-02": 1}

    def read_with_missing_row(session, path, schema):
        return read_table(session, path, schema).filter("event_id != 'e7'")

    monkeypatch.setattr(hourly, "read_table", read_with_missing_row)
    with pytest.raises(hourly.CompactionError):
        hourly.compact_to_daily(spark, hourly_path, daily_path)
    assert hourly.get_published_path(spark, daily_path) == report["published"]


def test_compaction_preserves_all_source_columns(spark, tmp_path):
    feed_path = write_lines(
        tmp_path / "feed.jsonl",
        [event("e1", channel="web"), event("e2", ts=make_timestamp(1, 10))],
    )
    loads.hourly_load(spark, feed_path, str(tmp_path / "hourly"))
    hourly_path = str(tmp_path / "hourly" / "events")
    published_path = hourly.compact_to_daily(
        spark, hourly_path, str(tmp_path / "daily")
    )["published"]
    assert_same_rows(
        *(
            read_table(spark, path, loads.HOURLY_SCHEMA)
            for path in (published_path, hourly_path)
        )
    )


def test_batch_load_resumed_in_small_passes_after_crash_matches_reference_sql(
    spark, odd_data, tmp_path, monkeypatch
):
    log_path = f"{odd_data}/shop_events.parquet"
    output_path = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(batches.BatchLoader, "record", stop)
        batches.resume_load(spark, log_path, output_path)
    expected = run_sql(load_sql_queries()["resume_batch_load"], odd_data)[1]
    assert_same_rows(
        batches.resume_load(spark, log_path, output_path, days_per_pass=4)["batches"],
        expected,
    )
    files_before = list_data_files(tmp_path)
    assert batches.resume_load(spark, log_path, output_path)["loaded_dates"] == []
    assert list_data_files(tmp_path) == files_before


def test_late_rows_for_completed_batch_are_reported(spark, tmp_path):
    reports = [
        batches.resume_load(
            spark,
            write_log(tmp_path / f"{row_count}.parquet", [event()] * row_count),
            str(tmp_path / "out"),
        )
        for row_count in (1, 2)
    ]
    assert [(report["failed"], report["outgrown_dates"]) for report in reports] == [
        (False, []),
        (True, ["2026-03-01"]),
    ]


def test_batch_with_late_rows_can_be_reopened(spark, tmp_path):
    def make_event_on_day(day: int, event_id: str, **overrides) -> dict:
        return event(
            event_id, received_at=datetime(2026, 3, day, tzinfo=UTC), **overrides
        )

    output_path = str(tmp_path / "out")
    rows = [
        make_event_on_day(1, "e1"),
        make_event_on_day(2, "e2"),
        make_event_on_day(3, "e3"),
    ]
    batches.resume_load(spark, write_log(tmp_path / "early.parquet", rows), output_path)
    untouched_files = list_data_files(
        tmp_path / "out" / "events" / "batch_date=2026-03-01"
    )
    rows += [
        make_event_on_day(2, "e1"),
        make_event_on_day(2, "e3", amount="-1"),
        make_event_on_day(2, "e4"),
    ]
    with pytest.raises(ValueError, match="all rows of 2026-03-03"):
        batches.resume_load(
            spark,
            write_log(tmp_path / "part.parquet", rows[3:]),
            output_path,
            reopen=True,
        )

    report = batches.resume_load(
        spark, write_log(tmp_path / "late.parquet", rows), output_path, reopen=True
    )

    assert (report["failed"], report["loaded_dates"]) == (
        False,
        ["2026-03-02", "2026-03-03"],
    )
    expected = [
        ("2026-03-01", 1, 0, 0, 1),
        ("2026-03-02", 4, 1, 1, 2),
        ("2026-03-03", 1, 1, 0, 0),
    ]
    assert_same_rows(report["batches"], expected)
    assert (
        list_data_files(tmp_path / "out" / "events" / "batch_date=2026-03-01")
        == untouched_files
    )


def test_new_batch_shuffles_only_candidate_duplicate_ids(spark, tmp_path):
    next_day = datetime(2026, 3, 2, tzinfo=UTC)
    rows = [event(f"e{number}") for number in range(5000)] + [event(None)]
    rows += [
        event(event_id, received_at=next_day) for event_id in ("e17", None, "e9000")
    ]
    loader = batches.BatchLoader(create_log_df(spark, rows), str(tmp_path))
    loader.record(loader.write(["2026-03-01"]))
    assert_same_rows(loader.earlier_ids(["2026-03-02"]), [("e17",), (None,)])


def test_quality_gate_publishes_held_date_when_threshold_is_raised(spark, tmp_path):
    next_day = datetime(2026, 3, 1, 17, tzinfo=UTC)
    output_path = str(tmp_path / "gated")
    log_path = write_log(
        tmp_path / "log.parquet",
        [event("e1"), event("x2"), event("e3", received_at=next_day)],
    )

    def read_ids(table_name: str) -> list[str]:
        return sorted(
            row.event_id
            for row in read_table(
                spark, f"{output_path}/{table_name}", gates.GATED_SCHEMA
            ).collect()
        )

    assert gates.gate_by_day(spark, log_path, output_path)["held_dates"] == [
        "2026-03-01"
    ]
    assert (read_ids("published"), read_ids("held"), read_ids("quarantine")) == (
        ["e3"],
        ["e1"],
        ["x2"],
    )
    gates.gate_by_day(spark, log_path, output_path, max_reject_rate=0.5)
    assert (read_ids("published"), read_ids("held"), read_ids("quarantine")) == (
        ["e1", "e3"],
        [],
        ["x2"],
    )


def test_publish_normalized_is_all_or_nothing(spark, tmp_path):
    output_path = tmp_path / "normalized"
    valid_event = event(event="View ", amount=" 1_0")
    report = gates.publish_normalized(
        spark,
        write_log(tmp_path / "a.parquet", [valid_event, event(amount="")]),
        str(output_path),
    )
    assert (report["failed"], report["failures"], output_path.exists()) == (
        True,
        {"bad_amount": 1},
        False,
    )
    assert not gates.publish_normalized(
        spark, write_log(tmp_path / "b.parquet", [valid_event]), str(output_path)
    )["failed"]
    assert_same_rows(
        spark.read.parquet(str(output_path)).select("event", "amount"),
        [("view ", 10.0)],
    )


def test_quarantine_files_are_compacted_and_replayed(spark, tmp_path):
    # Synthetic rejects; the last is deliberately truncated.
    repairable = json.dumps(event(" E1", ts="2026-03-01T23:30 "))
    unrepairable = json.dumps(event("e2", ts="2026-03-02"))
    truncated = '{"event_id": '
    write_lines(
        tmp_path / "old" / "rejects.jsonl",
        [repairable, unrepairable, "", truncated, truncated],
    )
    write_lines(
        tmp_path / "old" / "date=2026-03-01" / "rejects.jsonl",
        [f" {repairable}", repairable],
    )

    report = quarantine.compact_quarantine(
        spark, str(tmp_path / "old"), str(tmp_path / "compact")
    )
    expected = [
        (repairable, 3, 2, "event_id_prefix"),
        (unrepairable, 1, 1, "ts_no_timezone"),
        (truncated.strip(), 2, 1, "malformed"),
    ]
    assert_same_rows(report["lines"], expected)
    assert read_output_lines(tmp_path / "compact" / "date=unknown") == [
        truncated.strip()
    ]

    for _ in range(2):
        quarantine.replay_quarantine(
            spark, str(tmp_path / "old"), str(tmp_path / "new")
        )
    recovered_df = read_table(
        spark, str(tmp_path / "new" / "events"), "event_id string, ts string"
    )
    assert_same_rows(recovered_df, [("e1", "2026-03-01T23:30+07:00")])
    assert read_output_lines(tmp_path / "new" / "quarantine") == sorted(
        [unrepairable, truncated]
    )
