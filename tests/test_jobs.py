"""End-to-end tests of the batch jobs on JSON Lines files: example results, reruns and output files."""

import json
from pathlib import Path

import pytest

from tests import plain
from tests.compare import assert_same_rows, run_sql
from tests.made_up import list_data_files, event, read_output_lines, write_lines
from tillwright.plans import exports, feeds, loads, reports
from tillwright.queries.restated import load_sql_queries
from tillwright.sources.jsonl import MalformedInputError
from tillwright.sources.parquet import read_date_partition, read_table

# Synthetic events for one weekend in June: event ID, user ID, event type, amount, and day and time with UTC offset.
EXAMPLE_EVENTS = [
    ("e41", "u52", "view", 0, "05T18:20:00+07:00"),
    ("e42", "u52", "purchase", 48.25, "05T18:20:40+07:00"),
    ("e43", "u17", "purchase", -6.0, "05T21:45:00+07:00"),
    ("e44", "u17", " PURCHASE", 310, "05T17:30:00Z"),
    ("e45", "u96", "purchase", "1_000", "06T08:15:00+07:00"),
    ("e42", "u52", "purchase", 48.25, "05T18:20:40+07:00"),
    ("e46", "u52", "purchase", 9.5, "06T23:59:59"),
    ("e43", "u17", "purchase", 6.0, "06T07:00:00+07:00"),
    ("e47", "u96", "refund", -250.0, "07T01:05:00-04:00"),
    ("e48", "u52", "purchase", 3.75, "07T12:40:00+07:00"),
    ("e49", "u17", "click", None, "07T12:41:00+07:00"),
]
EXAMPLE_LINES = [
    json.dumps(dict(zip(plain.FIELDS, (*row[:4], f"2026-06-{row[4]}"))))
    for row in EXAMPLE_EVENTS
]
REJECTED_LINES = [EXAMPLE_LINES[2], EXAMPLE_LINES[6], EXAMPLE_LINES[10]]
# Synthetic line, deliberately truncated.
TRUNCATED_LINE = '{"event_id": "e0'


@pytest.fixture
def feed(tmp_path) -> str:
    write_lines(tmp_path / "feed" / "1.jsonl", [*EXAMPLE_LINES[:5], TRUNCATED_LINE])
    write_lines(tmp_path / "feed" / "2.jsonl", [*EXAMPLE_LINES[5:], "", TRUNCATED_LINE])
    return str(tmp_path / "feed")


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def count_rows_per_day(spark, output_dir: Path) -> dict[int, int]:
    daily_counts_df = (
        read_table(spark, str(output_dir / "events"), "event_id string, date string")
        .groupBy("date")
        .count()
    )
    return {int(date[-2:]): count for date, count in daily_counts_df.collect()}


def test_validated_revenue(spark, feed, out):
    for run in (1, 2):
        report = reports.validated_revenue(spark, feed, str(out))
        assert_same_rows(report.pop("revenue"), [("u52", 52.0), ("u96", 1000.0)])
        assert report.pop("errors") == {
            "event_not_allowed": 1,
            "purchase_amount": 1,
            "ts_no_timezone": 1,
        }
        assert report == {
            "total": 11,
            "deduped": 9,
            "valid": 6,
            "invalid": 3,
            "malformed": 2,
        }
        assert read_output_lines(out / "quarantine") == sorted(REJECTED_LINES * run)
        assert read_output_lines(out / "malformed") == [TRUNCATED_LINE] * 2


def collect_metrics(report) -> dict[str, float]:
    return {
        user_id or metric: value
        for metric, user_id, value in report["metrics"].collect()
    }


def test_purchase_report(spark, feed):
    report = reports.purchase_report(spark, feed)
    overall = {
        "total_records": 11,
        "after_dedupe": 9,
        "purchase_records": 5,
        "total_purchase": 1055.5,
    }
    assert collect_metrics(report) == overall | {"u52": 61.5, "u17": -6, "u96": 1000}
    assert [row.line for row in report["malformed"].collect()] == [TRUNCATED_LINE] * 2


def test_purchase_activity(spark, feed):
    overall = {"total_records": 11, "after_dedupe": 9, "purchase_total": 1055.5}
    assert collect_metrics(reports.purchase_activity(spark, feed)) == overall | {
        "u52": 4,
        "u17": 2,
        "u96": 1,
    }


def test_duplicate_audit(spark, feed):
    report = reports.duplicate_audit(spark, feed)
    assert_same_rows(report["overall"], [(11, 9, 7, 1109.75, 5, 1055.5)])
    assert_same_rows(report["repeated_ids"], [("e42", 2), ("e43", 2)])
    expected_raw_purchases = [("u52", 4, 109.75), ("u17", 2, 0.0), ("u96", 1, 1000.0)]
    assert_same_rows(report["raw_purchases_by_user"], expected_raw_purchases)


def test_user_stats_normalizes_event_type(spark, feed):
    expected = [("u52", 3, 61.5), ("u17", 2, 304.0), ("u96", 1, 1000.0)]
    assert_same_rows(reports.user_stats(spark, "PURCHASE", feed)["users"], expected)


def test_minute_counts(spark, feed):
    minutes = reports.minute_counts(spark, feed)["minutes"].collect()
    assert len(minutes) == 9 and ("2026-06-05", "18", "18:20", 3) in minutes


def test_daily_load_overwrites_only_affected_partitions_and_rejects(
    spark, feed, out, tmp_path
):
    for _ in range(2):
        loads.daily_load(spark, feed, str(out))
        assert count_rows_per_day(spark, out) == {5: 3, 6: 1, 7: 2}
    untouched_files = list_data_files(out / "events" / "date=2026-06-06")

    late_event = event("e9", ts="2026-06-05T23:00:00-05:00", points=3, basket=["k1"])
    loads.daily_load(
        spark, write_lines(tmp_path / "later.jsonl", [late_event]), str(out)
    )

    (row,) = read_date_partition(
        spark, str(out / "events"), loads.DAILY_SCHEMA, "2026-06-05"
    ).collect()
    assert (row.event_id, row.extra) == ("e9", {"points": "3", "basket": '["k1"]'})
    assert list_data_files(out / "events" / "date=2026-06-06") == untouched_files
    assert read_output_lines(out / "rejects") == REJECTED_LINES


def test_hourly_load(spark, feed, out):
    for _ in range(2):
        report = loads.hourly_load(spark, feed, str(out))
    assert (
        report["valid"],
        report["folders"],
        len(list_data_files(out / "events")),
    ) == (6, 4, 4)
    row = (
        read_table(spark, str(out / "events"), loads.HOURLY_SCHEMA)
        .filter("event_id = 'e44'")
        .first()
    )
    assert row[-5:] == (
        "2026-06-05T17:30:00+00:00",
        "2026-06-06",
        "00",
        "2026-06-06",
        "00",
    )


def test_route_by_date_rerun_duplicates_only_quarantined_lines(spark, feed, out):
    for _ in range(2):
        loads.route_by_date(spark, feed, str(out))
    assert count_rows_per_day(spark, out) == {5: 4, 6: 2, 7: 2}
    for day, line in zip((5, 6, 7), REJECTED_LINES):
        assert (
            read_output_lines(out / "quarantine" / f"date=2026-06-0{day}") == [line] * 2
        )


def test_daily_export(spark, feed, out):
    for _ in range(2):
        exports.daily_export(spark, feed, str(out))
    assert count_rows_per_day(spark, out) == {5: 4, 6: 2, 7: 3}
    assert read_output_lines(out / "malformed") == [TRUNCATED_LINE] * 2


def test_clean_and_profile(spark, feed, out):
    write_lines(
        Path(feed) / "3.jsonl", [event("e50", amount=None, ts="yesterday", gift=True)]
    )
    report = exports.clean_and_profile(spark, feed, str(out))
    assert (report["types_before"]["ts"], report["types_after"]["ts"]) == (
        "string",
        "timestamp",
    )
    null_counts = {name: count for name, count in report["nulls"].items() if count}
    assert null_counts == {"ts": 1, "event_date": 1, "event_hour": 1, "gift": 11}
    assert sorted(row.event_id for row in report["duplicates"].collect()) == [
        "e42",
        "e42",
        "e43",
        "e43",
    ]
    events_df = spark.read.parquet(str(out / "events"))
    assert (events_df.count(), events_df.filter("gift").count()) == (10, 1)


@pytest.mark.parametrize(
    "job",
    [
        reports.validated_revenue,
        loads.daily_load,
        loads.typed_daily_load,
        loads.basket_load,
        feeds.append_to_feed,
        loads.hourly_load,
        loads.route_by_date,
        exports.daily_export,
        exports.clean_and_profile,
        exports.jsonl_to_parquet,
    ],
)
def test_strict_jobs_fail_before_any_write(spark, feed, out, job):
    with pytest.raises(MalformedInputError):
        job(spark, feed, str(out), strict=True)
    assert not out.exists()


def test_daily_load_from_jsonl_matches_reference_sql_on_archive(
    spark, settings, odd_data, tmp_path, out
):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    lines = [
        row["line"]
        for row in sorted(
            plain.read_table_rows(odd_data, "event_lines"), key=lambda row: row["seq"]
        )
    ]
    for start in range(0, len(lines), 250):
        write_lines(
            tmp_path / "files" / f"{start:04}.jsonl", lines[start : start + 250]
        )
    loads.daily_load(spark, str(tmp_path / "files"), str(out))
    events_df = read_table(spark, str(out / "events"), loads.DAILY_SCHEMA).drop("extra")
    assert_same_rows(
        events_df, run_sql(load_sql_queries()["job_daily_load"], odd_data)[1]
    )
