"""Tests for append-only feeds, versioned history tables and user erasure."""

import json
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import (
    list_data_files,
    event,
    create_log_df,
    read_output_lines,
    write_lines,
    write_log,
)
from tillwright.operators import ordered
from tillwright.plans import erasure, exports, feeds, history, loads
from tillwright.sinks.parquet import replace_table
from tillwright.sources.lines import read_lines
from tillwright.sources.parquet import read_table


def test_appended_deliveries_are_read_in_arrival_order(spark, tmp_path, as_if_large):
    for delivery in (2, 10):
        rows = [event(f"e{delivery}", seq=seq) for seq in (30, 10, 20)]
        exports.append_jsonl(
            spark,
            write_log(tmp_path / f"{delivery}.parquet", rows),
            f"{tmp_path}/feed",
            delivery,
        )
    records = [
        json.loads(row.line)
        for row in read_lines(spark, f"{tmp_path}/feed").orderBy("seq").collect()
    ]
    assert [(row["event_id"], row["seq"]) for row in records] == [
        (e, s) for e in ("e2", "e10") for s in (10, 20, 30)
    ]


def test_load_feed_keeps_first_arrival_across_reloads(spark, tmp_path):
    feed, out = tmp_path / "feed", tmp_path / "out"
    # Synthetic lines; the second is deliberately truncated.
    early = [
        event("e1", amount="-1"),
        '{"event_id": ',
        "",
        event("e2", channel="web"),
        event("e2", amount="2"),
    ]
    late = [event("e3"), event("e2", amount="3"), event("e1")]
    expected = [("e2", 9, 2, 10.0, "web"), ("e3", 10, 1, 10.0, None)]
    for run, (lines, delivery) in enumerate([(early, 9), (late, None)], 1):
        files_before = set(list_data_files(feed))
        feeds.append_to_feed(
            spark, write_lines(tmp_path / f"{run}.jsonl", lines), str(feed), delivery
        )
        report = feeds.load_feed(spark, str(feed), str(out))
        events_df = read_table(spark, f"{out}/events", feeds.FEED_TABLE_SCHEMA)
        assert_same_rows(
            events_df.select(
                "event_id", "delivery", "position", "amount", "extra.channel"
            ),
            expected[:run],
        )
        assert files_before < set(list_data_files(feed))
    assert [report[name] for name in ("total", "deduped", "valid", "invalid")] == [
        6,
        3,
        2,
        1,
    ]
    assert (
        read_output_lines(out / "rejects"),
        read_output_lines(feed / "_malformed"),
    ) == ([json.dumps(early[0])], [early[1]])
    with pytest.raises(ValueError, match="above 10"):
        feeds.append_to_feed(spark, f"{tmp_path}/1.jsonl", str(feed), 10)


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return list(Counter(df.select(F.spark_partition_id()).collect()).values())


def read_loaded_positions(spark, output_path: str) -> DataFrame:
    events_df = read_table(spark, f"{output_path}/events", feeds.FEED_TABLE_SCHEMA)
    return events_df.select("event_id", "delivery", "position")


def test_single_partition_delivery_is_parsed_in_parallel_and_keeps_order(
    spark, tmp_path, as_if_large, monkeypatch
):
    def spy_parse_ids(lines_df: DataFrame) -> DataFrame:
        partition_sizes.extend(count_rows_per_partition(lines_df))
        return original_parse_ids(lines_df)

    partition_sizes = []
    original_parse_ids = feeds.parse_ids
    monkeypatch.setattr(feeds, "parse_ids", spy_parse_ids)
    descending_df = spark.range(1299, -1, -1, 1).toDF("seq")
    feeds.append_records(
        descending_df.withColumn("line", F.to_json(F.struct("seq"))), f"{tmp_path}/feed"
    )

    stored_lines = [
        line
        for path in list_data_files(tmp_path / "feed" / "delivery=1")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["seq"] for line in stored_lines] == list(range(1300))
    assert sum(partition_sizes) == 1300 and max(partition_sizes) < 300


def test_positions_are_contiguous_across_files_and_splits_without_sorting_lines(
    spark, tmp_path, as_if_large, settings, monkeypatch
):
    def spy_checkpoint(df: DataFrame) -> DataFrame:
        sorted_row_counts.append(df.count())
        return original_checkpoint(df)

    expected = []
    for delivery, folder in [(0, ""), (2, "delivery=2"), (10, "delivery=10")]:
        ids = [f"e{delivery}_{number}" for number in range(600, 0, -1)]
        expected += [
            (event_id, delivery, position) for position, event_id in enumerate(ids, 1)
        ]
        for name, file_event_ids in [
            ("a", ids[:400]),
            ("b", []),
            ("c", ids[400:403]),
            ("d", [*ids[403:], "e0_1"]),
        ]:
            lines = [
                line for event_id in file_event_ids for line in (event(event_id), " ")
            ]
            write_lines(tmp_path / "feed" / folder / f"{name}.jsonl", ["", *lines])
    sorted_row_counts = []
    original_checkpoint = ordered.checkpoint
    monkeypatch.setattr(ordered, "checkpoint", spy_checkpoint)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "16k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    report = feeds.load_feed(spark, f"{tmp_path}/feed", f"{tmp_path}/out")

    assert (report["total"], report["valid"]) == (1803, 1800)
    assert_same_rows(read_loaded_positions(spark, f"{tmp_path}/out"), expected)
    assert 9 < sum(sorted_row_counts) < 50


def test_archived_feed_is_loaded_in_arrival_order(spark, tmp_path):
    arrivals = [(1, 10, "e1"), (2, 10, "e3"), (9, 2, "e1"), (5, 2, None), (3, 2, "e2")]
    rows = [
        {
            "seq": seq,
            "file_name": f"feed/delivery={delivery}/a.jsonl",
            "line": json.dumps(event(key)) if key else "",
        }
        for seq, delivery, key in arrivals
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "feed.parquet")
    feeds.load_feed(spark, f"{tmp_path}/feed.parquet", f"{tmp_path}/out")
    assert_same_rows(
        read_loaded_positions(spark, f"{tmp_path}/out"),
        [("e2", 2, 1), ("e1", 2, 2), ("e3", 10, 2)],
    )


def test_small_row_groups_make_file_splittable(spark, tmp_path, settings):
    replace_table(
        spark.range(0, 50_000, 1, 1), f"{tmp_path}/table", row_group_bytes=16 * 2**10
    )
    settings({"spark.sql.files.maxPartitionBytes": "32k"})
    partition_sizes = count_rows_per_partition(
        read_table(spark, f"{tmp_path}/table", "id bigint")
    )
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 25_000


def day(day_of_month: int) -> datetime:
    return datetime(2026, 3, day_of_month)


def make_event_on_day(day_of_month: int, event_id: str, **overrides) -> dict:
    return event(
        event_id, received_at=day(day_of_month).replace(tzinfo=UTC), **overrides
    )


def test_history_adds_versions_only_when_normalized_values_change(spark, tmp_path):
    path = str(tmp_path / "history")
    history.start_history(
        spark, write_log(tmp_path / "start.parquet", [make_event_on_day(1, "e1")]), path
    )
    reformatted = make_event_on_day(
        2, "e1", event=" Purchase", amount="1e1", ts="2026-03-01T02Z"
    )
    first = [
        reformatted,
        make_event_on_day(3, "e1", amount="12"),
        make_event_on_day(4, "e1", amount="nan"),
        make_event_on_day(4, "e2"),
    ]
    second = [make_event_on_day(5, "e1", amount="12.0"), make_event_on_day(6, "e1")]
    reports = [
        history.apply_delivery(create_log_df(spark, rows), path)
        for rows in (first, second, first)
    ]

    assert [(report["delivery"], report["already_applied"]) for report in reports] == [
        (1, False),
        (2, False),
        (1, True),
    ]
    assert_same_rows(
        history.read_history(spark, path).select(
            "event_id", "version", "amount", "valid_from", "valid_to"
        ),
        [
            ("e1", 1, 10.0, day(1), day(3)),
            ("e1", 2, 12.0, day(3), day(6)),
            ("e1", 3, 10.0, day(6), None),
            ("e2", 1, 10.0, day(4), None),
        ],
    )
    as_of_df = history.versions_in_force(spark, path, day(3).replace(tzinfo=UTC))[
        "events"
    ]
    assert_same_rows(as_of_df.select("event_id", "version"), [("e1", 2)])
    (reject,) = read_output_lines(tmp_path / "history" / "quarantine")
    assert json.loads(reject)["error_code"] == "amount_not_finite"


class SimulatedCrash(Exception):
    """Simulates a crash of the whole application."""


@pytest.mark.parametrize("stop_before", [None, "_STAGED", "_PUBLISHED", "_CLEARED"])
def test_erasure_removes_all_user_data_even_after_crash(
    spark, tmp_path, monkeypatch, stop_before
):
    def make_user_event(day_of_month: int, user_id: str, **overrides) -> dict:
        return event(
            f"e{day_of_month}",
            user_id=user_id,
            ts=f"2026-03-0{day_of_month}T10Z",
            **overrides,
        )

    def mark_or_crash(session, path: str) -> None:
        if path.endswith(stop_before):
            raise SimulatedCrash
        original_mark(session, path)

    retained_rejects = [
        json.dumps(make_user_event(1, "u70261", amount="0")),
        json.dumps(make_user_event(1, "guest", note="瀦")),
    ]
    valid_events = [
        make_user_event(1, "u7026"),
        make_user_event(1, "u1", channel="web"),
        make_user_event(2, "u7026"),
        make_user_event(3, "u70261"),
    ]
    lines = [
        *valid_events,
        make_user_event(1, " U7026"),
        make_user_event(2, "guest", note="for u7026!"),
        *retained_rejects,
    ]
    loads.route_by_date(
        spark, write_lines(tmp_path / "feed.jsonl", lines), str(out := tmp_path / "out")
    )
    store_paths = (f"{out}/events", f"{out}/quarantine")
    untouched_files = list_data_files(out / "events" / "date=2026-03-03")
    if stop_before:
        original_mark = erasure.mark
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(erasure, "mark", mark_or_crash)
            erasure.erase_users(spark, *store_paths, ["u7026"])

    erasure.erase_users(spark, *store_paths, ["u7026"])

    assert read_output_lines(out / "quarantine") == sorted(retained_rejects)
    stored_rows = [
        row
        for path in list_data_files(out / "events")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert [(row["user_id"], row["extra"]) for row in stored_rows] == [
        ("u1", [("channel", "web")]),
        ("u70261", []),
    ]
    assert list_data_files(out / "events" / "date=2026-03-03") == untouched_files
    assert erasure.erase_users(spark, *store_paths, ["u7026"])["erased"] == 0


def test_erasure_rejects_missing_store_or_unsupported_layout(spark, tmp_path):
    loads.hourly_load(
        spark,
        write_lines(tmp_path / "feed.jsonl", [event(), event("x")]),
        f"{tmp_path}/out",
    )
    (tmp_path / "empty").mkdir()
    for store_names in [
        ("out/events", "empty"),
        ("empty", "out/rejects"),
        ("empty", "misspelled"),
    ]:
        with pytest.raises(ValueError, match="date= folders|no store"):
            erasure.erase_users(
                spark, *(f"{tmp_path}/{name}" for name in store_names), ["u1"]
            )
