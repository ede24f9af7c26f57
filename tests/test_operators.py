"""Unit tests for the time column, filter and aggregation operators."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.made_up import create_column_df, event, create_lines_df, create_log_df
from tillwright.operators import event_time, filters
from tillwright.operators.aggregates import aggregate_group_totals
from tillwright.operators.dedupe import keep_first
from tillwright.sources.jsonl import select_records_with_keys

NEW_YORK_EVENING = "2026-01-13T20:30:00.250-05:00"


@pytest.mark.parametrize(
    ("operator", "added"),
    [
        (
            event_time.with_local_time,
            (datetime(2026, 1, 14, 8, 30, 0, 250_000), "2026-01-14"),
        ),
        (event_time.with_wall_clock_fields, ("2026-01-13", "20", "20:30")),
        (
            event_time.enrich_time,
            ("2026-01-14T01:30:00.250000+00:00", "2026-01-14", "08"),
        ),
    ],
)
def test_event_date_depends_on_time_zone(spark, operator, added):
    assert_same_rows(
        create_column_df(spark, "ts", [NEW_YORK_EVENING]).transform(operator),
        [(NEW_YORK_EVENING, *added)],
    )


@pytest.mark.parametrize(
    ("ts", "status"), [("2026-03-01", "ts_no_timezone"), (None, "ts_format")]
)
def test_strict_time_conversion_raises_even_if_column_is_pruned(spark, ts, status):
    assert (
        event_time.with_utc_time(create_log_df(spark, [event()]), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match=status):
        event_time.with_utc_time(
            create_log_df(spark, [event(), event(ts=ts)]), strict=True
        ).count()


def test_event_filters_match_exact_or_normalized_value(spark):
    events = create_column_df(spark, "event", ["refund", " Refund\t", "refunds", None])
    flags = events.select(filters.is_event("refund"), filters.is_kind("REFUND"))
    assert_same_rows(
        flags, [(True, True), (False, True), (False, False), (False, False)]
    )


def test_keep_first_deduplicates_on_custom_key(spark):
    events = create_log_df(
        spark,
        [
            event("e1", user_id=None),
            event("e2"),
            event("e3", user_id=None),
            event("e4"),
        ],
    )
    assert_same_rows(
        keep_first(events, ["user_id"]).select("event_id"), [("e1",), ("e2",)]
    )


def test_global_totals_return_one_row_even_if_nothing_matches(spark):
    events = create_log_df(
        spark, [event(), event(amount="junk"), event(event="refund", amount="-4")]
    )
    assert_same_rows(aggregate_group_totals(events, []), [(3, 6.0)])
    assert_same_rows(
        aggregate_group_totals(events, [], where=filters.is_event("view")), [(0, 0.0)]
    )


def test_totals_accept_custom_group_and_value_keys(spark):
    records = [
        {"TS": "a", "points": 2},
        {"TS": "a", "points": True},
        {"TS": "a", "points": "true"},
        {"ts": "a"},
    ]
    totals = aggregate_group_totals(
        select_records_with_keys(create_lines_df(spark, records), ["TS", "points"]),
        ["TS"],
        "points",
    )
    assert_same_rows(totals, [("a", 3, 3.0), (None, 1, 0.0)])


def test_filter_conditions_can_reference_parsed_columns(spark):
    events = create_log_df(spark, [event("e1"), event("e2", ts=NEW_YORK_EVENING)])
    assert_same_rows(
        filters.filter_events(events, F.col("offset_minutes") < 0),
        events.filter("event_id = 'e2'"),
    )
