"""Tests that column expressions match the Python reference implementation on edge-case and fuzzed values."""

import sys
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.compare import assert_same_rows
from tests.made_up import EDGE_CASE_VALUES, create_column_df, fuzz_values
from tillwright.functions import calendar
from tillwright.functions.amounts import parse_number
from tillwright.functions.text import WHITESPACE, is_event_id, normalize_event_type
from tillwright.functions.timestamps import extract_valid_date
from tillwright.operators.values import with_parsed_timestamp


def test_whitespace_matches_python_isspace():
    assert set(WHITESPACE) == {
        char for char in map(chr, range(sys.maxunicode + 1)) if char.isspace()
    }


def test_normalize_event_type(spark):
    events = EDGE_CASE_VALUES["event"]
    normalized_df = create_column_df(spark, "event", events).select(
        "event", normalize_event_type(F.col("event"))
    )
    assert_same_rows(
        normalized_df, [(event, event and event.strip().lower()) for event in events]
    )


def test_parse_number(spark):
    texts = fuzz_values(EDGE_CASE_VALUES["amount"], "0123456789_.eE+- infaty\t,", 5000)
    parsed_df = create_column_df(spark, "text", texts).select(
        "text", parse_number(F.col("text"))
    )
    assert_same_rows(parsed_df, [(text, plain.number(text)) for text in texts])


def test_long_values_do_not_cause_regex_stack_overflow(spark):
    digits = "1_" * 50_000 + "1"
    text = F.col("text")
    result = create_column_df(spark, "text", [digits]).select(
        parse_number(text), is_event_id(F.concat(F.lit("e"), text))
    )
    assert tuple(result.first()) == (float("inf"), True)


def test_with_parsed_timestamp(spark):
    def to_epoch_micros(dt: datetime) -> int:
        return (dt - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)

    def expected_row(text: str | None) -> tuple:
        dt = plain.timestamp(text)
        wall_clock_micros = dt and to_epoch_micros(dt.replace(tzinfo=UTC))
        if dt is None or dt.tzinfo is None:
            return text, wall_clock_micros, None, None
        return (
            text,
            wall_clock_micros,
            dt.utcoffset() // timedelta(minutes=1),
            to_epoch_micros(dt),
        )

    texts = fuzz_values(EDGE_CASE_VALUES["ts"], "0123456789-:T Z+.,", 20_000)
    parsed_df = with_parsed_timestamp(create_column_df(spark, "ts", texts)).select(
        "ts", F.unix_micros("wall_clock"), "offset_minutes", F.unix_micros("instant")
    )
    assert_same_rows(parsed_df, map(expected_row, texts))


def test_extract_valid_date_requires_zero_padded_calendar_date(spark):
    valid_dates = {
        "2026-03-08": "2026-03-08",
        "2024-02-29 junk": "2024-02-29",
        "0001-01-01T": "0001-01-01",
    }
    malformed_dates = [
        None,
        "",
        "2026-03",
        "20260308T10Z",
        "2026-3-08T",
        " 2026-03-08",
        "-026-03-08",
    ]
    invalid_dates = [*malformed_dates, "2026-02-30", "0000-01-01"]
    result = create_column_df(spark, "ts", [*valid_dates, *invalid_dates]).select(
        "ts", extract_valid_date(F.col("ts"))
    )
    assert dict(result.collect()) == valid_dates | dict.fromkeys(
        invalid_dates, "unknown"
    )


@pytest.mark.parametrize(
    "zone", ["UTC", "Asia/Bangkok", "Asia/Kathmandu", "America/New_York"]
)
@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    moments=st.lists(
        st.datetimes(datetime(1950, 1, 1), datetime(9999, 12, 30)), min_size=50
    )
)
def test_calendar_fields(spark, zone, moments):
    def expected_row(instant: datetime) -> tuple:
        local = instant.astimezone(ZoneInfo(zone))
        monday = local.date() - timedelta(days=local.weekday())
        return (
            local.replace(tzinfo=None, fold=0),
            monday,
            f"{local:%F}",
            f"{local:%H:%M}",
            instant.isoformat(),
        )

    new_york_dst_gap = datetime(2026, 3, 8, 2, 30)
    instants = [dt.replace(tzinfo=UTC) for dt in (*moments, new_york_dst_gap)]
    instant = F.col("instant")
    result = create_column_df(spark, "instant", instants).select(
        calendar.local_time(instant, zone),
        calendar.week_start(calendar.local_date(instant, zone)),
        calendar.format_date(calendar.period_index(instant, calendar.HOUR, zone)),
        calendar.format_minute(calendar.period_index(instant, calendar.MINUTE, zone)),
        calendar.format_utc_timestamp(instant),
    )
    assert_same_rows(result, map(expected_row, instants))
