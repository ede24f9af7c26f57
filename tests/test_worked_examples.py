"""Test reports against hand-computed results, using small synthetic datasets that target boundary conditions."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tests.made_up import write_data_dir
from tillwright.queries import (
    business,
    duplicates,
    files,
    maintenance,
    operations,
    times,
)

# Bangkok midnight between Sunday, March 1 and Monday, March 2, expressed in UTC.
MIDNIGHT = datetime(2026, 3, 1, 17)
SUNDAY, MONDAY = "2026-03-01", "2026-03-02"
TICK, SECOND, MINUTE, HOUR, DAY = (
    timedelta(**{unit: 1})
    for unit in ("microseconds", "seconds", "minutes", "hours", "days")
)
NO_DELAY = timedelta(0)


def row(
    user_id: str,
    amount: float,
    offset: timedelta = NO_DELAY,
    delay: timedelta = NO_DELAY,
    **overrides,
) -> dict:
    """Build an event at `MIDNIGHT + offset`: a view if `amount` is zero, a purchase if positive, otherwise a refund."""
    instant = (MIDNIGHT + offset).replace(tzinfo=UTC)
    kind = "view" if amount == 0 else "purchase" if amount > 0 else "refund"
    fields = {
        "user_id": user_id,
        "event": kind,
        "amount": str(amount),
        "ts": instant.isoformat(),
    }
    return fields | {"received_at": instant + delay} | overrides


def make_sequenced_rows(rows: tuple[dict, ...]) -> list[dict]:
    """Assign row N the `seq` N and the default `event_id` eN, and return the rows in reverse order."""
    return [
        {"seq": seq, "event_id": f"e{seq}"} | record
        for seq, record in enumerate(rows, 1)
    ][::-1]


@pytest.fixture
def log(tmp_path):
    return lambda *rows, resent=(): write_data_dir(
        tmp_path,
        shop_events=make_sequenced_rows(rows),
        event_resends=make_sequenced_rows(resent),
    )


@pytest.fixture
def two_days(log) -> str:
    return log(
        row("u1", 10, -TICK),
        row("u1", 30, event="Purchase "),
        row("u2", 10, HOUR - TICK),
        row("u1", -4, HOUR),
        row("u1", 0, HOUR),
        row("u3", 99, event_id="e1"),
        row("u3", float("inf")),
    )


def test_revenue_rollup(spark, two_days):
    assert_same_rows(
        business.revenue_rollup(spark, two_days),
        [
            ("hour", SUNDAY, "23", 1, 1, 10.0, 0.0, 10.0),
            ("hour", MONDAY, "00", 2, 2, 40.0, 0.0, 40.0),
            ("hour", MONDAY, "01", 2, 0, 0.0, -4.0, -4.0),
            ("day", SUNDAY, "all", 1, 1, 10.0, 0.0, 10.0),
            ("day", MONDAY, "all", 4, 2, 40.0, -4.0, 36.0),
            ("all", "all", "all", 5, 2, 50.0, -4.0, 46.0),
        ],
    )


def test_missed_revenue(spark, two_days):
    expected = [(SUNDAY, 1, 10.0, 0, 0.0, 0.0), (MONDAY, 1, 10.0, 1, 30.0, 0.75)]
    assert_same_rows(business.missed_purchase_revenue(spark, two_days), expected)


def test_user_summary_breaks_ties_by_seq(spark, two_days):
    u2_event_time = MIDNIGHT + HOUR - TICK
    assert_same_rows(
        business.user_summary(spark, two_days),
        [
            ("u1", MIDNIGHT - TICK, MIDNIGHT + HOUR, "view", 2, 1, 2, 1, 40.0, -4.0),
            ("u2", u2_event_time, u2_event_time, "purchase", 1, 0, 1, 0, 10.0, 0.0),
        ],
    )


def test_top_spenders_break_ties_lexicographically_after_rounding(spark, log):
    data_dir = log(
        *(row(f"u{n}", 5) for n in range(1, 12)),
        row("u9", 0.001),
        row("u3", 1),
        row("u3", -6),
    )
    tied_rows = [
        (MONDAY, rank, f"u{n}", 5.0)
        for rank, n in enumerate([1, 10, 11, 2, 4, 5, 6, 7, 8], 2)
    ]
    assert_same_rows(
        business.top_spenders_daily(spark, data_dir),
        [(MONDAY, 1, "u3", 6.0), *tied_rows],
    )


def test_dates_by_wall_clock_and_time_zone(spark, log):
    # DST starts in New York on March 8, so that day has 23 hours and ends at 04:00 UTC.
    timestamps = [
        "2026-03-08T00:00-05:00",
        "2026-03-08T17:00Z",
        "2026-03-09T00:00+05:30",
        "2026-03-09T04:00Z",
    ]
    data_dir = log(*(row(f"u{n % 2}", 2**n, ts=ts) for n, ts in enumerate(timestamps)))
    march_8, march_9 = "2026-03-08", "2026-03-09"
    assert_same_rows(
        business.date_shift_report(spark, data_dir),
        [
            (march_8, march_8, march_8, 1, 1.0, False),
            (march_8, march_8, march_9, 1, 2.0, True),
            (march_9, march_8, march_9, 1, 4.0, True),
            (march_9, march_9, march_9, 1, 8.0, False),
        ],
    )
    assert_same_rows(
        business.daily_totals_by_zone(spark, data_dir),
        [
            *[
                ("Asia/Bangkok", march_8, 1, 1, 1.0),
                ("Asia/Bangkok", march_9, 3, 2, 14.0),
            ],
            *[
                ("Asia/Kolkata", march_8, 2, 2, 3.0),
                ("Asia/Kolkata", march_9, 2, 2, 12.0),
            ],
            *[
                ("America/New_York", march_8, 3, 2, 7.0),
                ("America/New_York", march_9, 1, 1, 8.0),
            ],
        ],
    )


def test_running_balance_orders_by_event_time_then_seq(spark, log):
    data_dir = log(
        row("u1", -0.1),
        row("u1", -0.2),
        row("u1", -5),
        row("u1", 5),
        row("u1", 0),
        row("u1", 0.3, -TICK),
    )
    assert_same_rows(
        business.user_running_balance(spark, data_dir).select(
            "event_id", "balance", "overdrawn"
        ),
        [
            ("e6", 0.3, False),
            ("e1", 0.2, False),
            ("e2", 0.0, False),
            ("e3", -5.0, True),
            ("e4", 0.0, False),
        ],
    )


def test_gap_of_exactly_30_minutes_continues_session(spark, log):
    after_timeout = 50 * MINUTE + TICK
    data_dir = log(
        row("u1", 7, after_timeout),
        row("u1", 0, -10 * MINUTE),
        row("u1", 5, 20 * MINUTE),
        row("u2", -1),
    )
    assert_same_rows(
        business.user_sessions(spark, data_dir),
        [
            ("u1", 1, MIDNIGHT - 10 * MINUTE, MIDNIGHT + 20 * MINUTE, 2, 1, 5.0),
            ("u1", 2, MIDNIGHT + after_timeout, MIDNIGHT + after_timeout, 1, 1, 7.0),
            ("u2", 1, MIDNIGHT, MIDNIGHT, 1, 0, 0.0),
        ],
    )


def test_funnel_windows_include_exactly_24_and_168_hours(spark, log):
    data_dir = log(
        *(row(user_id, 0) for user_id in ("u1", "u2", "u3", "u4")),
        *[row("u1", 5, DAY), row("u1", -5, 8 * DAY)],
        *[
            row("u2", 5, TICK),
            row("u2", 5, HOUR),
            row("u2", -5, TICK),
            row("u2", -5, 7 * DAY + 2 * TICK),
        ],
        *[row("u3", 0, HOUR), row("u3", 5, DAY + TICK)],
        *[row("u4", 0, -TICK), row("u4", 5)],
    )
    assert_same_rows(
        business.view_purchase_funnel(spark, data_dir),
        [(SUNDAY, 1, 1, 0, 1.0), (MONDAY, 4, 2, 1, 0.5)],
    )


def test_refund_lookback_includes_exactly_168_hours(spark, log):
    refunds = [
        row("u1", -5),
        row("u1", -5, 7 * DAY),
        row("u1", -5, 7 * DAY + TICK),
        row("u1", -4),
        row("u2", -5),
    ]
    assert_same_rows(
        business.refund_matching(
            spark, log(*refunds, row("u1", 5), row("u1", 5.0), row("u1", 5, -HOUR))
        ),
        [
            ("e1", "u1", -5.0, "e7", 0.0),
            ("e2", "u1", -5.0, "e7", 604_800.0),
            ("e3", "u1", -5.0, None, None),
            ("e4", "u1", -4.0, None, None),
            ("e5", "u2", -5.0, None, None),
        ],
    )


def test_cohort_weeks_and_rolling_windows_start_at_bangkok_midnight(spark, log):
    data_dir = log(
        row("u1", 1, -TICK),
        row("u2", 2, -TICK),
        row("u1", 4),
        row("u3", 8, 5 * DAY),
        row("u3", 0, 6 * DAY),
    )
    assert_same_rows(
        business.weekly_cohorts(spark, data_dir),
        [
            ("2026-02-23", 0, 2, 2, 1.0, 3.0),
            ("2026-02-23", 1, 2, 1, 0.5, 4.0),
            (MONDAY, 0, 1, 1, 1.0, 8.0),
        ],
    )
    assert_same_rows(
        business.rolling_active_users(spark, data_dir),
        [
            (SUNDAY, 2, 2, 3.0),
            (MONDAY, 1, 2, 7.0),
            ("2026-03-07", 1, 3, 15.0),
            ("2026-03-08", 1, 2, 12.0),
        ],
    )


def test_double_charges_are_at_most_60_seconds_apart(spark, log):
    purchases = [
        row("u1", 5, MINUTE),
        row("u1", 5.0),
        row("u1", 5),
        row("u1", 5, 2 * MINUTE + TICK),
    ]
    result = duplicates.double_charges(
        spark, log(*purchases, row("u1", 6), row("u2", 5))
    )
    assert_same_rows(
        result, [("e3", "u1", 5.0, "e2", 0.0), ("e1", "u1", 5.0, "e3", 60.0)]
    )


def test_duplicate_id_reports(spark, log):
    invalid = row("guest", 5, event_id="e1")
    valid = row("u1", 5, event_id="e1")
    data_dir = log(
        invalid,
        invalid,
        valid,
        row("u1", 5),
        *[row("u1", 5, event_id=None, event=None)] * 2,
    )
    expected_dropped = [
        (2, "e1", 1, True, False),
        (3, "e1", 1, False, True),
        (6, None, 5, True, False),
    ]
    assert_same_rows(duplicates.dropped_duplicates(spark, data_dir), expected_dropped)
    assert_same_rows(
        duplicates.duplicate_keys(spark, data_dir), [("e1", 3, 2), (None, 2, 1)]
    )
    duplicate_rows = duplicates.duplicate_rows(spark, data_dir).select("seq", "copy_no")
    assert_same_rows(duplicate_rows, [(1, 1), (2, 2), (3, 3), (5, 1), (6, 2)])


def test_retry_delays_separate_placeholder_ids_and_out_of_order_duplicates(spark, log):
    delays = [
        NO_DELAY,
        NO_DELAY,
        SECOND,
        SECOND + TICK,
        64 * SECOND,
        64 * SECOND + TICK,
        -TICK,
    ]
    retries = [row("u1", 5, delay=delay, event_id="e1") for delay in delays]
    assert_same_rows(
        operations.retry_delays(
            spark,
            log(*retries, *(row("u1", 5, n * DAY, event_id="e0") for n in range(3))),
        ),
        [
            *[
                ("retry", 1, 2, 1),
                ("retry", 2, 1, 1),
                ("retry", 64, 1, 1),
                ("retry", 128, 1, 1),
            ],
            *[("out_of_order", None, 1, 1), ("placeholder", None, 2, 1)],
        ],
    )


def test_time_buckets_preserve_input_order(spark, log):
    data_dir = log(
        row("u1", 1, HOUR - TICK),
        row("u1", 1, -TICK),
        row("u1", float("nan")),
        row("guest", 1),
    )
    expected = [
        (1, "e1", MONDAY, "00", 1, 2),
        (2, "e2", SUNDAY, "23", 1, 1),
        (3, "e3", MONDAY, "00", 2, 2),
    ]
    assert_same_rows(times.bucket_by_time(spark, data_dir), expected)


def test_missing_offsets_are_imputed_with_per_user_mode(spark, log):
    with_offset = [
        row("u1", 1, ts=f"2026-03-01T09{offset}")
        for offset in ("Z", "+00:00", "+07", "+0700", "-05")
    ]
    without_offset = [
        row(user_id, 1, ts="2026-03-02 00:00") for user_id in ("u1", "u2", "guest")
    ]
    assert_same_rows(
        times.repair_missing_offsets(
            spark, log(*without_offset, row("u1", 1, ts=MONDAY), *with_offset)
        ).drop("ts"),
        [
            ("e1", "u1", 0, "user", datetime(2026, 3, 2)),
            ("e2", "u2", 420, "default", MIDNIGHT),
        ],
    )


def test_lateness_percentiles_are_not_interpolated(spark, log):
    data_dir = log(
        *(row("u1", 1, -MINUTE, seconds * SECOND) for seconds in (-2, 0.5, 59, 60))
    )
    assert_same_rows(
        times.arrival_lateness(spark, data_dir), [(SUNDAY, 4, 0.5, 60.0, 60.0, 1, 1)]
    )


def test_feed_gap_requires_ten_minutes_without_events(spark, log):
    data_dir = log(
        row("u1", 1),
        row("u1", 1, 11 * MINUTE - TICK),
        row("u2", 1, 21 * MINUTE),
        row("x", 1, 15 * MINUTE),
    )
    assert_same_rows(
        times.feed_gaps(spark, data_dir),
        [(MIDNIGHT + 11 * MINUTE, MIDNIGHT + 21 * MINUTE, 10)],
    )


def test_hourly_count_at_exactly_three_times_median_is_normal(spark, log):
    counts = [3, 9, 10, 0, 1, 3, 3]
    hours = times.hourly_anomalies(
        spark, log(*(row("u1", 1, n * DAY) for n in range(7) for _ in range(counts[n])))
    )
    flags = ["normal", "normal", "high", "low", "normal", "normal", "normal"]
    expected = [(f"2026-03-0{2 + n}", "00", counts[n], 3.0, flags[n]) for n in range(7)]
    assert_same_rows(hours.filter("event_hour = '00' OR flag != 'normal'"), expected)
    assert hours.count() == 6 * 24 + 1


def test_reconciliation_compares_normalized_values(spark, log):
    reformatted = row("u1", 5.0, event="PURCHASE", ts="2026-03-02T00:00+07:00")
    resent = (
        reformatted,
        row("u2", 7, HOUR),
        row("u1", 1, event_id="e9"),
        row("u1", 1, event_id=None),
    )
    data_dir = log(
        row("u1", 5), row("u1", 6), row("u1", 30), row("u1", 100, DAY), resent=resent
    )
    assert_same_rows(
        maintenance.reconcile_deliveries(spark, data_dir),
        [
            ("e1", 1, 1, "same", ""),
            ("e2", 2, 2, "changed", "user_id,amount,ts"),
            ("e9", 3, None, "new", ""),
        ],
    )
    expected_impact = [(MONDAY, "00", 1, 1, 2, 36.0), (MONDAY, "01", 0, 1, 0, 0.0)]
    assert_same_rows(operations.reload_impact(spark, data_dir), expected_impact)


def test_feed_file_reports(spark, tmp_path):
    def make_line(event_id: str, user_id: str, **extras) -> str:
        return json.dumps(
            {
                "event_id": event_id,
                "user_id": user_id,
                "event": "view",
                "ts": "2026-03-01T09Z",
            }
            | extras
        )

    # The second line is deliberately truncated.
    first_file = [
        make_line("e1", "u1", channel="web", build=7),
        "{",
        " ",
        make_line("e2", "guest", channel="app", build=7),
    ]
    second_file = [
        make_line("e1", "guest", channel="app", build="8"),
        make_line("e3", "u1", channel="web", build=None),
    ]
    lines = [("b.jsonl", text) for text in first_file] + [
        ("a.jsonl", text) for text in second_file
    ]
    data_dir = write_data_dir(
        tmp_path,
        event_lines=[
            {"seq": seq, "file_name": name, "line": text}
            for seq, (name, text) in enumerate(lines)
        ],
    )
    expected_intake = [("b.jsonl", 3, 1, 0, 1, 1), ("a.jsonl", 2, 0, 1, 0, 1)]
    assert_same_rows(operations.file_intake_report(spark, data_dir), expected_intake)
    assert_same_rows(
        operations.quarantined_records(spark, data_dir),
        [(first_file[3], "user_id_format")],
    )
    assert_same_rows(
        operations.reject_rates_by_key(spark, data_dir, ["channel"]),
        [
            ("channel", "web", 2, 0, 0.0, -(2**0.5)),
            ("channel", "app", 2, 2, 1.0, 2**0.5),
        ],
    )
    assert_same_rows(
        files.schema_drift(spark, data_dir).filter("field IN ('build', 'channel')"),
        [
            ("channel", "string", 4, 2, "b.jsonl", "a.jsonl", False, False),
            ("build", "number", 2, 1, "b.jsonl", "b.jsonl", False, True),
            ("build", "string", 1, 1, "a.jsonl", "a.jsonl", True, False),
            ("build", "null", 1, 1, "a.jsonl", "a.jsonl", True, False),
        ],
    )
