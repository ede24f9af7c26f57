"""Test that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

from pyspark.sql import functions as F

from tests import plain
from tests.compare import assert_same_rows
from tests.made_up import list_data_files
from tillwright.analytics import sketches
from tillwright.queries import estimates


def test_active_users(spark, data_dir):
    users_by_period = defaultdict(list, {("all", "all"): []})
    for row in plain.clean_events(data_dir):
        day = date.fromisoformat(plain.bangkok_date(row))
        for period in (
            ("day", str(day)),
            ("week", str(day - timedelta(day.weekday()))),
            ("all", "all"),
        ):
            users_by_period[period].append(row.user_id)
    result = estimates.approx_active_users(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*period, len(users)) for period, users in users_by_period.items()],
    )
    for row in result:
        exact = len(set(users_by_period[row.level, row.period]))
        assert abs(row.users - exact) <= max(2, 0.05 * exact)


def test_user_estimates_ignore_duplicates_and_row_order(spark):
    events = spark.range(0, 100_000, 1, 1).selectExpr(
        "concat('u', id) AS user_id", "timestamp_seconds(0) AS instant"
    )
    original_estimates, duplicated_estimates = (
        {
            row.users
            for row in sketches.estimate_active_users(
                sketches.build_daily_user_sketches(df)
            ).collect()
        }
        for df in (events, events.union(events).repartition(5))
    )
    assert original_estimates == duplicated_estimates
    assert all(abs(estimate - 100_000) < 5_000 for estimate in original_estimates)


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in plain.clean_events(data_dir):
        if row.kind != "view":
            groups[plain.bangkok_date(row), row.kind].append(abs(row.value))
    result = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in result],
        [(*group, len(amounts)) for group, amounts in groups.items()],
    )
    for row in result:
        amounts, tolerance = (
            sorted(groups[row.event_date, row.kind]),
            0.005 * row.events + 1,
        )
        for quantile, amount in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * row.events
                <= max_rank + tolerance
            )


def test_heavy_users(spark, data_dir):
    counts = Counter(
        row.user_id for row in plain.log(data_dir) if row.user_id is not None
    )
    expected = [
        (user, count, counts.total())
        for user, count in counts.items()
        if count * 100 >= counts.total()
    ]
    assert_same_rows(estimates.approx_heavy_users(spark, data_dir), expected)


def test_finds_heavy_hitter_at_exact_threshold(spark):
    events = spark.range(0, 100_000, 1, 9).selectExpr(
        "IF(id % 100 = 0, 'heavy', string(id)) AS user_id"
    )
    assert_same_rows(
        sketches.find_heavy_hitters(events, 0.01), [("heavy", 1000, 100_000)]
    )


def test_seen_ids(spark, data_dir):
    seen_ids = {row.event_id for row in plain.log(data_dir)}
    resent = Counter(
        row.event_id
        for row in plain.log(data_dir, "event_resends")
        if row.event_id is not None
    )
    result = estimates.approx_seen_ids(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], resent.items())
    positives = {row.event_id for row in result if row.maybe_seen}
    assert seen_ids & resent.keys() <= positives
    assert len(positives - seen_ids) <= 0.02 * len(resent.keys() - seen_ids) + 5


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    ids = spark.range(400_000).select(
        "id", F.concat(F.lit("e"), "id").alias("event_id")
    )
    sketches.build_bloom_filter(ids.filter("id % 2 = 0")).write.parquet(
        str(tmp_path / "summary")
    )
    positives = sketches.probe_bloom_filter(
        ids, spark.read.parquet(str(tmp_path / "summary"))
    ).filter("maybe_seen")
    counts_by_parity = dict(
        positives.groupBy(F.expr("int(substr(event_id, 2)) % 2")).count().collect()
    )
    assert counts_by_parity[0] == 200_000 and counts_by_parity[1] < 2_000
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 3 * 200_000
