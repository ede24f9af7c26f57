"""Test that models beat their baselines on held-out data, avoid data leakage, and handle sparse or empty input."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from tests import plain
from tests.compare import assert_same_rows
from tests.made_up import event, create_log_df, write_log
from tillwright.models.outliers import compute_outlier_limits
from tillwright.models.segments import SEGMENT_FEATURES, SegmentModel
from tillwright.models.store import load_model
from tillwright.operators.dedupe import clean_events
from tillwright.plans import learning
from tillwright.queries import estimates
from tillwright.queries.estimates import CUTOFF

HOUR = timedelta(hours=1)


def reference_clipping_stats(kind: str, amounts: list[float]) -> tuple:
    inliers, passes = np.log(amounts), 0
    while (
        np.ptp(inliers)
        and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
    ):
        inliers, passes = inliers[~is_outlier], passes + 1
    low, high = (
        math.exp(inliers.mean() + sign * 3 * inliers.std()) for sign in (-1, 1)
    )
    return kind, len(amounts), len(amounts) - len(inliers), passes, low, high


def test_outlier_limits(spark, data_dir):
    amounts = defaultdict(list)
    for row in plain.clean_events(data_dir):
        if row.kind != "view":
            amounts[row.kind].append(abs(row.value))
    assert_same_rows(
        estimates.amount_outlier_limits(spark, data_dir),
        [reference_clipping_stats(*group) for group in amounts.items()],
    )


def create_purchases_df(spark, amounts: list[float]):
    return clean_events(
        create_log_df(
            spark,
            [event(f"e{n}", amount=str(amount)) for n, amount in enumerate(amounts)],
        )
    )


@pytest.mark.parametrize("odd_size", [0.7, 12.0, 977.0])
def test_amount_at_exactly_three_sigma_is_not_an_outlier(spark, odd_size):
    assert (
        compute_outlier_limits(create_purchases_df(spark, [5.0] * 9 + [odd_size]))
        .first()
        .outliers
        == 0
    )


def test_masked_outliers_are_removed_iteratively(spark):
    events = create_purchases_df(spark, [0.1] * 60 + [1.0, 1e6, 1e40])
    assert_same_rows(compute_outlier_limits(events), [("purchase", 63, 3, 3, 0.1, 0.1)])


def test_segmentation_handles_overflowing_total(spark, tmp_path):
    events = [
        event("e1", amount="1.7e308"),
        event("e2", amount="1.7e308"),
        event("e3", user_id="u2"),
    ]
    report = learning.segment_users(
        spark, write_log(tmp_path / "log.parquet", events), str(tmp_path / "model")
    )
    assert_same_rows(
        report["users"].select("user_id", "segment"), [("u1", 1), ("u2", 0)]
    )


def test_segments_have_lower_inertia_than_spending_quartiles(
    spark, medium_data, tmp_path
):
    users = learning.segment_users(
        spark, f"{medium_data}/shop_events.parquet", str(tmp_path)
    )["users"]
    users_pdf = users.toPandas().sort_values(["purchase_total", "user_id"])
    event_counts = Counter(
        (row.user_id, row.kind) for row in plain.clean_events(medium_data)
    )
    assert set(users_pdf.user_id) == {user for user, _ in event_counts}
    assert list(users_pdf.refunds) == [
        event_counts[user, "refund"] for user in users_pdf.user_id
    ]

    features = np.log1p(users_pdf[list(SEGMENT_FEATURES)].to_numpy(float))
    features = (features - features.mean(0)) / features.std(0)

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                ((features - features[labels == label].mean(0)) ** 2).sum(1)
                for label in range(4)
            ],
            axis=1,
        )

    segments = users_pdf.segment.to_numpy()
    indices = np.arange(len(users_pdf))
    quartiles = indices * 4 // len(users_pdf)
    assert set(segments) == {0, 1, 2, 3}
    assert (squared_distances(segments).argmin(1) == segments).mean() >= 0.9
    assert (
        squared_distances(segments)[indices, segments].sum()
        <= squared_distances(quartiles)[indices, quartiles].sum()
    )
    assert_same_rows(
        load_model(spark, SegmentModel, str(tmp_path)).assign(users.drop("segment")),
        users,
    )


def area_under_roc(scores: np.ndarray, labels: np.ndarray) -> float:
    margins = scores[labels][:, None] - scores[~labels]
    return ((margins > 0) + (margins == 0) / 2).mean()


@pytest.fixture(scope="module")
def past_only(medium_data, tmp_path_factory) -> str:
    """Write an event log containing only the clean events before the cutoff and return its path."""
    past_events = [
        vars(row) for row in plain.clean_events(medium_data) if row.instant < CUTOFF
    ]
    return write_log(tmp_path_factory.mktemp("past") / "log.parquet", past_events)


def test_purchase_scores(spark, medium_data, past_only, tmp_path):
    report = learning.score_repeat_purchases(
        spark, f"{medium_data}/shop_events.parquet", str(tmp_path / "a"), CUTOFF
    )
    users = report["users"].toPandas()
    purchases = [
        row for row in plain.clean_events(medium_data) if row.kind == "purchase"
    ]
    past_counts = Counter(row.user_id for row in purchases if row.instant < CUTOFF)
    buyers = {
        row.user_id for row in purchases if CUTOFF <= row.instant < CUTOFF + 168 * HOUR
    }
    known_users = {
        row.user_id for row in plain.clean_events(medium_data) if row.instant < CUTOFF
    }
    assert_same_rows(
        report["users"].drop("score"),
        [(user, past_counts[user], user in buyers) for user in known_users],
    )

    labels = users.bought.to_numpy()
    assert report["area_under_roc"] == pytest.approx(
        area_under_roc(users.score.to_numpy(), labels)
    )
    assert report["area_under_roc"] > area_under_roc(
        users.past_purchases.to_numpy(), labels
    )
    assert abs(users.score.mean() - labels.mean()) < 0.1

    past_only_scores = learning.score_repeat_purchases(
        spark, past_only, str(tmp_path / "b"), CUTOFF
    )["users"]
    assert_same_rows(
        past_only_scores.select("user_id", "score"),
        report["users"].select("user_id", "score"),
    )


def test_traffic_forecast(spark, medium_data, past_only):
    report = learning.forecast_traffic(
        spark, f"{medium_data}/shop_events.parquet", CUTOFF
    )
    forecast = report["hours"].orderBy("event_date", "event_hour").toPandas()
    counts = Counter(
        (row.instant - CUTOFF) // HOUR for row in plain.clean_events(medium_data)
    )
    assert list(forecast.actual) == [counts[hour] for hour in range(168)]
    assert list(forecast.last_week) == [counts[hour] for hour in range(-168, 0)]

    errors = {
        name: (forecast[name] - forecast.actual).abs().mean()
        for name in ("forecast", "last_week")
    }
    assert report["mean_absolute_error"] == pytest.approx(errors)
    assert errors["forecast"] < errors["last_week"]

    past_only_forecast = learning.forecast_traffic(spark, past_only, CUTOFF)["hours"]
    assert_same_rows(past_only_forecast.drop("actual"), report["hours"].drop("actual"))


def test_purchase_scores_beat_baseline_at_earlier_cutoff(spark, medium_data, tmp_path):
    log_path = f"{medium_data}/shop_events.parquet"
    cutoff = CUTOFF - 168 * HOUR
    report = learning.score_repeat_purchases(
        spark, log_path, str(tmp_path / "model"), cutoff
    )
    users = report["users"].toPandas()
    assert (
        report["area_under_roc"]
        > area_under_roc(users.past_purchases.to_numpy(), users.bought.to_numpy())
        > 0.5
    )


def test_forecast_learns_weekly_seasonality_from_full_history(spark, tmp_path):
    # Twenty weeks of synthetic data. Sundays have one event; other days have 10, or 20 in the last eight weeks.
    daily_counts = {
        days_ago: 1 if days_ago % 7 == 1 else 20 if days_ago <= 56 else 10
        for days_ago in range(1, 141)
    }
    times = [
        CUTOFF - 24 * days_ago * HOUR + 12 * HOUR
        for days_ago, count in daily_counts.items()
        for _ in range(count)
    ]
    events = [
        event(f"e{index}", ts=time.isoformat(), received_at=time)
        for index, time in enumerate(times)
    ]
    forecast = learning.forecast_traffic(
        spark, write_log(tmp_path / "log.parquet", events), CUTOFF
    )["hours"]
    expected = [
        (f"2026-03-{day:02}", "12", 1.0 if day == 15 else 10.0) for day in range(9, 16)
    ]
    assert_same_rows(
        forecast.where("forecast > 0").select("event_date", "event_hour", "forecast"),
        expected,
    )


def test_injected_anomalous_users_rank_first(spark, tmp_path):
    # Synthetic users: normal daytime shoppers, a fixed-interval bot, a serial refunder and a client sending bad data.
    rng, events = random.Random(5), []

    def add_event(user_id: str, minute: int, **fields) -> None:
        ts = (
            datetime(2026, 3, 1, 1, tzinfo=UTC) + timedelta(minutes=minute)
        ).isoformat()
        events.append(event(f"e{len(events)}", user_id=user_id, ts=ts, **fields))

    def random_daytime_minute() -> int:
        return rng.randrange(14) * 1440 + rng.randrange(840)

    refund = {"event": "refund", "amount": "-10"}
    reject = {"amount": "oops"}
    for user in range(100, 400):
        for _ in range(rng.randrange(10, 50)):
            add_event(
                f"u{user}",
                random_daytime_minute(),
                **rng.choice([refund, reject, *[{}] * 25]),
            )
    for step in range(40):
        add_event("u1", step * 15)
        add_event("u2", random_daytime_minute(), **refund)
        add_event("u3", random_daytime_minute(), **reject)

    report = learning.rank_unusual_users(
        spark, write_log(tmp_path / "log.parquet", events), str(tmp_path / "model")
    )
    ranked = report["users"].orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, 304))
    reasons = {
        row.user_id: row.reason.replace("refunded", "refund") for row in ranked[:3]
    }
    assert reasons == {"u1": "regularity", "u2": "refund_share", "u3": "reject_share"}


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
@pytest.mark.parametrize(
    ("query", "column"),
    [
        (estimates.user_segments, "segment"),
        (estimates.repeat_purchase_scores, "score"),
        (estimates.hourly_traffic_forecast, "forecast"),
        (estimates.unusual_user_scores, "score"),
    ],
)
def test_model_outputs_are_finite_on_edge_case_and_empty_data(
    spark, request, data, query, column
):
    assert all(
        0 <= row[column] < math.inf
        for row in query(spark, request.getfixturevalue(data)).collect()
    )
