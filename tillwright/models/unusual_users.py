"""Rank users by how anomalous their event timing, refunds and rejected events are.

The baseline is a multivariate Gaussian over `ANOMALY_FEATURES`. It is fitted on all users and then refitted without
the most distant ones, so that bots do not inflate the covariance. The score is the Mahalanobis distance, which
accounts for correlated features: for example, high-volume users are also expected to have higher per-minute peaks.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.events import BUSINESS_ZONE
from tillwright.functions.amounts import total
from tillwright.functions.calendar import MINUTE, period_index
from tillwright.functions.text import is_user_id
from tillwright.models.store import weighted_sum
from tillwright.operators.ordered import with_position
from tillwright.operators.validation import is_valid, ledger_rules, with_error_code
from tillwright.operators.values import has_kind

ANOMALY_FEATURES = (
    "volume",
    "burst",
    "regularity",
    "night_share",
    "refund_share",
    "refunded_share",
    "reject_share",
)

_NIGHT_END_MINUTE = 6 * 60
# Pseudo-count of normal events added to each user's ratios, so that one reject in two events is not anomalous.
_SMOOTHING = 10
_INLIER_FRACTION = 0.975
_NUM_REFITS = 2
# Regularizes the covariance so that a feature that is constant among inliers cannot produce infinite distances.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UserBaselineModel:
    """Means and standard deviations of `ANOMALY_FEATURES`, and a whitening matrix (decorrelates to unit variance)."""

    means: list[float]
    deviations: list[float]
    whitening: list[list[float]]

    def _offsets(self) -> list[Column]:
        return [
            F.col(feature) - mean for feature, mean in zip(ANOMALY_FEATURES, self.means)
        ]

    def distance(self) -> Column:
        """Return the Mahalanobis distance of a `build_anomaly_features` row from the baseline mean."""
        offsets = self._offsets()
        return F.sqrt(sum(weighted_sum(offsets, row) ** 2 for row in self.whitening))

    def rank(self, user_features: DataFrame) -> DataFrame:
        """Add `score`, `place` (most anomalous first) and `reason` (the feature with the largest absolute z-score)."""
        z_scores = (
            F.struct(
                (F.abs(offset) / stddev).alias("size"), F.lit(feature).alias("trait")
            )
            for feature, offset, stddev in zip(
                ANOMALY_FEATURES, self._offsets(), self.deviations
            )
        )
        scored_df = user_features.withColumns(
            {"score": self.distance(), "reason": F.greatest(*z_scores)["trait"]}
        )
        ranked_df = with_position(scored_df, [], [F.desc("score"), "user_id"], "place")
        return ranked_df.select(
            "user_id", "place", "score", "reason", "events", *ANOMALY_FEATURES
        )


def build_anomaly_features(raw_events: DataFrame) -> DataFrame:
    """Compute `ANOMALY_FEATURES` for each well-formed user ID from raw events, including rejects and duplicates.

    `regularity` approaches 1 when the gaps between a user's active minutes are uniform, and is negative for the
    bursty activity typical of humans. Its window function processes at most one row per user and minute.
    """
    minute = F.col("minute")
    row_count = F.col("rows")
    gap = F.col("pause")
    is_refund = is_valid() & has_kind("refund")
    minute_stats = (
        with_error_code(raw_events.filter(is_user_id(F.col("user_id"))), ledger_rules())
        .groupBy(
            "user_id",
            period_index(F.col("instant"), MINUTE, BUSINESS_ZONE).alias("minute"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.count("error_code").alias("rejects"),
            F.count_if(is_refund).alias("refunds"),
            total(F.abs("amount_value"), is_refund).alias("refunded"),
            total(F.abs("amount_value"), is_valid()).alias("turnover"),
        )
        .withColumn(
            "pause",
            minute - F.lag(minute).over(Window.partitionBy("user_id").orderBy(minute)),
        )
    )

    def smooth(value: Column, sample_size: Column) -> Column:
        return (
            F.nanvl(F.coalesce(value, F.lit(0.0)), F.lit(0.0))
            * sample_size
            / (sample_size + _SMOOTHING)
        )

    def smoothed_share(count: Column) -> Column:
        return smooth(F.sum(count) / F.sum(row_count), F.sum(row_count))

    mean_gap = F.mean(gap)
    stddev_gap = F.stddev_pop(gap)
    return minute_stats.groupBy("user_id").agg(
        F.sum(row_count).alias("events"),
        F.log(F.sum(row_count)).alias("volume"),
        F.log1p(F.max(F.when(minute.isNotNull(), row_count).otherwise(0))).alias(
            "burst"
        ),
        smooth((mean_gap - stddev_gap) / (mean_gap + stddev_gap), F.count(gap)).alias(
            "regularity"
        ),
        smoothed_share(
            F.when(F.pmod(minute, 24 * 60) < _NIGHT_END_MINUTE, row_count)
        ).alias("night_share"),
        smoothed_share(F.col("refunds")).alias("refund_share"),
        smooth(
            F.try_divide(F.sum("refunded"), F.sum("turnover")), F.sum("refunds")
        ).alias("refunded_share"),
        smoothed_share(F.col("rejects")).alias("reject_share"),
    )


def _fit_gaussian(user_features: DataFrame) -> UserBaselineModel:
    covariance_sql = ", ".join(
        f"covar_pop({a}, {b})"
        for i, a in enumerate(ANOMALY_FEATURES)
        for b in ANOMALY_FEATURES[: i + 1]
    )
    means, lower_triangle = user_features.agg(
        F.array(*map(F.mean, ANOMALY_FEATURES)), F.expr(f"array({covariance_sql})")
    ).first()
    covariance = np.eye(len(ANOMALY_FEATURES)) * _MIN_VARIANCE
    covariance[np.tril_indices(len(ANOMALY_FEATURES))] += [
        value or 0.0 for value in lower_triangle
    ]
    whitening = np.tril(np.linalg.inv(np.linalg.cholesky(covariance)))
    return UserBaselineModel(
        [mean or 0.0 for mean in means],
        np.sqrt(covariance.diagonal()).tolist(),
        whitening.tolist(),
    )


def fit_user_baseline(user_features: DataFrame) -> UserBaselineModel:
    """Fit the baseline on the output of `build_anomaly_features`. The input is scanned several times."""
    model = _fit_gaussian(user_features)
    for _ in range(_NUM_REFITS):
        scored_df = user_features.withColumn("distance", model.distance())
        (threshold,) = scored_df.agg(
            F.percentile_approx("distance", _INLIER_FRACTION)
        ).first()
        model = _fit_gaussian(scored_df.filter(F.col("distance") <= F.lit(threshold)))
    return model
