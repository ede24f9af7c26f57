"""Outlier limits for purchase and refund amounts, used to detect misplaced decimal points."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.operators.values import has_kind
from tillwright.storage import checkpoint

# If one of ten values differs from the rest, its z-score is exactly 3. Rounding error must not make it an outlier.
_TOLERANCE_FACTOR = 1 + 1e-12


class _ClippingState(NamedTuple):
    """Clipping state for one kind: log-scale bounds, approximate mean, and number of passes that removed values."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0
    passes: int = 0


def _compute_moments(
    log_amounts: DataFrame, states: dict[str, _ClippingState]
) -> DataFrame:
    """Compute the moments of each kind's inliers. Values are shifted by `centre` for numerical stability."""
    x, weight = F.col("x"), F.col("weight")
    state_columns = {
        name: F.coalesce(
            *(
                F.when(has_kind(kind), getattr(state, name))
                for kind, state in states.items()
            )
        )
        for name in _ClippingState._fields
    }
    is_inlier = x.between(F.col("low"), F.col("high"))
    offset = x - F.col("centre")
    inlier_weight = F.when(is_inlier, weight)
    mean_offset = F.sum(inlier_weight * offset) / F.sum(inlier_weight)
    return (
        log_amounts.withColumns(state_columns)
        .groupBy("kind", "centre", "passes")
        .agg(
            F.sum(weight).alias("events"),
            F.sum(inlier_weight).alias("remaining"),
            F.min(F.when(is_inlier, x)).alias("lowest"),
            F.max(F.when(is_inlier, x)).alias("highest"),
            (F.col("centre") + mean_offset).alias("mean"),
            (
                F.sum(inlier_weight * offset * offset) / F.sum(inlier_weight)
                - mean_offset * mean_offset
            ).alias("variance"),
        )
        .withColumn(
            "deviation",
            F.expr("IF(lowest < highest AND variance > 0, sqrt(variance), 0D)"),
        )
    )


def compute_outlier_limits(events: DataFrame, num_stddevs: float = 3.0) -> DataFrame:
    """Sigma-clip each kind's log absolute amounts at `num_stddevs` from the mean until no more values are removed.

    The inliers always form one interval, so each pass is a single aggregation over the distinct amounts and the
    lineage does not grow. Returns each kind's `events` and `outliers` counts, the number of `rounds` that removed
    values, and the `low` and `high` limits.
    """
    log_amounts = checkpoint(
        events.filter(~has_kind("view"))
        .groupBy("kind", F.log(F.abs("amount_value")).alias("x"))
        .agg(F.count("*").alias("weight"))
    )
    initial_means = dict(
        log_amounts.groupBy("kind")
        .agg(F.expr("sum(weight * x) / sum(weight)"))
        .collect()
    )
    states = {
        kind: _ClippingState(centre=initial_means.get(kind, 0.0))
        for kind in ("purchase", "refund")
    }
    while True:
        moments = _compute_moments(log_amounts, states)
        updates = {}
        for row in moments.collect():
            radius = num_stddevs * row.deviation * _TOLERANCE_FACTOR
            low, high = row.mean - radius, row.mean + radius
            if row.deviation and (row.lowest < low or row.highest > high):
                prev = states[row.kind]
                updates[row.kind] = _ClippingState(
                    max(low, prev.low), min(high, prev.high), row.mean, prev.passes + 1
                )
        if not updates:
            break
        states |= updates
    margin = num_stddevs * F.col("deviation")
    return moments.select(
        "kind",
        "events",
        (F.col("events") - F.col("remaining")).alias("outliers"),
        F.col("passes").alias("rounds"),
        F.exp(F.col("mean") - margin).alias("low"),
        F.exp(F.col("mean") + margin).alias("high"),
    )
