"""Predict whether an existing user will purchase next week, using logistic regression on recency and frequency.

The model is trained on the last week before the cutoff: features are computed as of the start of that week, and the
label is whether the user purchased during it. Scoring uses features computed as of the cutoff.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.actions import cached
from tillwright.functions.calendar import DAY, to_micros, micros_between
from tillwright.models.store import weighted_sum
from tillwright.operators.values import count_of

HORIZON_DAYS = 7

# Training and scoring use the same lookback window so that their features are comparable.
LOOKBACK_DAYS = 14
FEATURES = ("recent_purchases", "recent_views", "active_days", "idle_days")


@dataclass(frozen=True)
class PurchaseModel:
    """Logistic regression parameters: an intercept and one weight for each of the log-transformed `FEATURES`."""

    intercept: float
    weights: list[float]

    def score(self, user_features: DataFrame) -> DataFrame:
        """Add the purchase probability as `score` to the output of `build_user_features`."""
        log_odds = weighted_sum(map(F.log1p, FEATURES), self.weights, self.intercept)
        return user_features.withColumn("score", 1 / (1 + F.exp(-log_odds)))


def aggregate_daily_activity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate clean events to one row per user and `day`. Day 0 is the 24 hours starting at the cutoff."""
    days_since_cutoff = micros_between(F.lit(cutoff), F.col("instant")) / to_micros(DAY)
    return events.groupBy("user_id", F.floor(days_since_cutoff).alias("day")).agg(
        count_of("view"),
        count_of("purchase"),
        F.max(days_since_cutoff).alias("last_active"),
    )


def build_user_features(activity: DataFrame, day: int) -> DataFrame:
    """For users seen before `day`, compute `FEATURES` as of its start and the `bought` label for the next week."""
    days_ago = day - F.col("day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, LOOKBACK_DAYS)
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)

    def sum_if(column, condition):
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        activity.groupBy("user_id")
        .agg(
            sum_if("purchases", is_past).alias("past_purchases"),
            sum_if("purchases", is_recent).alias("recent_purchases"),
            sum_if("views", is_recent).alias("recent_views"),
            F.count_if(is_recent).alias("active_days"),
            (day - F.max(F.when(is_past, F.col("last_active")))).alias("idle_days"),
            (sum_if("purchases", in_horizon) > 0).alias("bought"),
        )
        .filter(F.col("idle_days").isNotNull())
        .withColumn("idle_days", F.least("idle_days", F.lit(LOOKBACK_DAYS)))
    )


def fit_purchase_model(activity: DataFrame) -> PurchaseModel:
    """Fit the model on activity before the cutoff. If either class is missing, predict the smoothed base rate."""
    training_df = build_user_features(activity.filter("day < 0"), -HORIZON_DAYS).select(
        array_to_vector(F.array(*map(F.log1p, FEATURES))).alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    with cached(training_df):
        positives, negatives = training_df.agg(
            F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
        ).first()
        if not positives or not negatives:
            return PurchaseModel(
                math.log((positives + 1) / (negatives + 1)), [0.0] * len(FEATURES)
            )
        lr_model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training_df)
    return PurchaseModel(lr_model.intercept, lr_model.coefficients.toArray().tolist())


def area_under_roc(scored_df: DataFrame, score_col: str = "score") -> float:
    """Return the ROC AUC of `score_col` against the `bought` label. Ties count as half."""
    predictions = scored_df.select(
        F.col(score_col).cast("double"), F.col("bought").cast("double")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol="bought", numBins=0
    ).evaluate(predictions)
