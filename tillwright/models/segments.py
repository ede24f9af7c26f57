"""K-means user segmentation based on view, purchase and refund behaviour."""

import sys
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.events import EVENT_TYPES
from tillwright.models.store import weighted_sum
from tillwright.operators.values import count_of, sum_amount_for_kind

SEGMENT_FEATURES = ("views", "purchases", "refunds", "purchase_total")


@dataclass(frozen=True)
class SegmentModel:
    """Mean and standard deviation of each log-transformed feature, and the centroids in standardized space."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def assign(self, user_features: DataFrame) -> DataFrame:
        """Add the index of the nearest centroid as `segment`. Also works for users not seen during training."""
        point = [F.col("_point")[axis] for axis in range(len(SEGMENT_FEATURES))]
        # The nearest centroid c maximizes p.c - |c|^2 / 2.
        centroid_scores = F.array(
            *(weighted_sum(point, c, -sum(x * x for x in c) / 2) for c in self.centres)
        )
        nearest_index = F.array_position("_closeness", F.array_max("_closeness")) - 1
        return (
            user_features.withColumn("_point", _point(self.means, self.deviations))
            .withColumn("_closeness", centroid_scores)
            .select(*user_features.columns, nearest_index.cast("int").alias("segment"))
        )


def _log_scale(feature: str) -> Column:
    """Apply log1p, capping the input because finite amounts can sum to infinity and break scaling for all users."""
    return F.log1p(F.least(feature, F.lit(sys.float_info.max)))


def _point(means: list[float], stddevs: list[float]) -> Column:
    return F.array(
        *(
            (_log_scale(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, mean, stddev in zip(SEGMENT_FEATURES, means, stddevs)
        )
    )


def build_segment_features(events: DataFrame) -> DataFrame:
    """Aggregate clean events to one row of `SEGMENT_FEATURES` per user."""
    return events.groupBy("user_id").agg(
        *map(count_of, EVENT_TYPES), sum_amount_for_kind("purchase")
    )


def fit_segments(
    user_features: DataFrame, num_segments: int = 4, seed: int = 0
) -> SegmentModel:
    """Fit the scaling and centroids. The log transform stops a few heavy users from each getting their own segment."""
    log_features = [_log_scale(feature) for feature in SEGMENT_FEATURES]
    user_count, means, stddevs = user_features.agg(
        F.count("*"),
        F.array(*map(F.mean, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if not user_count:
        origin = [0.0] * len(SEGMENT_FEATURES)
        return SegmentModel(origin, origin, [origin])
    training_df = user_features.select(
        array_to_vector(_point(means, stddevs)).alias("features")
    )
    # The block solver fails when there are fewer distinct points than segments.
    kmeans_model = KMeans(k=num_segments, seed=seed, tol=0.01, solver="row").fit(
        training_df
    )
    return SegmentModel(
        means,
        stddevs,
        sorted(
            (centroid.tolist() for centroid in kmeans_model.clusterCenters()), key=sum
        ),
    )
