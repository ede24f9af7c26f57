"""Queries backed by sketches and trained models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import sketches
from tillwright.models.outliers import compute_outlier_limits
from tillwright.plans import learning
from tillwright.queries.data import clean_shop_events, shop_events, table_path
from tillwright.storage import new_scratch_dir

CUTOFF = datetime.fromisoformat("2026-03-09T00:00+07:00")


def _event_log_path(spark: SparkSession, data_dir: str) -> str:
    return table_path(spark, data_dir, "shop_events")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per day, per week and overall from stored daily sketches."""
    return learning.sketch_active_users(
        spark, _event_log_path(spark, data_dir), new_scratch_dir(spark, "sketches")
    )["periods"]


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of purchase and refund amounts for each day."""
    return sketches.estimate_size_quantiles(
        clean_shop_events(spark, data_dir), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: users who account for a large share of the raw feed."""
    return sketches.find_heavy_hitters(shop_events(spark, data_dir), share)


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the ids in the redelivery against a stored Bloom filter of previously seen ids."""
    bloom_filter_path = new_scratch_dir(spark, "seen-ids")
    learning.summarize_ids(spark, _event_log_path(spark, data_dir), bloom_filter_path)
    return learning.screen_delivery(
        spark, table_path(spark, data_dir, "event_resends"), bloom_filter_path
    )["ids"]


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier thresholds for purchase and refund amounts."""
    return compute_outlier_limits(clean_shop_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments and return each user's behavioral features and segment."""
    return learning.segment_users(
        spark, _event_log_path(spark, data_dir), new_scratch_dir(spark, "segments")
    )["users"]


def repeat_purchase_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the next-week purchase probability and actual outcome for each user known at the cutoff."""
    model_path = new_scratch_dir(spark, "purchase-model")
    return learning.score_repeat_purchases(
        spark, _event_log_path(spark, data_dir), model_path, cutoff
    )["users"]


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the forecast and actual volume for each hour of the week after the cutoff."""
    return learning.forecast_traffic(spark, _event_log_path(spark, data_dir), cutoff)[
        "hours"
    ]


def unusual_user_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all users by anomaly score, based on their event timing, refunds and rejected records."""
    return learning.rank_unusual_users(
        spark, _event_log_path(spark, data_dir), new_scratch_dir(spark, "normal-users")
    )["users"]
