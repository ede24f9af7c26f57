"""Jobs that train models or build sketches from an event log, persist them, and use them for scoring and estimation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached
from tillwright.analytics import sketches
from tillwright.analytics.feed_health import (
    get_arrival_hour_range,
    count_events_per_hour,
)
from tillwright.jobs import Report, job
from tillwright.models import repeat_purchase, segments, traffic, unusual_users
from tillwright.models.store import load_model, save_model
from tillwright.operators.dedupe import clean_events
from tillwright.sinks.parquet import replace_table
from tillwright.sources.parquet import read_event_log, read_table
from tillwright.storage import checkpoint


def _read_clean_events(spark: SparkSession, input_path: str) -> DataFrame:
    return clean_events(read_event_log(spark, input_path))


@job
def segment_users(
    spark: SparkSession, input_path: str, model_path: str, count: int = 4, seed: int = 0
) -> Report:
    """Cluster users by behavior, save the scaling parameters and centroids, and assign each user to a segment."""
    features = checkpoint(
        segments.build_segment_features(_read_clean_events(spark, input_path))
    )
    save_model(spark, segments.fit_segments(features, count, seed), model_path)
    return {
        "users": load_model(spark, segments.SegmentModel, model_path).assign(features)
    }


@job
def score_repeat_purchases(
    spark: SparkSession, input_path: str, model_path: str, cutoff: datetime
) -> Report:
    """Train on pre-cutoff data, score each user's purchase probability for the next week, and report ROC AUC."""
    activity = checkpoint(
        repeat_purchase.aggregate_daily_activity(
            _read_clean_events(spark, input_path), cutoff
        )
    )
    save_model(spark, repeat_purchase.fit_purchase_model(activity), model_path)
    model = load_model(spark, repeat_purchase.PurchaseModel, model_path)
    scores = model.score(repeat_purchase.build_user_features(activity, day=0))
    scores = scores.select("user_id", "past_purchases", "bought", "score")
    return {"area_under_roc": repeat_purchase.area_under_roc(scores), "users": scores}


@job
def forecast_traffic(spark: SparkSession, input_path: str, cutoff: datetime) -> Report:
    """Forecast hourly volume for the week after the cutoff and compare its error with a previous-week baseline.

    The training window covers every hour from the earliest arrival of a pre-cutoff event up to the cutoff.
    """
    cutoff_hour = traffic.to_hour_index(cutoff)
    with cached(
        _read_clean_events(spark, input_path).select("instant", "received_at")
    ) as events:
        start_hour = min(
            [
                cutoff_hour,
                *get_arrival_hour_range(events.filter(F.col("instant") < cutoff))[:1],
            ]
        )
        hour_range = range(
            min(start_hour, cutoff_hour - traffic.WEEK_HOURS),
            cutoff_hour + traffic.WEEK_HOURS,
        )
        hourly_counts = checkpoint(count_events_per_hour(events, hour_range))
    model = traffic.fit_traffic(
        hourly_counts.filter(F.col("hour_no").between(start_hour, cutoff_hour - 1)),
        cutoff_hour,
    )
    forecast = traffic.forecast_week(hourly_counts, model)
    mae_cols = (
        F.mean(F.abs(F.col(name) - F.col("actual"))).alias(name)
        for name in ("forecast", "last_week")
    )
    return {
        "mean_absolute_error": forecast.agg(*mae_cols).first().asDict(),
        "hours": forecast,
    }


@job
def rank_unusual_users(spark: SparkSession, input_path: str, model_path: str) -> Report:
    """Fit and save a baseline of normal user behavior, then rank all users by their distance from it."""
    features = checkpoint(
        unusual_users.build_anomaly_features(read_event_log(spark, input_path))
    )
    model = unusual_users.fit_user_baseline(features)
    save_model(spark, model, model_path)
    return {"users": model.rank(features)}


@job
def sketch_active_users(
    spark: SparkSession, input_path: str, summary_path: str
) -> Report:
    """Write one user sketch per day, then estimate daily, weekly and total active users from the sketches alone."""
    daily_sketches = sketches.build_daily_user_sketches(
        _read_clean_events(spark, input_path)
    )
    replace_table(daily_sketches, summary_path)
    return {
        "periods": sketches.estimate_active_users(
            read_table(spark, summary_path, daily_sketches.schema)
        )
    }


@job
def summarize_ids(spark: SparkSession, input_path: str, summary_path: str) -> None:
    """Write a Bloom filter of the log's event ids, using about two bytes per id."""
    replace_table(
        sketches.build_bloom_filter(read_event_log(spark, input_path)), summary_path
    )


@job
def screen_delivery(spark: SparkSession, input_path: str, summary_path: str) -> Report:
    """Probe a stored Bloom filter to find which ids in a delivery are definitely new and which need an exact check."""
    return {
        "ids": sketches.probe_bloom_filter(
            read_event_log(spark, input_path), spark.read.parquet(summary_path)
        )
    }
