"""Event-time and feed health queries."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import feed_health
from tillwright.operators import event_time
from tillwright.operators.dedupe import keep_first
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.queries.data import clean_shop_events, shop_events


def event_time_utc(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Convert each timestamp to UTC, or report why the conversion failed."""
    return event_time.with_utc_time(
        shop_events(spark, data_dir).select("seq", "ts"), strict
    )


def event_time_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each row's Bangkok time, its wall-clock date, hour and minute, and its ingest date."""
    return event_time.with_time_fields(
        shop_events(spark, data_dir).select("seq", "ts")
    ).drop("ts")


def bucket_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket valid, deduplicated events by Bangkok hour and number them in input order within each bucket."""
    valid_df = with_error_code(keep_first(shop_events(spark, data_dir))).filter(
        is_valid()
    )
    return event_time.bucket_by_hour(
        valid_df.select("seq", "event_id", "instant")
    ).drop("instant")


def repair_missing_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair deduplicated events whose only error is a missing UTC offset, using each user's usual offset."""
    return event_time.repair_offsets(keep_first(shop_events(spark, data_dir)))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event arrival lateness per day."""
    return feed_health.compute_arrival_lateness(clean_shop_events(spark, data_dir))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event-time intervals in which the feed has no events."""
    return feed_health.find_feed_gaps(clean_shop_events(spark, data_dir))


def hourly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every hour in the feed's arrival range, flagging volumes that are anomalous for that time of day."""
    hour_range = feed_health.get_arrival_hour_range(shop_events(spark, data_dir))
    return feed_health.detect_hourly_anomalies(
        clean_shop_events(spark, data_dir), hour_range
    )
