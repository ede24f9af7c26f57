"""Queries for duplicate ids and duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import matching
from tillwright.events import FIELDS, EVENT_TYPES
from tillwright.operators import dedupe
from tillwright.operators.aggregates import fill_missing_groups
from tillwright.operators.validation import filter_usable_events
from tillwright.operators.values import get_number_or_default, ensure_outline_column
from tillwright.queries.data import clean_shop_events, shop_events


def dedupe_keep_first(
    spark: SparkSession, data_dir: str, key: str = "event_id"
) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in input order."""
    return dedupe.keep_first(shop_events(spark, data_dir), [key]).select("seq", *FIELDS)


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row dropped by deduplication, the row kept instead, and whether a valid event was lost."""
    return dedupe.find_dropped_duplicates(shop_events(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids with their occurrence and distinct version counts."""
    return dedupe.count_duplicate_versions(shop_events(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows that have a duplicate id, numbered in input order."""
    return dedupe.find_duplicate_rows(
        shop_events(spark, data_dir).select("seq", *FIELDS)
    )


def dedupe_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and totals per exact event name before and after deduplication."""
    totals = dedupe.compare_dedupe_totals(
        ensure_outline_column(shop_events(spark, data_dir)),
        ["event"],
        get_number_or_default("amount"),
    )
    return fill_missing_groups(totals, "event", EVENT_TYPES)


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases that were probably submitted twice under different ids."""
    return matching.find_double_charges(clean_shop_events(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows that represent the same event, transitively linking retries that changed the id or timestamp."""
    return matching.find_duplicate_clusters(
        filter_usable_events(shop_events(spark, data_dir))
    )
