"""Queries that filter, group and preview raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.events import FIELDS
from tillwright.functions.calendar import local_date
from tillwright.operators import aggregates, filters
from tillwright.operators.values import with_parsed_values
from tillwright.plans import exports
from tillwright.queries.data import event_lines, shop_events, table_path
from tillwright.sources.jsonl import select_records_with_keys
from tillwright.storage import new_scratch_dir

LARGE_PAYMENTS_FILTER = (
    "kind IN ('purchase', 'refund') AND abs(nanvl(amount_value, 0D)) >= 500"
)
NON_STORE_COUPONS_FILTER = (
    "coupon IS NOT NULL AND store IS NULL AND channel IN ('app', 'kiosk')"
)


def filter_rows(
    spark: SparkSession, data_dir: str, condition: Column | str = LARGE_PAYMENTS_FILTER
) -> DataFrame:
    """Return the rows matching `condition`, by default large purchases and refunds."""
    return filters.filter_events(shop_events(spark, data_dir), condition).select(
        "seq", *FIELDS
    )


def select_exact_event(
    spark: SparkSession,
    data_dir: str,
    event: str = "refund",
    columns: Sequence[str] = ("seq", "user_id", "amount"),
) -> DataFrame:
    """Select `columns` from the rows whose event type exactly matches `event`."""
    return filters.select_event(shop_events(spark, data_dir), event, columns)


def first_and_last_rows(
    spark: SparkSession, data_dir: str, head: int = 3, tail: int = 5
) -> DataFrame:
    """Return the first `head` and last `tail` rows of the event log in input order."""
    return filters.preview(
        shop_events(spark, data_dir).select("seq", *FIELDS), head, tail
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event IDs and wall-clock dates in the event log."""
    fields = {
        "event_id": F.col("event_id"),
        "event_date": local_date(F.col("wall_clock"), "UTC"),
    }
    return aggregates.distinct_values(
        with_parsed_values(shop_events(spark, data_dir)), fields
    )


def group_totals_by_key(
    spark: SparkSession,
    data_dir: str,
    where: Column | str = "event = 'purchase'",
    key: str = "channel",
    value_key: str = "amount",
) -> DataFrame:
    """Count matching records and sum `value_key` per `key`, by default purchase amounts per sales channel."""
    records_df = select_records_with_keys(
        event_lines(spark, data_dir), [key, value_key], where=where
    )
    return aggregates.aggregate_group_totals(records_df, [key], value_key)


def extract_records(
    spark: SparkSession,
    data_dir: str,
    where: Column | str = NON_STORE_COUPONS_FILTER,
    keys: Sequence[str] = ("event_id", "user_id", "amount", "coupon"),
) -> DataFrame:
    """Export records matching `where` and return the selected `keys`. Defaults to app and kiosk coupon usage."""
    input_path = table_path(spark, data_dir, "event_lines")
    output_dir = new_scratch_dir(spark, "extract")
    return exports.extract_records(spark, input_path, output_dir, where, list(keys))[
        "matches"
    ]
