"""Derive time columns for events.

An event has two notions of time. Its *instant* can be converted to any time zone. Its *wall-clock time* is the local
time in `ts` and is never converted: `2026-03-02T21:15:00-05:00` has a wall-clock date of 2 March, but falls on
3 March in Bangkok.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.events import BUSINESS_OFFSET_MINUTES, BUSINESS_ZONE
from tillwright.functions import calendar
from tillwright.functions.calendar import HOUR, MINUTE
from tillwright.functions.timestamps import (
    DATE_LENGTH,
    local_to_utc,
    extract_date_prefix,
)
from tillwright.operators.dedupe import keep_first
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import with_position
from tillwright.operators.projection import with_column_no_pushdown
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.operators.values import lenient_time, with_parsed_timestamp
from tillwright.storage import checkpoint


def date_hour_columns(hour_index: Column, prefix: str = "event_") -> list[Column]:
    """Return the string columns `<prefix>date` and `<prefix>hour` for an hourly `period_index`."""
    return [
        calendar.format_date(hour_index).alias(f"{prefix}date"),
        calendar.format_hour(hour_index).alias(f"{prefix}hour"),
    ]


def local_hour_index(zone: str = BUSINESS_ZONE) -> Column:
    """Return the hourly period index of `instant` in the given time zone."""
    return calendar.period_index(F.col("instant"), HOUR, zone)


def event_date(zone: str = BUSINESS_ZONE) -> Column:
    """Return the date of `instant` in the given time zone."""
    return calendar.local_date(F.col("instant"), zone).alias("event_date")


def hourly_time_columns(zone: str = BUSINESS_ZONE) -> list[Column]:
    """Return the hourly table's time columns: `instant` as the UTC string `event_dt_utc`, and its local date and hour."""
    return [
        calendar.format_utc_timestamp(F.col("instant")).alias("event_dt_utc"),
        *date_hour_columns(local_hour_index(zone)),
    ]


def _local_time_columns(zone: str) -> list[Column]:
    local_time = calendar.local_time(F.col("instant"), zone)
    return [
        local_time.alias("local_time"),
        event_date(zone).cast("string").alias("local_date"),
    ]


def wall_clock_minute_index() -> Column:
    """Return the minute-level period index of `wall_clock`."""
    return calendar.period_index(F.col("wall_clock"), MINUTE)


def minute_columns(minute_index: Column) -> list[Column]:
    """Return the string columns `event_date`, `event_hour` and `event_minute` for a minute-level `period_index`."""
    return [
        *date_hour_columns(F.floor(minute_index / 60)),
        calendar.format_minute(minute_index).alias("event_minute"),
    ]


def with_utc_time(events: DataFrame, strict: bool = False) -> DataFrame:
    """Normalize timestamps with mixed offsets to UTC.

    Adds `status` (`ok`, `ts_no_timezone` or `ts_format`), `event_time` (the instant) and `lenient_time`, which also
    interprets timestamps without an offset as UTC. With `strict`, any status other than `ok` fails the job.
    """
    error = F.when(F.col("wall_clock").isNull(), "ts_format").otherwise(
        "ts_no_timezone"
    )
    if strict:
        error = F.raise_error(
            F.format_string("%s: '%s' is not a timestamp with an offset", error, "ts")
        )
    status = F.when(F.col("instant").isNotNull(), "ok").otherwise(error)
    return with_column_no_pushdown(
        with_parsed_timestamp(events), "status", status
    ).select(
        *events.columns,
        "status",
        F.col("instant").alias("event_time"),
        lenient_time().alias("lenient_time"),
    )


def with_local_time(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Add `local_time` and `local_date` in the given time zone. Both are null unless `ts` parses with an offset."""
    return with_parsed_timestamp(events).select(
        *events.columns, *_local_time_columns(zone)
    )


def with_wall_clock_fields(events: DataFrame) -> DataFrame:
    """Add `event_date`, `event_hour` and `event_minute` from the wall-clock time in `ts`, or null if parsing fails."""
    return with_parsed_timestamp(events).select(
        *events.columns, *minute_columns(wall_clock_minute_index())
    )


def with_time_fields(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Add the `with_local_time` and `with_wall_clock_fields` columns in one parse, plus `ingest_date` (`ts` date prefix)."""
    ingest_date = extract_date_prefix(F.col("ts")).alias("ingest_date")
    time_columns = (
        *_local_time_columns(zone),
        *minute_columns(wall_clock_minute_index()),
        ingest_date,
    )
    return with_parsed_timestamp(events).select(*events.columns, *time_columns)


def enrich_time(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Add the `hourly_time_columns`. Fails the job if a timestamp is unparseable or has no offset."""
    utc_df = with_utc_time(events, strict=True).withColumn(
        "instant", F.col("event_time")
    )
    return utc_df.select(*events.columns, *hourly_time_columns(zone))


def bucket_by_hour(events: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Add the local `event_date` and `event_hour`, each row's `position` in its hourly bucket, and the `bucket_size`.

    `events` must have an `instant` column. Positions are ordered by `seq`, not event time.
    """
    bucketed_df = events.withColumn("hour_no", local_hour_index(zone))
    ranked_df = with_position(
        bucketed_df, ["hour_no"], ["seq"], "position", "bucket_size"
    )
    return ranked_df.select(
        *events.columns, *date_hour_columns(F.col("hour_no")), "position", "bucket_size"
    )


def repair_offsets(
    events: DataFrame, default_offset_minutes: int = BUSINESS_OFFSET_MINUTES
) -> DataFrame:
    """Repair events whose only error is a missing UTC offset by imputing the user's most frequent offset.

    Ties resolve to the lowest offset. Users with no valid events get the default. Date-only values are not repaired.
    """
    is_repairable = (F.col("error_code") == "ts_no_timezone") & (
        F.length("ts") > DATE_LENGTH
    )
    repairable_row = F.when(
        is_repairable, F.struct("event_id", "ts", "wall_clock")
    ).alias("row")
    # In a single pass, aggregate valid events to counts per user and offset while retaining the repairable rows.
    counts_df = checkpoint(
        with_error_code(events)
        .filter(is_valid() | is_repairable)
        .groupBy("user_id", "offset_minutes", repairable_row)
        .count()
    )
    user_offsets_df = keep_first(
        counts_df.filter("row IS NULL"),
        ["user_id"],
        [F.desc("count"), "offset_minutes"],
    )
    user_offsets_df = user_offsets_df.selectExpr(
        "user_id", "offset_minutes AS usual_offset"
    )
    missing_offset_df = counts_df.filter("row IS NOT NULL").select("user_id", "row.*")
    offset = F.coalesce("usual_offset", F.lit(default_offset_minutes))
    return lookup_join(missing_offset_df, user_offsets_df, ["user_id"]).select(
        "event_id",
        "user_id",
        "ts",
        offset.alias("offset_minutes"),
        F.when(F.col("usual_offset").isNull(), "default")
        .otherwise("user")
        .alias("basis"),
        local_to_utc(F.col("wall_clock"), offset).alias("event_time"),
    )
