"""Parse an event's string fields into typed values."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions import timestamps
from tillwright.functions.amounts import parse_number, total
from tillwright.functions.records import SKELETON_COLUMN, get_non_string_json
from tillwright.functions.text import normalize_event_type, named
from tillwright.operators.projection import ProjectionSteps, apply_projections


def ensure_outline_column(events: DataFrame) -> DataFrame:
    """Add a null `SKELETON_COLUMN` if missing, so table rows can be used as parsed records. It is optimized away."""
    if SKELETON_COLUMN in events.columns:
        return events
    return events.withColumn(
        SKELETON_COLUMN, F.expr("CAST(NULL AS map<string, string>)")
    )


def get_number(key: str) -> Column:
    """Parse a record field as a number, or null if invalid. JSON true becomes 1, but the string `true` becomes null."""
    return F.when(get_non_string_json(key) == "true", 1.0).otherwise(
        parse_number(named(key))
    )


def get_number_or_default(key: str, default: float = 0.0) -> Column:
    """Return `get_number`, or `default` if the value is missing or unparseable. NaN and infinity are preserved."""
    return F.coalesce(get_number(key), F.lit(default))


@cache
def _timestamp_steps() -> ProjectionSteps:
    ts = F.col("ts")
    local_datetime = F.col("_clock")
    wall_clock = F.col("wall_clock")
    offset = timestamps.hhmm_to_minutes(F.col("_hhmm"))
    return [
        {
            "_clock": F.when(
                get_non_string_json("ts").isNull(),
                timestamps.extract_local_datetime(ts),
            )
        },
        {
            "wall_clock": timestamps.wall_clock(local_datetime),
            "_hhmm": timestamps.extract_offset_hhmm(ts, local_datetime),
        },
        {
            "offset_minutes": F.when(wall_clock.isNotNull(), offset),
            "instant": timestamps.local_to_utc(wall_clock, offset),
        },
    ]


@cache
def _kind_and_amount_columns() -> dict[str, Column]:
    return {
        "kind": normalize_event_type(F.col("event")),
        "amount_value": get_number_or_default("amount"),
    }


def with_parsed_timestamp(df: DataFrame) -> DataFrame:
    """Parse `ts` and add the following columns. Spark prunes any that are unused.

    - `wall_clock`: the local date and time, interpreted as UTC; null if parsing fails.
    - `offset_minutes`: the UTC offset, positive east of UTC; null if missing.
    - `instant`: the absolute point in time; null unless `ts` parses with an offset.
    """
    return apply_projections(ensure_outline_column(df), _timestamp_steps()).drop(
        "_clock", "_hhmm"
    )


def with_parsed_values(events: DataFrame) -> DataFrame:
    """Add the `with_parsed_timestamp` columns, `kind` (the trimmed, lowercased `event`) and `amount_value`."""
    return with_parsed_timestamp(events).withColumns(_kind_and_amount_columns())


def lenient_time() -> Column:
    """Return `instant`, falling back to `wall_clock` as UTC if there is no offset. Requires `with_parsed_values`."""
    return F.coalesce("instant", "wall_clock")


def has_kind(kind: str) -> Column:
    """Return whether a row from `with_parsed_values` has the given event type."""
    return F.col("kind") == kind


def sum_amount_for_kind(kind: str) -> Column:
    """Sum the amounts of one event type as `<kind>_total`, or 0 if no rows match. Requires `with_parsed_values`."""
    return total(F.col("amount_value"), has_kind(kind)).alias(f"{kind}_total")


def count_of(kind: str) -> Column:
    """Count the rows of one event type as `<kind>s`. Requires `with_parsed_values`."""
    return F.count_if(has_kind(kind)).alias(f"{kind}s")
