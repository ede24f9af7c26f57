"""Lenient and strict conversion of raw string columns to typed columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.functions.records import is_absent, get_non_string_json
from tillwright.functions.text import normalize_event_type, named, normalized
from tillwright.operators.filters import is_kind
from tillwright.operators.values import (
    lenient_time,
    get_number,
    ensure_outline_column,
    with_parsed_values,
)


def _number_or_default(column: str, number: Column, default: float) -> Column:
    return F.when(
        ~F.isnan(number) & ~named(column).contains("_") & number.isNotNull(), number
    ).otherwise(default)


def with_clean_amounts(
    events: DataFrame, column: str = "amount", default: float = 0.0
) -> DataFrame:
    """Parse an amount column and add the non-null columns `is_number`, `amount_safe` and `amount_filled`.

    `amount_safe` is the parsed number, including NaN, or the default if parsing fails. `amount_filled` is stricter,
    for tables aggregated by downstream tools: NaN and numbers with underscore separators also get the default.
    """
    number = F.col("_number")
    return (
        ensure_outline_column(events)
        .withColumn("_number", get_number(column))
        .select(
            *events.columns,
            number.isNotNull().alias("is_number"),
            F.coalesce(number, F.lit(default)).alias("amount_safe"),
            _number_or_default(column, number, default).alias("amount_filled"),
        )
    )


def normalize_text(df: DataFrame, *columns: str) -> DataFrame:
    """Trim and lowercase the given string columns, preserving nulls."""
    return df.withColumns({name: normalized(named(name)) for name in columns})


def flag_kind(events: DataFrame, kind: str = "purchase") -> DataFrame:
    """Add the normalized event type as `kind` and a non-null `is_<kind>` flag. `event` is unchanged."""
    return events.withColumns(
        {
            "kind": normalize_event_type(F.col("event")),
            f"is_{kind.lower()}": is_kind(kind),
        }
    )


def coerced_fields() -> dict[str, Column]:
    """Return the coercion expression for each typed event field. Requires the `with_parsed_values` columns."""
    return {
        "event": F.col("kind"),
        "amount": _number_or_default("amount", F.col("amount_value"), 0.0),
        "ts": lenient_time(),
    }


def coerce_types(events: DataFrame) -> DataFrame:
    """Normalize `event`, and coerce `amount` to a non-null, non-NaN number and `ts` to a nullable timestamp."""
    return (
        with_parsed_values(events).withColumns(coerced_fields()).select(*events.columns)
    )


def normalize_strictly(events: DataFrame) -> DataFrame:
    """Parse `amount` as a number and lowercase `event` without trimming it. No defaults are applied.

    Adds `failure`: the first of `missing_id`, `bad_amount` and `bad_event` that applies, or null. Invalid rows have
    a null amount and event.
    """
    number = F.col("_number")
    is_valid = F.col("failure").isNull()
    failure_reason = (
        F.when(is_absent("event_id") | is_absent("user_id"), "missing_id")
        .when(number.isNull(), "bad_amount")
        .when(
            F.col("event").isNull() | get_non_string_json("event").isNotNull(),
            "bad_event",
        )
    )
    return (
        ensure_outline_column(events)
        .withColumn("_number", get_number("amount"))
        .withColumn("failure", failure_reason)
        .withColumns(
            {
                "event": F.when(is_valid, F.lower("event")),
                "amount": F.when(is_valid, number),
            }
        )
        .select(*events.columns, "failure")
    )
