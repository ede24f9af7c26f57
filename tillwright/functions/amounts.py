"""Parsing and aggregating monetary amounts from uncleaned text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.functions.text import PADDING_PATTERN

_DIGITS_PATTERN = r"\d++(?:_\d++)*+"
_DECIMAL_PATTERN = rf"(?:{_DIGITS_PATTERN}(?:\.(?:{_DIGITS_PATTERN})?)?|\.{_DIGITS_PATTERN})(?:e[+-]?{_DIGITS_PATTERN})?"
# The sign of a NaN stays outside the capture group, because the cast would reject it.
_NUMBER_PATTERN = rf"(?i)\A{PADDING_PATTERN}(?:[+-](?=nan))?([+-]?(?:{_DECIMAL_PATTERN}|inf(?:inity)?)|nan){PADDING_PATTERN}\z"


def parse_number(text: Column) -> Column:
    """Parse text as a double, returning null if it is not a number.

    A plain cast is not enough: it accepts `12d` and `0x1p4`, and rejects `1_250.0`. The zero amounts of view events,
    which make up most of a feed, take a fast path that skips the regex.
    """
    text = text.cast("string")
    number = F.replace(F.regexp_extract(text, _NUMBER_PATTERN, 1), F.lit("_")).try_cast(
        "double"
    )
    return F.when(text.isin("0", "0.0"), 0.0).otherwise(number)


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. One comparison suffices, as Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def total(value: Column, condition: Column | None = None) -> Column:
    """Sum the values, optionally only where `condition` is true. Returns 0 if there is nothing to sum."""
    return F.coalesce(
        F.sum(value if condition is None else F.when(condition, value)), F.lit(0.0)
    )
