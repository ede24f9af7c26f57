"""Strict row-level ISO 8601 parsing, independent of the session time zone.

Spark's cast is both too lenient (`2026-02`, unpadded fields, zone names) and too strict (`09:00+07:00`, comma
fractions, basic format without separators), so the format is validated first and uncommon formats are normalized.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.events import UNKNOWN_DATE

# These patterns check only the format. The cast rejects nonexistent dates and times.
_DATE_PATTERN = r"(?!0000)\d\d\d\d(?:-\d\d-\d\d|\d\d\d\d)"
_TIME_PATTERN = r"\d\d(?:(?::\d\d:\d\d|\d\d\d\d)(?:[.,]\d++)?+|:?\d\d|)"
_OFFSET_PATTERN = r"(?:[+-](?:(?:0\d|1[0-7])(?::?[0-5]\d)?|18(?::?00)?)|Z)"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}|\z)){_OFFSET_PATTERN}?\z"
)

DATE_LENGTH = len("YYYY-MM-DD")
_TIMESTAMP_DIGIT_COUNT = len("YYYYMMDDHHMMSSffffff")


def extract_local_datetime(ts: Column) -> Column:
    """Extract the date and time without the UTC offset. Return an empty string if the timestamp is malformed."""
    return F.regexp_extract(ts, _TIMESTAMP_PATTERN, 1)


def wall_clock(local_datetime: Column) -> Column:
    """Parse an `extract_local_datetime` result as UTC, truncated to microseconds. Return null if empty or invalid."""
    digits = F.rpad(
        F.regexp_replace(local_datetime, r"\D", ""), _TIMESTAMP_DIGIT_COUNT, "0"
    )
    extended_format = F.when(
        local_datetime != "",
        F.regexp_replace(digits, r"\A(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6."),
    )
    ts_ntz = F.coalesce(
        local_datetime.try_cast("timestamp_ntz"),
        extended_format.try_cast("timestamp_ntz"),
    )
    return F.timestamp_seconds(
        (ts_ntz - F.lit("1970-01-01").cast("timestamp_ntz")).cast("decimal(18, 6)")
    )


def extract_offset_hhmm(ts: Column, local_datetime: Column) -> Column:
    """Extract the UTC offset after `local_datetime` in `ts` as an integer (`-03:30` gives -330), or null if absent."""
    digits = F.replace(F.substr(ts, F.octet_length(local_datetime) + 1), F.lit(":"))
    offset = F.when(ts.endswith("Z"), 0).otherwise(
        F.rpad(digits, len("+HHMM"), "0").try_cast("int")
    )
    return F.when((local_datetime != "") & (local_datetime != ts), offset)


def hhmm_to_minutes(hhmm: Column) -> Column:
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def local_to_utc(local_ts: Column, offset_minutes: Column) -> Column:
    """Convert a local timestamp that is `offset_minutes` ahead of UTC to UTC."""
    return F.timestamp_micros(
        F.unix_micros(local_ts) - offset_minutes.cast("bigint") * 60_000_000
    )


def extract_date_prefix(ts: Column) -> Column:
    """Return the first ten characters of `ts` without validation, or `unknown` if it is null or too short."""
    return F.when(
        F.length(ts) >= DATE_LENGTH, F.substring(ts, 1, DATE_LENGTH)
    ).otherwise(UNKNOWN_DATE)


def extract_valid_date(ts: Column) -> Column:
    """Return the first ten characters of `ts` if they are a valid `YYYY-MM-DD` date, else `unknown`."""
    prefix = F.substring(ts, 1, DATE_LENGTH)
    is_valid_date = (
        prefix.try_cast("date").cast("string") == prefix
    ) & ~prefix.startswith("0000")
    return F.when(is_valid_date, prefix).otherwise(UNKNOWN_DATE)
