"""Date, hour and duration expressions for timestamps.

Spark's `to_date`, `hour` and `date_format` depend on the session time zone. These functions take the zone as an
argument and work on integers, which are also cheaper grouping keys than formatted strings.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwright.events import BUSINESS_ZONE

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / 1e6


def _to_local_time(instant: Column, zone: str) -> Column:
    return instant if zone == "UTC" else F.from_utc_timestamp(instant, zone)


def period_index(instant: Column, duration: timedelta, zone: str = "UTC") -> Column:
    """Return the index of the fixed-length period containing `instant`, counted from 1970-01-01 local time."""
    return F.floor(
        F.unix_seconds(_to_local_time(instant, zone)) / duration.total_seconds()
    )


def period_start(index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the UTC period with the given index."""
    return F.timestamp_micros(index * to_micros(duration))


def local_date(instant: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Return the date of `instant` in the given time zone."""
    return F.date_from_unix_date(period_index(instant, DAY, zone).cast("int"))


def local_time(instant: Column, zone: str = BUSINESS_ZONE) -> Column:
    """Return the wall-clock time of `instant` in the given time zone, as a `timestamp_ntz`."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(_to_local_time(instant, zone)), epoch
    )


def week_start(date: Column) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, F.weekday(date))


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def format_date(hour_index: Column) -> Column:
    """Format an hourly `period_index` as `YYYY-MM-DD`."""
    return F.date_from_unix_date(F.floor(hour_index / 24).cast("int")).cast("string")


def format_hour(hour_index: Column) -> Column:
    """Format an hourly `period_index` as `HH`."""
    return _zero_pad(F.pmod(hour_index, 24), 2)


def format_minute(minute_index: Column) -> Column:
    """Format a per-minute `period_index` as `HH:MM`."""
    return F.concat(
        format_hour(F.floor(minute_index / 60)),
        F.lit(":"),
        _zero_pad(F.pmod(minute_index, 60), 2),
    )


def format_utc_timestamp(instant: Column) -> Column:
    """Format `instant` as ISO 8601 with a `+00:00` offset, with six fractional digits unless the fraction is zero."""
    datetime_text = F.substring(
        local_time(instant, "UTC").cast("string"), 1, len("YYYY-MM-DD HH:MM:SS")
    )
    fraction = F.pmod(F.unix_micros(instant), 1_000_000)
    return F.concat(
        F.replace(datetime_text, F.lit(" "), F.lit("T")),
        F.when(fraction != 0, F.concat(F.lit("."), _zero_pad(fraction, 6))).otherwise(
            ""
        ),
        F.lit("+00:00"),
    )
