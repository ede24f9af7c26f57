"""Row-by-row Python reference implementation of field parsing and validation, used to verify the Spark code."""

import csv
import io
import json
import math
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta, timezone
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

BANGKOK = ZoneInfo("Asia/Bangkok")
FIELDS = ("event_id", "user_id", "event", "amount", "ts")


def number(value: object) -> float | None:
    if isinstance(value, str):
        value = value.strip()
        if not value.isascii():
            return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _parse_digit_pairs(text: str, max_parts: int) -> list[int]:
    """Parse up to `max_parts` two-digit numbers, either all colon-separated or with no separators."""
    parts = (
        text.split(":")
        if ":" in text
        else [text[i : i + 2] for i in range(0, len(text), 2)]
    )
    if not 1 <= len(parts) <= max_parts or any(
        len(part) != 2 or not part.isdigit() for part in parts
    ):
        raise ValueError(text)
    return [int(part) for part in parts]


def _parse_utc_offset(text: str) -> timezone:
    if text == "Z":
        return UTC
    hours, minutes = (*_parse_digit_pairs(text[1:], 2), 0)[:2]
    if text[0] == "Z" or minutes > 59 or hours * 60 + minutes > 18 * 60:
        raise ValueError(text)
    return timezone(
        timedelta(hours=hours, minutes=minutes) * (-1 if text[0] == "-" else 1)
    )


def timestamp(text: object) -> datetime | None:
    """Parse a `ts` value into a datetime, timezone-aware if it has an offset. Return None if it is invalid."""
    if not isinstance(text, str) or not text.isascii():
        return None
    date_text, separator, rest = (
        text.replace(" ", "T", 1).partition("T")
        if "T" not in text
        else text.partition("T")
    )
    try:
        if "".join("9" if char.isdigit() else char for char in date_text) not in (
            "9999-99-99",
            "99999999",
        ):
            return None
        if not separator:
            return datetime.combine(date.fromisoformat(date_text), time())
        offset_pos = min(
            (rest.index(sign) for sign in "Z+-" if sign in rest), default=len(rest)
        )
        time_text, decimal_point, fraction = (
            rest[:offset_pos].replace(",", ".").partition(".")
        )
        parts = _parse_digit_pairs(time_text, 3)
        if decimal_point and not (len(parts) == 3 and fraction.isdigit()):
            return None
        time_of_day = time(*parts, microsecond=int(fraction.ljust(6, "0")[:6]))
        return datetime.combine(
            date.fromisoformat(date_text),
            time_of_day,
            _parse_utc_offset(rest[offset_pos:]) if rest[offset_pos:] else None,
        )
    except ValueError:
        return None


def _is_integer(text: str) -> bool:
    groups = (
        text.strip()
        .removeprefix("+" if text.strip().startswith("+") else "-")
        .split("_")
    )
    return all(group.isdecimal() for group in groups)


def error_code(record: dict) -> str | None:
    """Return the code of the first validation rule that a decoded JSON record violates, or None if it is valid."""
    if any(key not in record for key in FIELDS if key != "amount"):
        return "missing_keys"
    event = record["event"]
    event_id = record["event_id"]
    user_id = record["user_id"]
    ts = timestamp(record["ts"])
    event_type = event.strip().lower() if isinstance(event, str) else ""
    amount = number(record.get("amount")) or 0.0
    checks = {
        "event_empty": lambda: not event_type,
        "event_id_prefix": lambda: not isinstance(event_id, str) or event_id[:1] != "e",
        "event_id_number": lambda: not _is_integer(event_id[1:]),
        "event_not_allowed": lambda: event_type not in ("view", "purchase", "refund"),
        f"{event_type}_amount": lambda: {
            "purchase": amount <= 0,
            "view": amount != 0,
            "refund": amount >= 0,
        }[event_type],
        "user_id_format": lambda: not isinstance(user_id, str)
        or user_id[:1] != "u"
        or not user_id[1:].isdecimal(),
        "ts_format": lambda: ts is None,
        "ts_no_timezone": lambda: ts.tzinfo is None,
    }
    return next((code for code, is_violated in checks.items() if is_violated()), None)


def parse_json_record(line: str) -> dict | None:
    try:
        value = json.loads(line.strip())
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_csv_records(text: str) -> list[dict]:
    header, *records = [
        row for row in csv.reader(io.StringIO(text, newline="")) if row
    ] or [[]]
    return [dict(zip(header, record)) for record in records]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def validate_row(row: dict) -> SimpleNamespace:
    """Validate a table row and return it with `error_code`, `kind`, `value`, `instant` and `usable` added."""
    code = error_code({key: row[key] for key in FIELDS if row.get(key) is not None})
    value = number(row.get("amount")) or 0.0
    return SimpleNamespace(
        **dict.fromkeys(FIELDS) | row,
        error_code=code,
        kind=row.get("event") and row["event"].strip().lower(),
        value=value,
        instant=timestamp(row.get("ts")),
        usable=code is None and math.isfinite(value),
    )


def deduplicate_by_event_id(rows: Iterable[SimpleNamespace]) -> list[SimpleNamespace]:
    return list(
        {
            row.event_id: row
            for row in sorted(rows, key=lambda row: row.seq, reverse=True)
        }.values()
    )


def log(data_dir: str, table_name: str = "shop_events") -> list[SimpleNamespace]:
    return [validate_row(row) for row in read_table_rows(data_dir, table_name)]


def clean_events(data_dir: str) -> list[SimpleNamespace]:
    return [row for row in deduplicate_by_event_id(log(data_dir)) if row.usable]


def bangkok_date(row: SimpleNamespace) -> str:
    return row.instant.astimezone(BANGKOK).date().isoformat()
