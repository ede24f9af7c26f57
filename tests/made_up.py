"""Test data builders. All events, IDs and deliberately corrupted lines are synthetic."""

import csv
import io
import json
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.plain import FIELDS

_LOG_SCHEMA = pa.schema(
    [
        ("seq", pa.int64()),
        ("received_at", pa.timestamp("us", "UTC")),
        *((name, pa.string()) for name in FIELDS),
    ]
)
SCHEMAS = {
    "shop_events": _LOG_SCHEMA,
    "event_resends": _LOG_SCHEMA,
    "event_lines": pa.schema(
        [("seq", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
    ),
    "reject_lines": pa.schema([("file_name", pa.string()), ("line", pa.string())]),
    "csv_files": pa.schema(
        [("file_id", pa.int64()), ("file_name", pa.string()), ("csv_text", pa.string())]
    ),
}

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
ZERO_WIDTH = "\N{ZERO WIDTH SPACE}"

EDGE_CASE_VALUES = {
    "event_id": [
        None,
        "",
        "e",
        "E1",
        " e1",
        "e 1",
        "e1 ",
        "e-1",
        "e+1",
        "e1_0",
        "e1__0",
        "e_1",
        "e1.0",
        "e๑๒",
        "e1\n",
    ],
    "user_id": [
        None,
        "",
        "u",
        "uu",
        "U1",
        "u-1",
        "u1\n",
        " u1",
        "u1_0",
        "u๑",
        "u²",
        "guest",
    ],
    "event": [
        *(
            None,
            "",
            " ",
            f"\t{NO_BREAK}",
            "Purchase",
            "\tPURCHASE\t",
            f"View{WIDE_SPACE}",
            "refund\n",
        ),
        *(f"view{ZERO_WIDTH}", "ｖｉｅｗ", "ÉCHANGE", "vi ew", "1", "true"),
    ],
    "amount": [
        *(
            None,
            "",
            " ",
            "0",
            "-0.0",
            "+0.00",
            ".5",
            "5.",
            "1_250.0",
            "1__0",
            "_1",
            "125e-2",
            "1E3",
            "1e",
            "1e999",
        ),
        *(
            "nan",
            "-NaN",
            "inf",
            "-Infinity",
            "infinite",
            "true",
            "12,50",
            "12d",
            "0x1p4",
            "๑๒",
            f"{NO_BREAK}-7 ",
        ),
    ],
    "ts": [
        *(
            None,
            "",
            "2026-03",
            "2026-03-08",
            "20260308",
            "2026-03-08T23",
            "2026-03-08 23:30",
            "2026-03-08T23:59:59.5",
        ),
        *(
            "2026-03-08T23+07",
            "20260308T2330+0700",
            "2026-03-08T233015,25Z",
            "20260308T23:30:15.123456789-03:30",
        ),
        *(
            "2026-03-08T02:30:00-05:00",
            "2026-03-08T02:30:00",
            "1969-12-31T23:59:59.999999Z",
            "2037-01-01T00:00+18:00",
        ),
        *(
            "2026-02-30T10:00:00Z",
            "2026-03-08T24:00:00Z",
            "2026-03-08T23:59:60Z",
            "2026-03-08T10:00:00+18:01",
        ),
        *(
            "2026-3-08T10:00:00Z",
            " 2026-03-08T10:00:00Z",
            "2026-03-08T10:00:00Z\n",
            "2026-03-08T10:00:00 UTC",
        ),
        *(
            "2026-03-08Z",
            "2026-03-08T",
            "2026-03-08T10:0000Z",
            "2026-03-08T10:00.5Z",
            "0000-01-01",
            "1773000000",
        ),
    ],
}

EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "two\r\nlines",
    ),
    *(
        "ends\n",
        "\nstarts",
        "a\n\nb",
        "tab\t",
        "#hash",
        "ไทย 🛒",
        "x\N{LINE SEPARATOR}y",
        "null",
    ),
]

MALFORMED_LINES = [
    *(
        '{"event_id": "e1", "user_id": "u',
        "{'event_id': 'e1'}",
        '[{"event_id": "e1"}]',
        '{"event_id": "e1",}',
    ),
    *(
        "null",
        "253",
        '"text"',
        "WARN writer restarted",
        "]",
        "{",
        '{"a": 1} trailing',
        '{"a": 1}{"b": 2}',
    ),
    *(
        '{"a": 1},{"b": 2}',
        '{"note": "\\x, "b": 1}',
        '{"note": {"b": tru}}',
        '{"a": 01}',
        '{event_id: "e1"}',
    ),
]
BLANK_LINES = ["", "  ", f"\t{NO_BREAK}"]

# Sunday evening in Bangkok, so events cross day and week boundaries. Also a DST transition date in New York.
_START_TIME = datetime(2026, 3, 8, 16, tzinfo=UTC)
_TIME_THRESHOLDS = [
    timedelta(0),
    timedelta(seconds=60),
    timedelta(minutes=30),
    timedelta(hours=24),
    timedelta(hours=168),
]


def fuzz_values(
    values: Sequence[str | None], alphabet: str, count: int
) -> list[str | None]:
    """Return the values plus variants with up to two characters deleted, inserted or replaced."""
    rng, variants = random.Random(count), list(values)
    for text in rng.choices([value for value in values if value], k=count):
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *rng.choices(alphabet, k=2)])
                + text[pos + rng.randrange(2) :]
            )
        variants.append(text)
    return list(dict.fromkeys(variants))


def create_column_df(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table({name: values}))


def event(event_id: str | None = "e1", **changes) -> dict:
    """Build a valid purchase event and apply the given field overrides."""
    defaults = {
        "user_id": "u1",
        "event": "purchase",
        "amount": "10",
        "ts": "2026-03-01T09:00:00+07:00",
    }
    return {"event_id": event_id} | defaults | changes


def create_log_table(events: Iterable[dict], first_seq: int = 1) -> pa.Table:
    """Build an event log table in the given order. `received_at` defaults to a fixed timestamp."""
    default_received_at = datetime(2026, 3, 1, 2, tzinfo=UTC)
    rows = [
        {"seq": seq, "received_at": default_received_at} | row
        for seq, row in enumerate(events, first_seq)
    ]
    return pa.Table.from_pylist(rows, _LOG_SCHEMA)


def create_log_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(create_log_table(events))


def write_log(path: Path, events: Iterable[dict], first_seq: int = 1) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_log_table(events, first_seq), path)
    return str(path)


def _to_json_lines(lines: Iterable[dict | str]) -> list[str]:
    return [
        line if isinstance(line, str) else json.dumps(line, ensure_ascii=False)
        for line in lines
    ]


def create_lines_df(spark: SparkSession, lines: Iterable[dict | str]) -> DataFrame:
    rows = [
        {"seq": seq, "file_name": "feed.jsonl", "line": line}
        for seq, line in enumerate(_to_json_lines(lines), 1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS["event_lines"]))


def write_lines(path: Path, lines: Iterable[dict | str], ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in _to_json_lines(lines)).encode())
    return str(path)


def list_data_files(directory: Path) -> list[Path]:
    return sorted(path for path in directory.rglob("part-*") if path.is_file())


def corrupt_files(paths: Iterable[Path]) -> int:
    """Corrupt files so that any job reading them fails. Return the number of files corrupted."""
    return sum(path.write_bytes(b"?" * path.stat().st_size) > 0 for path in paths)


def read_output_lines(directory: Path) -> list[str]:
    """Return the sorted lines of all part files under a directory."""
    return sorted(
        line
        for path in list_data_files(directory)
        for line in path.read_bytes().decode().split("\n")[:-1]
    )


def csv_text(
    rows: Iterable[Sequence[str]],
    ending: str = "\r\n",
    quoting: int = csv.QUOTE_MINIMAL,
) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, quoting=quoting).writerows(rows)
    return buffer.getvalue()


def write_data_dir(directory: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory as Parquet. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def generate_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate events with ties, time gaps at and just past each threshold, and every edge-case value.

    The data is skewed toward one user ID and one event ID, and arrival order is independent of `seq`.
    """
    edge_cases = [
        (field, value) for field, values in EDGE_CASE_VALUES.items() for value in values
    ] * 3
    events = []
    for i in range(count):
        instant = (
            _START_TIME
            + rng.choice(_TIME_THRESHOLDS) * rng.randrange(3)
            + timedelta(microseconds=rng.choice([0, 0, 1]))
        )
        zone = timezone(timedelta(minutes=rng.choice([420, 420, 0, -300, 345])))
        event_type = rng.choice(["view", "purchase", "purchase", "refund"])
        amount = rng.choice(["5", "5.00", "12.25", "600"])
        row = {
            "received_at": instant
            + timedelta(minutes=rng.choice([0, 1, 10, 11, 120, 121, -120, -121, 1500])),
            "event_id": rng.choice(["e0", f"e{rng.randrange(count)}", *[f"e{i}"] * 3]),
            "user_id": rng.choice(
                ["u7", f"u{rng.randrange(12)}", f"u{rng.randrange(150)}"]
            ),
            "event": event_type,
            "amount": {
                "view": rng.choice([None, "0"]),
                "purchase": amount,
                "refund": f"-{amount}",
            }[event_type],
            "ts": instant.astimezone(zone).isoformat(),
        }
        events.append(row | dict(edge_cases[i : i + 1]))
    return [
        row | {"seq": seq}
        for row, seq in zip(events, rng.sample(range(-count, 10**12), count))
    ]


def _generate_edge_case_lines(rng: random.Random, count: int) -> list[str]:
    non_string_fields = [
        *(
            {"event_id": 4711},
            {"user_id": 12},
            {"event": 1},
            {"event": True},
            {"event": ["view"]},
            {"ts": 20260308},
        ),
        *({"amount": value} for value in (True, False, 7, -2.5, {"value": 40}, [1])),
    ]
    extras = [
        *({"channel": value} for value in ("web", "app", "", None)),
        *({"note": text} for text in EDGE_CASE_TEXTS),
        *(
            {"points": 3},
            {"points": 2.5},
            {"build": 401},
            {"build": "402-rc"},
            {"gift": False},
            {"never": None},
        ),
        *(
            {"basket": [{"sku": "k1"}, 2]},
            {"context": {"ts": 5, "event": "open"}},
            {"userId": "u1"},
            {"a.b`c": 1},
        ),
        *({"seq": 2**63 - 1}, {"line": 2**63}, {"date": "today"}),
    ]
    lines = [*MALFORMED_LINES, *BLANK_LINES, "{}"]
    for i, row in enumerate(generate_edge_case_events(rng, count)):
        record = {
            key: row[key]
            for key in FIELDS
            if row[key] is not None or rng.random() < 0.5
        }
        record |= (
            rng.choice(extras)
            | rng.choice(extras[:4])
            | (rng.choice(non_string_fields) if i % 9 == 0 else {})
        )
        keys = rng.sample(list(record), len(record))
        line = json.dumps(
            {key: record[key] for key in keys}, ensure_ascii=rng.random() < 0.5
        )
        lines.append(rng.choice([line, line, line, f" {line}\t{NO_BREAK}"]))
    return rng.sample(lines, len(lines))


def _generate_edge_case_csv_files(rng: random.Random) -> list[str]:
    headers = [
        FIELDS,
        ("ts", "note", "user_id", "event_id", "channel", "event", "amount"),
        FIELDS[:3] + FIELDS[4:],
    ]
    events = generate_edge_case_events(rng, 420)
    files = ["", "\r\n", "event_id,ts\n", 'event_id,note\n""\n \ne5']
    for i in range(6):
        header, rows = headers[i % 3], []
        for row in events[i::6]:
            fields = [
                row.get(name, rng.choice(EDGE_CASE_TEXTS)) or "" for name in header
            ]
            rows.append(
                rng.choice([*[fields] * 12, fields[:2], [*fields, "surplus"], []])
            )
        quoting = csv.QUOTE_ALL if i == 4 else csv.QUOTE_MINIMAL
        files.append(csv_text([header, *rows], "\r\n" if i % 2 else "\n", quoting))
    return files


def write_edge_case_data_dir(directory: Path, seed: int = 1) -> str:
    """Write a small data directory in which every table covers the edge cases of its format."""
    rng = random.Random(seed)
    reject_lines = _generate_edge_case_lines(rng, 320)
    return write_data_dir(
        directory,
        shop_events=generate_edge_case_events(rng, 1200),
        event_resends=generate_edge_case_events(rng, 450),
        event_lines=[
            {"seq": seq * 3, "file_name": f"feed-{9 - seq // 100}.jsonl", "line": line}
            for seq, line in reversed(
                list(enumerate(_generate_edge_case_lines(rng, 700)))
            )
        ],
        reject_lines=[
            {
                "file_name": rng.choice(
                    ["rejects.jsonl", "date=2026-03-08/rejects.jsonl"]
                ),
                "line": padding + line,
            }
            for padding in ("", "", " ")
            for line in rng.sample(reject_lines, 250)
        ],
        csv_files=[
            {
                "file_id": (i * 7) % 10 * 5,
                "file_name": f"drop-{i}.csv",
                "csv_text": text,
            }
            for i, text in enumerate(_generate_edge_case_csv_files(rng))
        ],
    )
