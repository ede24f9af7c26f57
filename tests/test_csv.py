"""Tests that the CSV reader and writer match Python's `csv` module."""

import gzip
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    EDGE_CASE_TEXTS,
    create_column_df,
    fuzz_values,
    list_data_files,
)
from tillwright.queries import files, jobs
from tillwright.sinks.csv import write_csv
from tillwright.sources import csv
from tillwright.sources.csv import read_csv
from tillwright.sources.lines import scan_text_files

COLUMNS = [*plain.FIELDS, "note"]


def expected_records(data_dir: str) -> list[tuple]:
    return [
        (file["file_id"], record_no, *map(record.get, COLUMNS))
        for file in plain.read_table_rows(data_dir, "csv_files")
        for record_no, record in enumerate(plain.parse_csv_records(file["csv_text"]), 1)
    ]


def test_scan(spark, data_dir):
    assert_same_rows(files.scan_csv(spark, data_dir), expected_records(data_dir))


def test_daily_load(spark, data_dir):
    def to_output_row(row: SimpleNamespace) -> tuple:
        date = row.ts[:10] if row.ts[4] == "-" else "unknown"
        return date, row.seq[0], row.event_id, row.user_id, row.event, row.value, row.ts

    rows = [
        plain.validate_row({"seq": row[:2], **dict(zip(COLUMNS, row[2:]))})
        for row in expected_records(data_dir)
    ]
    expected = [
        to_output_row(row)
        for row in plain.deduplicate_by_event_id(rows)
        if row.error_code is None
    ]
    assert_same_rows(jobs.csv_daily_load(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("split_bytes", "chunk_lines"),
    [("1500", 1), ("1500", 3), ("700", 1000), ("128m", 1000)],
)
def test_read_is_independent_of_split_and_chunk_size(
    spark, settings, monkeypatch, odd_data, tmp_path, split_bytes, chunk_lines
):
    monkeypatch.setattr(csv, "CHUNK_LINES", chunk_lines)
    settings(
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    # Generate synthetic files with deliberately stray, doubled and unclosed quotes.
    rng = random.Random(chunk_lines)
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "é", '12" pipe']
    texts = [file["csv_text"] for file in plain.read_table_rows(odd_data, "csv_files")]
    texts += [
        "event_id,note,ts\n" + "".join(rng.choices(tokens, k=400)) + "\n"
        for _ in range(12)
    ]
    for file_id, text in enumerate(texts):
        file_name, compress = (
            (f"{file_id}.csv.gz", gzip.compress)
            if file_id % 3 == 0
            else (f"{file_id}.csv", bytes)
        )
        (tmp_path / file_name).write_bytes(compress(text.encode()))
    expected = [
        (file_id, record_no, *map(record.get, COLUMNS))
        for file_id, text in enumerate(texts)
        for record_no, record in enumerate(plain.parse_csv_records(text), 1)
    ]
    records = collect_rows(read_csv(spark, str(tmp_path), COLUMNS))
    assert_same_rows(
        [(int(path.split("/")[-1].split(".")[0]), *rest) for path, *rest in records],
        expected,
    )
    files_df = spark.createDataFrame(
        enumerate(texts), "file_id bigint, csv_text string"
    )
    assert_same_rows(csv.parse_csv(files_df, COLUMNS), expected)


def test_chunk_size_stays_bounded_after_stray_quote(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(csv, "CHUNK_LINES", 50)
    (tmp_path / "a.csv").write_text(
        'event_id,note\ne0,12" pipe\n'
        + "e1,plain\n" * 1000
        + 'e2,"two\nlines"\n' * 1000
    )
    chunks = csv.split_on_record_boundaries(
        scan_text_files(spark, str(tmp_path))
    ).collect()
    assert max(chunk.csv_text.count("\n") for chunk in chunks) <= 51
    counts = read_csv(spark, str(tmp_path)).groupBy("event_id", "note").count()
    assert_same_rows(
        counts,
        [("e0", '12" pipe', 1), ("e1", "plain", 1000), ("e2", "two\nlines", 1000)],
    )


def test_read_fails_when_unclosed_quote_exceeds_max_record_size(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(csv, "CHUNK_LINES", 50)
    monkeypatch.setattr(csv, "MAX_RECORD_BYTES", 2000)
    (tmp_path / "a.csv").write_text(
        'event_id,note\ne0,"never closed\n' + "e1,plain\n" * 1000
    )
    with pytest.raises(PySparkException, match="a.csv is open for over 2000 bytes"):
        read_csv(spark, str(tmp_path))


def test_columns_default_to_union_of_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\N{BYTE ORDER MARK}x,"y.z"\r\n1,2\r\n'.encode())
    (tmp_path / "b.csv").write_bytes(b"\nx,w\n3,\n")
    records = read_csv(spark, str(tmp_path)).drop("file_id", "record_no")
    assert records.columns == ["x", "w", "y.z"]
    assert_same_rows(records, [("1", None, "2"), ("3", "", None)])


@pytest.mark.parametrize("columns", [["text"], ["absent", "text"], ["text", "absent"]])
def test_special_characters_round_trip(spark, tmp_path, columns):
    texts = fuzz_values([None, *EDGE_CASE_TEXTS], '",\\\r\n \t#\0a', 2000)
    write_csv(
        create_column_df(spark, "text", texts).repartition(3), str(tmp_path), columns
    )

    expected = [
        tuple(text or "" if name == "text" else "" for name in columns)
        for text in texts
    ]
    records = [
        record
        for path in list_data_files(tmp_path)
        for record in plain.parse_csv_records(path.read_bytes().decode())
    ]
    assert all(list(record) == columns for record in records)
    assert_same_rows([tuple(record.values()) for record in records], expected)
    assert_same_rows(read_csv(spark, str(tmp_path), columns).select(*columns), expected)
