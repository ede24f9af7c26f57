"""Tests for JSON Lines reading, writing and schema inference."""

import gzip
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tests import plain
from tests.compare import assert_same_rows
from tests.made_up import (
    EDGE_CASE_TEXTS,
    MALFORMED_LINES,
    create_column_df,
    fuzz_values,
    list_data_files,
    event,
    create_lines_df,
    read_output_lines,
    write_lines,
)
from tillwright.functions.records import MALFORMED_COLUMN
from tillwright.operators.validation import with_error_code
from tillwright.sinks.jsonl import append_delivery, write_jsonl
from tillwright.sources import inference, jsonl
from tillwright.sources.jsonl import (
    MalformedInputError,
    inspect_lines,
    parse_ids,
    parse_lines,
    parse_records,
    parse_whole_lines,
    read_jsonl_table,
)
from tillwright.sources.lines import with_file_metadata, read_lines, scan_text_files


@pytest.fixture(scope="module")
def damaged_lines() -> list[str]:
    # Synthetic records, deliberately corrupted by fuzzing.
    records = [
        event(amount=12.5, note='a "b" \\ é\n', basket=[{"n": None}]),
        event(amount=True),
        event(ts=None),
    ]
    return fuzz_values(
        [*map(json.dumps, records), *MALFORMED_LINES], '{}[]":,\\ \te1.-u', 6000
    )


def test_fuzzed_line_error_codes_match_python_reference(spark, damaged_lines):
    def expected_error_code(line: str) -> str | None:
        record = plain.parse_json_record(line)
        return "malformed" if record is None else plain.error_code(record)

    validated_df = with_error_code(
        parse_lines(create_lines_df(spark, damaged_lines))
    ).select("line", "error_code")
    assert_same_rows(
        validated_df,
        [(line, expected_error_code(line)) for line in damaged_lines if line.strip()],
    )


def test_schema_inference_matches_python_reference_on_fuzzed_lines(
    spark, damaged_lines
):
    records = [plain.parse_json_record(line) for line in damaged_lines if line.strip()]
    schema = inference.find_schema(create_lines_df(spark, damaged_lines))
    assert schema.malformed == records.count(None)
    assert set(schema.types) == {key for record in records for key in record or ()}


def test_duplicate_keys_and_unquoted_non_finite_numbers_match_python_json(spark):
    lines = [
        '{"amount": 1, "amount": 2}',
        '{"amount": NaN}',
        '{"amount": -Infinity}',
        '{"amount": 1e999}',
    ]
    lines_df = create_lines_df(spark, lines)
    expected = [
        (seq, float(json.loads(line)["amount"])) for seq, line in enumerate(lines, 1)
    ]
    assert_same_rows(inspect_lines(lines_df).select("seq", "amount"), expected)
    assert inference.find_schema(lines_df).type_names == {"amount": "double"}


@pytest.mark.parametrize("split_bytes", ["300", "128m"])
def test_line_order_is_preserved_for_any_split_size(
    spark, settings, tmp_path, split_bytes
):
    settings({"spark.sql.files.maxPartitionBytes": split_bytes})
    lines = [json.dumps({"n": number}) for number in range(600)]
    write_lines(tmp_path / "a.jsonl", lines[:50])
    write_lines(tmp_path / "b" / "nested.jsonl", lines[50:500])
    (tmp_path / "c.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines[500:]).encode())
    )
    assert [
        row.line for row in read_lines(spark, str(tmp_path)).orderBy("seq").collect()
    ] == lines


def test_windows_line_endings(spark, tmp_path):
    path = write_lines(
        tmp_path / "feed.jsonl", [event("e1"), "", event("e2")], ending="\r\n"
    )
    assert_same_rows(
        parse_records(read_lines(spark, path), strict=True).select("event_id"),
        [("e1",), ("e2",)],
    )


@pytest.mark.parametrize("read", [parse_records, inspect_lines, inference.find_schema])
def test_strict_mode_raises_on_malformed_lines(spark, read):
    with pytest.raises(MalformedInputError, match="2 malformed"):
        read(create_lines_df(spark, [event(), "", *MALFORMED_LINES[:2]]), strict=True)


def test_inferred_table_preserves_all_values(spark):
    records = [
        {
            "amount": 1,
            "n": 1,
            "mixed": 1,
            "flag": True,
            "list": [1, {"a": "b"}],
            "Note": "upper",
            "line": 5,
        },
        {
            "amount": 2.5,
            "mixed": "x",
            "object": {"k": [1]},
            "note": "lower",
            "a.b": None,
        },
    ]
    inferred_df = inference.to_inferred_table(create_lines_df(spark, records))
    assert dict(inferred_df.dtypes) == {
        "amount": "double",
        "Note": "string",
        "a.b": "string",
        "flag": "boolean",
        "line": "bigint",
        "list": "array<string>",
        "mixed": "string",
        "n": "bigint",
        "note_2": "string",
        "object": "map<string,string>",
    }
    assert [tuple(row) for row in inferred_df.orderBy("amount").collect()] == [
        (1.0, "upper", None, True, 5, ["1", '{"a":"b"}'], "1", 1, None, None),
        (2.5, None, None, None, None, None, "x", None, "lower", {"k": "[1]"}),
    ]


def test_parse_ids_matches_parse_whole_lines(spark, damaged_lines):
    lines_df = create_lines_df(
        spark,
        [*damaged_lines, '{"event_id": 1.50}', '{"event_id": 1, "event_id": [1e3]}'],
    )
    assert_same_rows(
        *(
            parse(lines_df).select("seq", "event_id", MALFORMED_COLUMN)
            for parse in (parse_ids, parse_whole_lines)
        )
    )


def test_only_lines_with_ambiguous_numbers_are_reparsed(spark, monkeypatch):
    monkeypatch.setattr(jsonl, "_WORKING_COLUMNS", ())
    lines_df = create_lines_df(
        spark,
        [
            event(amount=19.9, points=3, note="v1.2", basket=[{"qty": 2}]),
            event(points=2.5),
        ],
    )
    for parsed_df in (
        parse_whole_lines(lines_df),
        parse_lines(lines_df, dict.fromkeys(["points", "note"], StringType())),
    ):
        assert_same_rows(parsed_df.filter("_spelled IS NOT NULL").select("seq"), [(2,)])


def test_parquet_archive_is_detected_by_content(spark, tmp_path):
    create_lines_df(spark, [event("e1")]).write.parquet(str(tmp_path / "any name %20"))
    write_lines(tmp_path / "text.parquet" / "feed.jsonl", [event("e2")])
    for name, event_id in [("any name %20", "e1"), ("text.parquet", "e2")]:
        assert_same_rows(
            parse_records(read_lines(spark, str(tmp_path / name))).select("event_id"),
            [(event_id,)],
        )
    with pytest.raises(
        PySparkException, match="is a Parquet file, where text was expected"
    ):
        with_file_metadata(scan_text_files(spark, str(tmp_path))).collect()


def test_write_jsonl_preserves_nulls_and_unescaped_unicode(spark, tmp_path):
    df = create_column_df(spark, "text", [None, *EDGE_CASE_TEXTS])
    for _ in range(2):
        write_jsonl(df, str(tmp_path))
    assert {'{"text":null}', '{"text":"ไทย 🛒"}'} <= set(read_output_lines(tmp_path))
    assert_same_rows(read_jsonl_table(spark, str(tmp_path), "text string"), df)
    write_jsonl(df, str(tmp_path), append=True)
    assert len(read_output_lines(tmp_path)) == 2 * df.count()


def test_append_delivery_preserves_existing_files_and_can_be_retried(spark, tmp_path):
    df = create_column_df(spark, "n", [1, 2])
    path = str(tmp_path / "dataset")
    assert append_delivery(df, path) == 1
    first_files = set(list_data_files(tmp_path))
    assert (
        append_delivery(df, path)
        == append_delivery(df.filter(F.col("n") == 2), path, delivery=2)
        == 2
    )
    assert first_files < set(list_data_files(tmp_path))
    assert_same_rows(
        read_jsonl_table(spark, path, "n int, delivery int"), [(1, 1), (2, 1), (2, 2)]
    )
