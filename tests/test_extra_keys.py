"""Tests that any number of extra JSON keys keep their values, spelling and types. All input is synthetic."""

import json
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import event, read_output_lines, write_data_dir, write_lines
from tillwright.actions import run_concurrently
from tillwright.operators.extras import explode_extra_values
from tillwright.plans import exports, loads
from tillwright.queries import files, jobs, rows

NUMBER_LITERALS = [
    "1.50",
    "1.5",
    "1e3",
    "1772345678.5",
    "12345678901234567890.25",
    "-0",
    "1E+999",
]


def write_event_lines(directory, lines: list[dict | str]) -> str:
    json_lines = (line if isinstance(line, str) else json.dumps(line) for line in lines)
    return write_data_dir(
        directory,
        event_lines=[
            {"seq": seq, "file_name": "feed.jsonl", "line": line}
            for seq, line in enumerate(json_lines, 1)
        ],
    )


def to_json_with_raw_fields(record: dict, raw_fields: str) -> str:
    return f"{json.dumps(record)[:-1]}, {raw_fields}}}"


def test_number_literals_are_preserved(spark, tmp_path):
    template = '{{"event_id": {0}, "user_id": "{0} \\" 2.0", "event": [{0}, "0.10"], "ts": {0}, "note": {0}}}'
    long_amount_line = f'{{"event_id": "e1", "amount": {NUMBER_LITERALS[4]}}}'
    data_dir = write_event_lines(
        tmp_path,
        [*(template.format(number) for number in NUMBER_LITERALS), long_amount_line],
    )
    expected = [
        (number, f'{number} " 2.0', f'[{number},"0.10"]', number)
        for number in NUMBER_LITERALS
    ]
    queries = (files.scan_jsonl, files.export_csv, jobs.job_daily_export)
    scan_df, csv_export_df, daily_export_df = (
        query(spark, data_dir) for query in queries
    )
    for result in (scan_df, csv_export_df, daily_export_df):
        assert_same_rows(
            result.filter("event_id != 'e1'").select(
                "event_id", "user_id", "event", "ts"
            ),
            expected,
        )
    assert_same_rows(csv_export_df.select("note"), zip([*NUMBER_LITERALS, ""]))
    for result in (csv_export_df, daily_export_df):
        assert_same_rows(
            result.filter("event_id = 'e1'").select("amount"), [(NUMBER_LITERALS[4],)]
        )


def test_handles_record_with_thousands_of_keys(spark, tmp_path):
    wide_record = event("e2", **{f"key_{i}": [i, str(i)][i % 2] for i in range(2500)})
    data_dir = write_event_lines(tmp_path, [event("e1"), wide_record])
    queries = (
        jobs.job_user_purchase_stats,
        jobs.job_daily_export,
        jobs.job_clean_and_profile,
        files.jsonl_to_parquet,
    )
    stats, *tables, column_stats = run_concurrently(
        spark, *(partial(query, spark, data_dir) for query in queries)
    )
    assert_same_rows(stats, [("u1", 2, 20.0)])
    for table in tables:
        assert_same_rows(table.select("event_id"), [("e1",), ("e2",)])
    assert_same_rows(
        column_stats, [(key, 2, 1 + (key in plain.FIELDS)) for key in wide_record]
    )


@pytest.mark.parametrize(
    ("keys_as_map", "column"), [(False, "build"), (True, "extra.build")]
)
def test_daily_partitions_have_compatible_schemas_after_key_type_change(
    spark, tmp_path, keys_as_map, column
):
    for day, build in enumerate([401, "402-rc", {"n": 403}], 1):
        input_path = write_lines(
            tmp_path / f"{day}.jsonl",
            [event(f"e{day}", ts=f"2026-03-0{day}", build=build)],
        )
        exports.daily_export(
            spark, input_path, str(tmp_path / "out"), keys_as_map=keys_as_map
        )
    table = spark.read.parquet(str(tmp_path / "out" / "events"))
    assert_same_rows(
        table.select("event_id", column),
        [("e1", "401"), ("e2", "402-rc"), ("e3", '{"n":403}')],
    )


def test_typed_extras_match_python_reference(spark, data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
    }
    first_record_by_id = {}
    for row in sorted(
        plain.read_table_rows(data_dir, "event_lines"), key=lambda row: row["seq"]
    ):
        if (record := plain.parse_json_record(row["line"])) is not None:
            first_record_by_id.setdefault(str(record.get("event_id")), record)
    expected = [
        (
            event_id,
            key,
            json_type := json_types[type(value)],
            json.dumps(float(value) if json_type == "number" else value),
        )
        for event_id, record in first_record_by_id.items()
        for key, value in record.items()
        if plain.error_code(record) is None
        and key not in plain.FIELDS
        and value is not None
    ]
    actual = []
    for event_id, key, json_type, *values in collect_rows(
        jobs.load_typed_extras(spark, data_dir)
    ):
        value_index = {"string": 0, "number": 1, "boolean": 2}.get(json_type, 3)
        value = values.pop(value_index)
        assert values == [None] * 3
        actual.append(
            (
                event_id,
                key,
                json_type,
                json.dumps(json.loads(value) if value_index == 3 else value),
            )
        )
    assert_same_rows(actual, expected)


def test_typed_extras_have_compatible_schemas_across_runs(spark, tmp_path):
    for day, extras in enumerate(
        [{"points": 3, "gift": True}, {"points": "3", "gift": "true", "tags": "[1]"}], 1
    ):
        input_path = write_lines(
            tmp_path / f"{day}.jsonl",
            [event(f"e{day}", ts=f"2026-03-0{day}T10Z", none=None, **extras)],
        )
        loads.typed_daily_load(spark, input_path, str(tmp_path / "out"))
    assert_same_rows(
        explode_extra_values(spark.read.parquet(str(tmp_path / "out" / "events"))),
        [
            ("e1", "points", "number", None, 3.0, None, None),
            ("e1", "gift", "boolean", None, None, True, None),
            ("e2", "points", "string", "3", None, None, None),
            ("e2", "gift", "string", "true", None, None, None),
            ("e2", "tags", "string", "[1]", None, None, None),
        ],
    )


def test_load_basket_items(spark, tmp_path):
    item = {"sku": "ké", "qty": 2}
    invalid_items = '[{"sku": 7, "qty": "2"}, {"SKU": "k", "qty": 2.0}, {"qty": 1e2}, {"qty": 9223372036854775808}, 5, null, []]'
    lines = [
        event("e1", ts="2026-03-01T17:00Z", event=" Purchase", basket=[item, item]),
        event("e1", basket=[item]),
        to_json_with_raw_fields(event("e2"), f'"basket": {invalid_items}'),
        *(
            event(f"e3{n}", basket=basket)
            for n, basket in enumerate([None, [], item, json.dumps([item])])
        ),
        *(
            event(f"e4{n}", basket=[item], amount=amount)
            for n, amount in enumerate(["nan", "-1"])
        ),
        event("e5", event="view", amount="0", basket=[item]),
    ]
    expected = [("e1", item_no, "u1", "2026-03-02", "ké", 2) for item_no in (1, 2)]
    expected += [
        ("e2", item_no, "u1", "2026-03-01", None, None) for item_no in range(1, 8)
    ]
    assert_same_rows(
        jobs.load_basket_items(spark, write_event_lines(tmp_path, lines)), expected
    )


COUPON_EVENTS = [
    event("e1", channel="app", coupon=""),
    event("e2", channel="app", coupon=None, Coupon="BIG"),
    event("e3", channel="web", coupon=15, amount=True),
    event("e4", context={"coupon": "nested"}, seq="own", **{"a.b": 1}),
]


@pytest.mark.parametrize(
    ("where", "expected"),
    [
        ("coupon IS NOT NULL AND nowhere IS NULL", [("app", 1, 10.0), ("web", 1, 1.0)]),
        ("Coupon IS NOT NULL", [("app", 1, 10.0)]),
        ("seq = 'own' AND `a.b` = '1' AND Channel IS NULL", [(None, 1, 10.0)]),
    ],
)
def test_totals_can_be_filtered_by_any_key(spark, tmp_path, where, expected):
    assert_same_rows(
        rows.group_totals_by_key(
            spark, write_event_lines(tmp_path, COUPON_EVENTS), where
        ),
        expected,
    )


def test_extract_records_writes_full_records_and_overwrites_output(spark, tmp_path):
    input_path = write_lines(tmp_path / "feed.jsonl", COUPON_EVENTS)
    output_dir = tmp_path / "out"
    exports.extract_records(spark, input_path, str(output_dir), "true", ["event_id"])
    report = exports.extract_records(
        spark,
        input_path,
        str(output_dir),
        F.col("coupon").isNotNull(),
        ["amount", "Coupon"],
    )
    assert read_output_lines(output_dir) == [
        json.dumps(COUPON_EVENTS[0]),
        json.dumps(COUPON_EVENTS[2]),
    ]
    assert_same_rows(report["matches"].drop("seq"), [(10.0, None), (1.0, None)])
