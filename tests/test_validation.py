"""Tests for validation rules and results, reject sampling, and lenient and strict cleaning."""

from collections import Counter

from pyspark.sql import functions as F

from tests import plain
from tests.compare import assert_same_rows, collect_rows
from tests.made_up import (
    EDGE_CASE_VALUES,
    fuzz_values,
    event,
    create_lines_df,
    create_log_df,
)
from tillwright.operators import cleaning, validation
from tillwright.operators.profiling import profile
from tillwright.queries import quality
from tillwright.sources.jsonl import parse_records


def test_feed_validation_matches_reference(spark, data_dir):
    records = {
        row["seq"]: plain.parse_json_record(row["line"])
        for row in plain.read_table_rows(data_dir, "event_lines")
    }
    codes = {
        seq: plain.error_code(record)
        for seq, record in records.items()
        if record is not None
    }
    results = quality.validate_events(spark, data_dir).withColumn(
        "message", F.col("message").isNotNull()
    )
    expected = [
        (seq, not code, code, code and "RecordValidationError", bool(code))
        for seq, code in codes.items()
    ]
    assert_same_rows(results, expected)


def test_fuzzed_id_error_codes_match_reference(spark):
    ids = {
        key: fuzz_values(EDGE_CASE_VALUES[key], "eu01_+- \n๑².", 900)
        for key in ("event_id", "user_id")
    }
    events = [event() | {key: text} for key, texts in ids.items() for text in texts]
    codes = validation.with_error_code(create_log_df(spark, events)).select(
        "seq", "error_code"
    )
    assert_same_rows(
        codes,
        [
            (seq, plain.validate_row(row).error_code)
            for seq, row in enumerate(events, 1)
        ],
    )


def test_error_messages_include_missing_keys_or_invalid_value(spark):
    incomplete = {"event": "view", "user_id": None}
    records = [
        incomplete,
        event("x7"),
        event("e7x"),
        event(event=" Click"),
        event(user_id="uu"),
    ]
    results = (
        validation.with_validation_result(
            parse_records(create_lines_df(spark, records))
        )
        .orderBy("seq")
        .collect()
    )
    for result, expected_text in zip(
        results, ["event_id,ts", "'x7'", "'e7x'", "'click'", "'uu'"], strict=True
    ):
        assert expected_text in result.message


def test_supports_custom_validation_rules(spark):
    too_large = validation.ValidationRule(
        "too_large",
        "amount_ok",
        F.col("amount_value") < 100,
        F.lit("amount is too large"),
    )
    rules = [
        validation.required_keys_rule(["amount"]),
        *validation.event_rules(),
        too_large,
    ]
    view = event(event="view", amount=None)
    events = create_log_df(
        spark, [event(), event(amount="100"), view, event("x", amount="100")]
    )
    valid, invalid = validation.split_valid_invalid(events, rules)
    assert_same_rows(valid, events.filter("seq = 1"))
    codes = dict(invalid.select("seq", "error_code").collect())
    assert codes == {2: "too_large", 3: "missing_keys", 4: "event_id_prefix"}


def test_validates_numeric_amount_column(spark):
    events = create_log_df(
        spark, [event(amount="1e21"), event(amount="-1")]
    ).withColumn("amount", F.expr("double(amount)"))
    codes = validation.with_error_code(events).select("seq", "error_code")
    assert_same_rows(codes, [(1, None), (2, "purchase_amount")])


def test_sample_has_exact_counts_and_unchanged_rows(spark, data_dir):
    rejects = {row.seq: row for row in plain.log(data_dir) if row.error_code}
    counts = Counter(row.error_code for row in rejects.values())
    sample = collect_rows(quality.sample_rejects(spark, data_dir, size=5))
    assert len(set(sample)) == len(sample)
    assert Counter(code for _, code, *_ in sample) == {
        code: min(count, 5) for code, count in counts.items()
    }
    for seq, *values in sample:
        row = rejects[seq]
        assert values == [
            row.error_code,
            counts[row.error_code],
            *(getattr(row, name) for name in plain.FIELDS),
        ]


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    events = create_log_df(spark, [event("x")] * 4000)

    def sample_seqs(df, seed: int) -> set[int]:
        return {
            row.seq for row in validation.sample_by_error_code(df, 400, seed).collect()
        }

    sampled = sample_seqs(events, 1)
    assert sampled == sample_seqs(events.repartition(7), 1) != sample_seqs(events, 2)
    assert all(
        70 <= count <= 130
        for count in Counter((seq - 1) // 1000 for seq in sampled).values()
    )


def test_unparseable_amounts_use_custom_default(spark):
    events = create_log_df(
        spark, [event(amount=text) for text in (None, "1_0", "nan", "7")]
    )
    cleaned = cleaning.with_clean_amounts(events, default=-1.0).select(
        "amount_safe", "amount_filled"
    )
    assert_same_rows(
        cleaned, [(-1.0, -1.0), (10.0, -1.0), (float("nan"), -1.0), (7.0, 7.0)]
    )


def test_normalize_text(spark):
    events = cleaning.normalize_text(
        create_log_df(spark, [event(" E1\n", user_id=None)]), "event_id", "user_id"
    )
    assert_same_rows(events.select("event_id", "user_id"), [("e1", None)])


def test_profile_counts_nan_as_null(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (double('NaN'), 'NaN'), (NULL, ''), (1D, NULL) AS t(`a.b`, text)"
    )
    assert_same_rows(profile(df), [("a.b", "double", 3, 2), ("text", "string", 3, 1)])
