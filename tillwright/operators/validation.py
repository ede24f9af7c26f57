"""Data quality rules and the operators that apply them."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.events import FIELDS, EVENT_TYPES, REQUIRED_FIELDS
from tillwright.functions.amounts import is_finite
from tillwright.functions.records import (
    MALFORMED_COLUMN,
    absent_keys,
    is_absent,
    get_non_string_json,
)
from tillwright.functions.text import is_event_id, is_user_id
from tillwright.literals import create_literal_df
from tillwright.operators.ordered import top_n_per_group
from tillwright.operators.projection import with_column_no_pushdown
from tillwright.operators.values import with_parsed_values
from tillwright.storage import checkpoint

ERROR_TYPE = "RecordValidationError"

# Error code for a line that cannot be parsed as a record.
MALFORMED_CODE = "malformed"


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A condition on the `with_parsed_values` columns. A row fails the rule if `holds` is false or null.

    `check` is the name of the rule's audit flag; related rules share the same flag.
    """

    code: str
    check: str
    holds: Column
    message: Column

    @property
    def passed(self) -> Column:
        return self.holds.eqNullSafe(True)


def required_keys_rule(keys: Sequence[str] = REQUIRED_FIELDS) -> ValidationRule:
    """Build a rule that requires a record to contain all of `keys`."""
    any_absent = reduce(operator.or_, map(is_absent, keys))
    return ValidationRule(
        "missing_keys",
        "keys_ok",
        ~any_absent,
        F.format_string("the record lacks %s", absent_keys(keys)),
    )


@cache
def event_rules() -> tuple[ValidationRule, ...]:
    """Return the standard validation rules in evaluation order."""
    event_id, user_id, event_type, amount = map(
        F.col, ("event_id", "user_id", "kind", "amount_value")
    )

    def build_amount_rule(
        target_type: str, condition: Column, expected: str
    ) -> ValidationRule:
        message = F.lit(f"the amount of a {target_type} must be {expected}")
        return ValidationRule(
            f"{target_type}_amount",
            "amount_ok",
            ~event_type.eqNullSafe(target_type) | condition,
            message,
        )

    return (
        required_keys_rule(),
        ValidationRule(
            "event_empty",
            "event_present",
            (event_type != "") & get_non_string_json("event").isNull(),
            F.lit("event is blank or is not text"),
        ),
        ValidationRule(
            "event_id_prefix",
            "event_id_ok",
            event_id.startswith("e"),
            F.format_string("event_id '%s' does not begin with 'e'", event_id),
        ),
        ValidationRule(
            "event_id_number",
            "event_id_ok",
            is_event_id(event_id),
            F.format_string("event_id '%s' has no integer after its 'e'", event_id),
        ),
        ValidationRule(
            "event_not_allowed",
            "event_allowed",
            event_type.isin(*EVENT_TYPES),
            F.format_string(
                f"the kind '%s' is none of {', '.join(sorted(EVENT_TYPES))}", event_type
            ),
        ),
        build_amount_rule("purchase", (amount > 0) | F.isnan(amount), "positive"),
        build_amount_rule("view", amount == 0, "zero"),
        build_amount_rule("refund", (amount < 0) | F.isnan(amount), "negative"),
        ValidationRule(
            "user_id_format",
            "user_id_ok",
            is_user_id(user_id),
            F.format_string("user_id '%s' is not 'u' and digits", user_id),
        ),
        ValidationRule(
            "ts_format",
            "ts_ok",
            F.col("wall_clock").isNotNull(),
            F.lit("ts is not an ISO 8601 timestamp"),
        ),
        ValidationRule(
            "ts_no_timezone",
            "ts_ok",
            F.col("offset_minutes").isNotNull(),
            F.lit("ts has no offset from UTC"),
        ),
    )


@cache
def ledger_rules() -> tuple[ValidationRule, ...]:
    """Return `event_rules` plus a finite-amount rule for summed tables, where one NaN would propagate to every total."""
    finite_rule = ValidationRule(
        "amount_not_finite",
        "amount_ok",
        is_finite(F.col("amount_value")),
        F.lit("amount is not finite"),
    )
    return (*event_rules(), finite_rule)


@lru_cache(maxsize=8)
def _first_error_code(rules: tuple[ValidationRule, ...]) -> Column:
    return F.coalesce(*(F.when(~rule.passed, rule.code) for rule in rules))


def with_error_code(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add the `with_parsed_values` columns and `error_code`, the code of the first failed rule (null if valid).

    Accepts tables, where null counts as a missing key, and parsed lines, including malformed ones.
    """
    error_code = _first_error_code(tuple(rules or event_rules()))
    if MALFORMED_COLUMN in events.columns:
        error_code = F.when(F.col(MALFORMED_COLUMN), MALFORMED_CODE).otherwise(
            error_code
        )
    return with_column_no_pushdown(with_parsed_values(events), "error_code", error_code)


def is_valid() -> Column:
    """Return whether a row from `with_error_code` passed all rules."""
    return F.col("error_code").isNull()


def with_validation_result(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Add `ok`, `error_code`, `error_type` and a human-readable `message`. The last three are null for valid rows."""
    message = F.coalesce(
        *(
            F.when(F.col("error_code") == rule.code, rule.message)
            for rule in rules or event_rules()
        )
    )
    return with_error_code(events, rules).select(
        *events.columns,
        is_valid().alias("ok"),
        "error_code",
        F.when(~is_valid(), ERROR_TYPE).alias("error_type"),
        message.alias("message"),
    )


def split_valid_invalid(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged, and the invalid rows with their `error_code`."""
    validated_df = with_error_code(events, rules).select(*events.columns, "error_code")
    return validated_df.filter(is_valid()).drop("error_code"), validated_df.filter(
        ~is_valid()
    )


def filter_usable_events(events: DataFrame) -> DataFrame:
    """Return valid rows whose amounts are finite and safe to sum, with the `with_parsed_values` columns."""
    return with_error_code(events, ledger_rules()).filter(is_valid()).drop("error_code")


def audit_rules(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return the invalid rows with one independently evaluated flag per check and a `failures` count."""
    checks: dict[str, Column] = {}
    for rule in rules or event_rules():
        checks[rule.check] = (
            checks[rule.check] & rule.passed if rule.check in checks else rule.passed
        )
    failure_count = reduce(
        operator.add, ((~F.col(check)).cast("int") for check in checks)
    )
    flagged_df = with_column_no_pushdown(
        with_parsed_values(events).withColumns(checks), "failures", failure_count
    )
    return flagged_df.filter("failures > 0").select(
        *events.columns, *checks, "failures"
    )


def count_by_error_code(
    events: DataFrame, rules: Sequence[ValidationRule] | None = None
) -> DataFrame:
    """Return the `records` count and minimum `seq` for `ok` and each rule's code, including codes with no rows."""
    codes = ["ok", *(rule.code for rule in rules or event_rules())]
    all_codes_df = create_literal_df(
        events.sparkSession, zip(codes), "error_code string"
    )
    return (
        with_error_code(events, rules)
        .select(F.coalesce("error_code", F.lit("ok")).alias("error_code"), "seq")
        .unionByName(all_codes_df, allowMissingColumns=True)
        .groupBy("error_code")
        .agg(F.count("seq").alias("records"), F.min("seq").alias("first_seq"))
    )


def sample_by_error_code(events: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to `size` invalid rows per error code, adding each code's exact row count as `code_rows`.

    Rows are ranked by a hash of the seed and `seq`, so the sample is uniform and independent of storage order.
    """
    invalid_df = checkpoint(split_valid_invalid(events.select("seq", *FIELDS))[1])
    sampled_df = top_n_per_group(
        invalid_df,
        ["error_code"],
        [F.xxhash64(F.lit(seed), "seq"), "seq"],
        size,
        "_place",
    )
    error_counts_df = invalid_df.groupBy("error_code").agg(
        F.count("*").alias("code_rows")
    )
    return sampled_df.join(F.broadcast(error_counts_df), "error_code").select(
        "seq", "error_code", "code_rows", *FIELDS
    )
