"""Parse JSON Lines: read fields as strings, distinguish missing keys from nulls, and flag malformed lines."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, lru_cache, reduce
from itertools import count
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillwright.events import FIELDS, REQUIRED_FIELDS
from tillwright.functions import json_text
from tillwright.functions.records import (
    EXTRA_COLUMN,
    MALFORMED_COLUMN,
    SKELETON_COLUMN,
    absent_keys,
)
from tillwright.operators.projection import (
    ProjectionSteps,
    with_column_no_pushdown,
    apply_projections,
)
from tillwright.operators.values import get_number_or_default

_WORKING_COLUMNS = ("_parsed", "_spelled", "_written", "_keys", "_values", "_record")
_NON_STRING_PREFIXES = tuple('-0123456789{["tf')

# Only an amount's numeric value matters, so it is reparsed only if conversion to double may have lost precision.
_MAX_EXACT_AMOUNT_LENGTH = 15


class MalformedInputError(ValueError):
    """Raised in strict mode when the input contains lines that are not JSON objects."""

    def __init__(self, lines: int):
        super().__init__(f"The input has {lines} malformed line(s).")
        self.lines = lines


class _ParsePlan(NamedTuple):
    """The `steps` that feed the `parsed` expression, and the `unpack` steps that expand its result from `_record`."""

    steps: ProjectionSteps
    parsed: Column
    unpack: ProjectionSteps


def _struct_type(names: Iterable[str], types: Iterable[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in zip(names, types)]
    )


def _field_steps(
    extra: Column | None = None, extra_ambiguity_checks: Iterable[Column] = ()
) -> ProjectionSteps:
    """Build the projections that unpack `_record`, a struct whose leading fields (`_0`, ...) are the event fields."""
    record = F.col("_record")
    values = {key: record[f"_{i}"] for i, key in enumerate(FIELDS)}
    ambiguity_checks = [
        *(values[key].isNull() for key in REQUIRED_FIELDS),
        F.substring(values["event"], 1, 1).isin(*_NON_STRING_PREFIXES),
        values["amount"].isin("true", *json_text.NON_FINITE),
        F.octet_length(values["ts"]) == len("YYYYMMDD"),
        *extra_ambiguity_checks,
    ]
    skeleton = F.when(
        record.isNotNull() & reduce(operator.or_, ambiguity_checks),
        json_text.parse_skeleton(F.col("line")),
    )
    is_non_finite = F.col(SKELETON_COLUMN)["amount"].isin(*json_text.NON_FINITE)
    amount = F.when(is_non_finite, F.btrim(values["amount"], F.lit('"'))).otherwise(
        values["amount"]
    )
    return [
        (
            {SKELETON_COLUMN: skeleton}
            if extra is None
            else {SKELETON_COLUMN: skeleton, EXTRA_COLUMN: extra}
        ),
        {MALFORMED_COLUMN: record.isNull()} | values | {"amount": amount},
    ]


def _needs_reparse(key: Column, text: Column) -> Column:
    needs_exact_text = (
        (key != "amount")
        | (F.octet_length(text) > _MAX_EXACT_AMOUNT_LENGTH)
        | text.contains("E")
    )
    return needs_exact_text & json_text.may_be_respelled(text)


def _reparse_step(should_reparse: Column) -> dict[str, Column]:
    return {"_spelled": F.when(should_reparse, json_text.spellings(F.col("line")))}


def _original_text(key: Column, text: Column) -> Column:
    reparsed = F.col("_spelled")
    original = json_text.untag_numbers(json_text.get_last_value(reparsed, key))
    return F.when(reparsed.isNotNull() & _needs_reparse(key, text), original).otherwise(
        text
    )


@lru_cache(maxsize=32)
def _parse_plan_for_keys(extra: tuple[tuple[str, DataType], ...]) -> _ParsePlan:
    types = dict.fromkeys(FIELDS, StringType()) | dict(extra)
    # Keys may differ only by case and Spark's field lookup is case-insensitive, so access fields by position.
    positional_names = {key: f"_{i}" for i, key in enumerate(types)}
    record = F.col("_record")
    values = {key: record[name] for key, name in positional_names.items()}
    string_indexes = {
        key: i
        for i, key in enumerate(key for key in types if types[key] == StringType())
    }
    # Use one higher-order function instead of an expression per extra key, so the plan stays small with many keys.
    extra_string_keys = list(string_indexes)[len(FIELDS) :]
    extra_strings = F.array(*(values[key] for key in extra_string_keys))
    reparse_checks = [_needs_reparse(F.lit(key), values[key]) for key in FIELDS]
    if extra_string_keys:
        reparse_checks.append(F.exists(extra_strings, json_text.may_be_respelled))
    originals = F.zip_with(
        F.lit(list(string_indexes)),
        F.array(*(values[key] for key in string_indexes)),
        _original_text,
    )
    restored = (
        F.col("_written")[string_indexes[key]] if key in string_indexes else value
        for key, value in values.items()
    )
    restored = F.struct(
        *(value.alias(name) for value, name in zip(restored, positional_names.values()))
    )
    extra_struct = (
        F.struct(*(values[key].alias(key) for key, _ in extra)) if extra else None
    )
    steps = [
        {
            "_parsed": json_text.parse_line(
                F.col("line"), _struct_type(types, types.values())
            )
        },
        {
            "_record": json_text.object_of(F.col("_parsed")).cast(
                _struct_type(positional_names.values(), types.values())
            )
        },
        _reparse_step(reduce(operator.or_, reparse_checks)),
        {"_written": F.when(F.col("_spelled").isNotNull(), originals)},
    ]
    unpack_steps = _field_steps(
        extra_struct,
        [F.array_contains(extra_strings, "true")] if extra_string_keys else [],
    )
    return _ParsePlan(
        steps,
        F.when(F.col("_written").isNull(), record).otherwise(restored),
        unpack_steps,
    )


@cache
def _parse_plan_for_all_keys() -> _ParsePlan:
    entries = F.col("_parsed")
    # Search in reverse so duplicate keys resolve to their last value, as they do when parsed into a struct.
    fields = (
        F.get("_values", (F.array_position("_keys", key) - 1).cast("int"))
        for key in FIELDS
    )
    record = F.struct(*(field.alias(f"_{i}") for i, field in enumerate(fields)))
    steps = [
        {"_parsed": json_text.parse_line(F.col("line"), json_text.STRING_MAP_TYPE)},
        {"_parsed": json_text.object_of(entries)},
        _reparse_step(F.size(F.map_filter(entries, _needs_reparse)) > 0),
    ]
    unpack_steps = [
        {"_parsed": F.col("_record")},
        {
            "_keys": F.reverse(F.map_keys(entries)),
            "_values": F.reverse(F.map_values(entries)),
        },
        {"_record": F.when(entries.isNotNull(), record)},
        *_field_steps(F.map_filter(entries, lambda key, _: ~key.isin(*FIELDS))),
    ]
    restored = F.when(F.col("_spelled").isNull(), entries).otherwise(
        F.transform_values(entries, _original_text)
    )
    return _ParsePlan(steps, restored, unpack_steps)


@cache
def _parse_plan_for_ids() -> _ParsePlan:
    record = F.col("_record")
    event_id = F.col("_record.event_id")
    steps = [
        {
            "_parsed": json_text.parse_line(
                F.col("line"), _struct_type(["event_id"], [StringType()])
            )
        },
        {"_record": json_text.object_of(F.col("_parsed"))},
        _reparse_step(json_text.may_be_respelled(event_id)),
    ]
    restored = record.withField("event_id", _original_text(F.lit("event_id"), event_id))
    return _ParsePlan(
        steps, restored, [{MALFORMED_COLUMN: record.isNull(), "event_id": event_id}]
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(json_text.strip_line(F.col("line")) != "")


def _parse(lines: DataFrame, plan: _ParsePlan) -> DataFrame:
    parsed = with_column_no_pushdown(
        apply_projections(drop_blank_lines(lines), plan.steps), "_record", plan.parsed
    )
    return apply_projections(parsed, plan.unpack).drop(*_WORKING_COLUMNS)


def parse_ids(lines: DataFrame) -> DataFrame:
    """Like `parse_lines`, but add only `event_id` and `MALFORMED_COLUMN`. Other values are only syntax-checked."""
    return _parse(lines, _parse_plan_for_ids())


def parse_lines(
    lines: DataFrame, extra: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Parse non-blank lines, adding event fields, `MALFORMED_COLUMN`, `SKELETON_COLUMN` and any typed `EXTRA_COLUMN`.

    Event fields are null if missing or JSON null, and non-string values are kept as JSON text. Numbers keep their
    original formatting, except that `amount` may be reformatted without changing its value. Each line is parsed
    once; only ambiguous lines are reparsed, to get their skeleton or original number literals.
    """
    return _parse(
        lines,
        _parse_plan_for_keys(
            tuple(item for item in (extra or {}).items() if item[0] not in FIELDS)
        ),
    )


def parse_whole_lines(lines: DataFrame) -> DataFrame:
    """Like `parse_lines`, but `EXTRA_COLUMN` maps all remaining keys of the record to their values as strings."""
    return _parse(lines, _parse_plan_for_all_keys())


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are neither blank nor a single JSON object."""
    return parse_lines(lines).filter(MALFORMED_COLUMN).select(*lines.columns)


def require_well_formed(lines: DataFrame) -> None:
    """Raise `MalformedInputError` if any line is malformed."""
    if malformed_count := find_malformed_lines(lines).count():
        raise MalformedInputError(malformed_count)


def parse_records(
    lines: DataFrame, extra: Mapping[str, DataType] | None = None, strict: bool = False
) -> DataFrame:
    """Apply `parse_lines` and drop malformed lines. If `strict`, raise `MalformedInputError` on them instead."""
    if strict:
        require_well_formed(lines)
    return (
        parse_lines(lines, extra)
        .filter(~F.col(MALFORMED_COLUMN))
        .drop(MALFORMED_COLUMN)
    )


def inspect_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the parsed fields, `absent_keys` and `extra_keys` of each non-blank line.

    These columns are null for `malformed` lines. If `strict`, such lines raise `MalformedInputError` instead.
    """
    if strict:
        require_well_formed(lines)
    derived_columns = {
        "amount": get_number_or_default("amount"),
        "absent_keys": absent_keys(),
        "extra_keys": F.array_join(
            F.sort_array(F.array_distinct(F.map_keys(EXTRA_COLUMN))), ","
        ),
    }
    return (
        parse_whole_lines(lines)
        .withColumns(
            {
                name: F.when(~F.col(MALFORMED_COLUMN), value)
                for name, value in derived_columns.items()
            }
        )
        .select(
            "seq",
            F.col(MALFORMED_COLUMN).alias("malformed"),
            *FIELDS,
            "absent_keys",
            "extra_keys",
        )
    )


def _unique_column_names(
    keys: Iterable[str], reserved_names: Iterable[str]
) -> list[str]:
    used = {"", *(name.lower() for name in reserved_names)}
    names = []
    for key in keys:
        candidates = (key if suffix == 1 else f"{key}_{suffix}" for suffix in count(1))
        names.append(next(name for name in candidates if name.lower() not in used))
        used.add(names[-1].lower())
    return names


def extra_column_if_present(records: DataFrame) -> list[str]:
    """Return `[EXTRA_COLUMN]` for use in a select, or an empty list if only the event fields were parsed."""
    return [EXTRA_COLUMN] if EXTRA_COLUMN in records.columns else []


def unpack_extra(records: DataFrame) -> DataFrame:
    """Flatten `EXTRA_COLUMN` into one column per key. Case-insensitive name collisions get a suffix, e.g. `note_2`."""
    if EXTRA_COLUMN not in records.columns:
        return records
    base_columns = [name for name in records.columns if name != EXTRA_COLUMN]
    extra_schema = records.schema[EXTRA_COLUMN].dataType
    renamed_schema = _struct_type(
        _unique_column_names(extra_schema.names, base_columns),
        (field.dataType for field in extra_schema),
    )
    return records.withColumn(
        EXTRA_COLUMN, F.col(EXTRA_COLUMN).cast(renamed_schema)
    ).select(*base_columns, f"{EXTRA_COLUMN}.*")


def find_referenced_keys(spark: SparkSession, condition: Column | str) -> list[str]:
    """Return the case-sensitive column names in `condition`, found one at a time from unresolved-column errors."""
    session, keys = spark.newSession(), []
    session.conf.set("spark.sql.caseSensitive", "true")
    while True:
        try:
            session.range(0).select(
                *(F.lit(None).cast("string").alias(key) for key in keys)
            ).filter(condition)
            return keys
        except AnalysisException as error:
            if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
                raise
            key = error.getMessageParameters()["objectName"][1:-1].replace("``", "`")
            if key in keys:
                raise
            keys.append(key)


def get_text_field(records: DataFrame, key: str) -> Column:
    """Return an event field, or an extra key requested from `parse_lines`, matching the name case-sensitively."""
    if key in FIELDS:
        return F.col(key)
    extra_schema = records.schema[EXTRA_COLUMN].dataType
    positional_schema = _struct_type(
        (f"_{i}" for i in count()), (field.dataType for field in extra_schema)
    )
    return F.col(EXTRA_COLUMN).cast(positional_schema)[
        f"_{extra_schema.names.index(key)}"
    ]


def parse_matching_records(
    lines: DataFrame,
    keys: Sequence[str],
    where: Column | str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply `parse_records` with `keys` as strings and filter by `where`, which may reference any top-level key.

    The filter evaluates each key as a string, or as null if the key is missing or JSON null.
    """
    filter_keys = (
        [] if where is None else find_referenced_keys(lines.sparkSession, where)
    )
    records = parse_records(
        lines, dict.fromkeys([*keys, *filter_keys], StringType()), strict
    )
    if where is None:
        return records
    row_column = _unique_column_names(["_row"], filter_keys)[0]
    filter_view = records.select(
        F.struct("*").alias(row_column),
        *(get_text_field(records, key).alias(key) for key in filter_keys),
    )
    return filter_view.filter(where).select(f"{row_column}.*")


def select_records_with_keys(
    lines: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
    where: Column | str | None = None,
) -> DataFrame:
    """Apply `parse_matching_records` and return the event fields and `keys` as columns. Missing keys are null.

    A key that differs from an event field only by case, such as `TS`, replaces that field to avoid ambiguity in Spark.
    """
    shadowed_fields = {key.lower() for key in keys} & set(FIELDS) - set(keys)
    return unpack_extra(
        parse_matching_records(lines, keys, where, strict).drop(
            *lines.columns, *shadowed_fields
        )
    )


def read_jsonl_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a JSON Lines dataset with a known schema, such as an export. A malformed line fails the read."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")
