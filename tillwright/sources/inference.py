"""Full-scan schema inference and schema drift detection for JSON Lines feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
)

from tillwright.events import FIELDS
from tillwright.functions import json_text
from tillwright.functions.records import MALFORMED_COLUMN
from tillwright.operators.projection import with_column_no_pushdown
from tillwright.sources.jsonl import (
    MalformedInputError,
    extra_column_if_present,
    drop_blank_lines,
    parse_records,
    unpack_extra,
)
from tillwright.storage import checkpoint

KEYS_SCHEMA = (
    "field string, records bigint, nulls bigint, json_types string, column_type string"
)

# Values nested in arrays and objects are stored as strings, so nested type changes cannot cause data loss.
_STORAGE_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "array": ArrayType(StringType()),
    "object": json_text.STRING_MAP_TYPE,
}


@dataclass(frozen=True)
class InferredSchema:
    """A feed's `describe_keys` rows and its malformed line count."""

    keys: list[tuple]
    malformed: int

    @property
    def types(self) -> dict[str, DataType]:
        return {key: _STORAGE_TYPES[column_type] for key, *_, column_type in self.keys}

    @property
    def type_names(self) -> dict[str, str]:
        return {key: data_type.simpleString() for key, data_type in self.types.items()}


def _explode_key_types(lines: DataFrame) -> DataFrame:
    """Return the `field` and `variant_type` of each top-level key. A line with no keys yields one null-key row."""
    values = F.col("_values")
    return (
        with_column_no_pushdown(
            drop_blank_lines(lines),
            "_values",
            json_text.parse_variant_map(F.col("line")),
        )
        .select(
            *lines.columns,
            values.isNull().alias(MALFORMED_COLUMN),
            F.explode_outer(values).alias("field", "value")
        )
        .withColumn("variant_type", F.schema_of_variant("value"))
    )


def _describe_keys(lines: DataFrame) -> DataFrame:
    json_type = F.col("json_type")
    json_types = F.col("json_types")
    observed_types = (
        F.when(F.bool_or(json_type == name), name)
        for name in ("array", "boolean", "number", "object", "string")
    )
    column_type = (
        F.when((json_types == "") | json_types.contains(","), "string")
        .when(json_types != "number", json_types)
        .when(F.col("needs_double"), "double")
        .otherwise("long")
    )
    return (
        _explode_key_types(lines)
        .groupBy(MALFORMED_COLUMN, "field", "variant_type")
        .count()
        .withColumn("json_type", json_text.json_type(F.col("variant_type")))
        .groupBy(MALFORMED_COLUMN, "field")
        .agg(
            F.sum("count").alias("records"),
            F.sum(F.when(json_type == "null", F.col("count")).otherwise(0)).alias(
                "nulls"
            ),
            F.concat_ws(",", *observed_types).alias("json_types"),
            F.bool_or(
                (json_type == "number") & (F.col("variant_type") != "BIGINT")
            ).alias("needs_double"),
        )
        .select(
            MALFORMED_COLUMN,
            "field",
            "records",
            "nulls",
            "json_types",
            column_type.alias("column_type"),
        )
    )


def describe_keys(lines: DataFrame) -> DataFrame:
    """Return one row per top-level key with its `records`, `nulls`, `json_types` and inferred `column_type`.

    Keys with mixed JSON types are inferred as strings. Numeric keys are `long` only if every value is an
    integer literal that fits in 64 bits.
    """
    return (
        _describe_keys(lines).filter(F.col("field").isNotNull()).drop(MALFORMED_COLUMN)
    )


def find_schema(lines: DataFrame, strict: bool = False) -> InferredSchema:
    """Infer the schema from all lines, with columns in code point order. If `strict`, raise on malformed lines."""
    key_stats = sorted(_describe_keys(lines).collect(), key=lambda row: row.field or "")
    keys = [row[1:] for row in key_stats if row.field is not None]
    malformed_count = sum(row.records for row in key_stats if row[MALFORMED_COLUMN])
    if strict and malformed_count:
        raise MalformedInputError(malformed_count)
    return InferredSchema(keys, malformed_count)


def to_inferred_table(
    lines: DataFrame, schema: InferredSchema | None = None
) -> DataFrame:
    """Parse lines into a table with exactly the columns and types of `schema`, which is inferred if omitted."""
    types = (schema or find_schema(lines)).types
    records = parse_records(lines, types)
    nested_types = (_STORAGE_TYPES["array"], _STORAGE_TYPES["object"])
    fields = [
        (
            F.from_json(name, types[name])
            if types[name] in nested_types
            else F.col(name).cast(types[name])
        ).alias(name)
        for name in FIELDS
        if name in types
    ]
    return unpack_extra(records.select(*fields, *extra_column_if_present(records)))


def describe_drift(lines: DataFrame) -> DataFrame:
    """Return one row per key and JSON type, with the first and last files that contain the pair.

    `appeared` is true if the pair is absent from the feed's first file, and `vanished` if it is absent from the last.
    """
    key_type_stats = checkpoint(
        _explode_key_types(lines)
        .filter(~F.col(MALFORMED_COLUMN))
        .groupBy(
            "field",
            json_text.json_type(F.col("variant_type")).alias("json_type"),
            "file_name",
        )
        .agg(
            F.count("*").alias("records"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .groupBy("field", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.count("*").alias("files"),
            F.min(F.struct("first_seq", "file_name")).alias("first"),
            F.max(F.struct("last_seq", "file_name")).alias("last"),
        )
    )
    first_file, last_file = key_type_stats.agg(
        F.min("first")["file_name"], F.max("last")["file_name"]
    ).first()
    return key_type_stats.filter(F.col("field").isNotNull()).select(
        "field",
        "json_type",
        "records",
        "files",
        F.col("first.file_name").alias("first_file"),
        F.col("last.file_name").alias("last_file"),
        (F.col("first.file_name") != first_file).alias("appeared"),
        (F.col("last.file_name") != last_file).alias("vanished"),
    )
