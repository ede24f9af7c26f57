"""Single-pass column profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from tillwright.events import FIELDS
from tillwright.functions.text import quote_identifier
from tillwright.literals import create_literal_df
from tillwright.operators.cleaning import coerce_types


def _is_missing_sql(field: StructField) -> str:
    quoted_name = quote_identifier(field.name)
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    return (
        f"{quoted_name} IS NULL OR isnan({quoted_name})"
        if is_float
        else f"{quoted_name} IS NULL"
    )


def _count_nulls(field: StructField) -> Column:
    return F.count_if(F.expr(_is_missing_sql(field)))


def _summaries_to_rows(df: DataFrame, summaries: list[dict[str, Column]]) -> DataFrame:
    structs = (
        F.struct(*(value.alias(name) for name, value in summary.items()))
        for summary in summaries
    )
    return df.agg(F.array(*structs).alias("summaries")).select(F.inline("summaries"))


def _count_by_column(
    df: DataFrame, predicates: list[str], count_name: str
) -> DataFrame:
    """Count the rows that match each column's SQL predicate.

    Returns `column_name`, `column_type`, `total_rows` and the match count, aliased to `count_name`. Results are
    grouped by column index because one aggregate per column would be slow to plan for thousands of columns.
    """
    predicate_results = F.expr(f"array({', '.join(predicates)})").cast("array<boolean>")
    counts_df = (
        df.select(F.posexplode(predicate_results).alias("place", "passed"))
        .groupBy("place")
        .agg(F.count("*").alias("total_rows"), F.count_if("passed").alias(count_name))
    )
    column_metadata = [
        (index, column, dtype) for index, (column, dtype) in enumerate(df.dtypes)
    ]
    columns_df = create_literal_df(
        df.sparkSession,
        column_metadata,
        "place int, column_name string, column_type string",
    )
    return (
        columns_df.join(counts_df, "place", "left")
        .fillna(0)
        .orderBy("place")
        .drop("place")
    )


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with `column_name`, `column_type`, `total_rows` and `nulls`. NaN counts as null."""
    return _count_by_column(
        df, [_is_missing_sql(field) for field in df.schema], "nulls"
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with `column_name`, `total_rows` and the non-null count `filled_rows`."""
    predicates = [f"{quote_identifier(name)} IS NOT NULL" for name in df.columns]
    return _count_by_column(df, predicates, "filled_rows").drop("column_type")


def profile_coercion(events: DataFrame) -> DataFrame:
    """Return each event field's row count, null counts before and after `coerce_types`, and resulting type."""
    comparison_df = coerce_types(
        events.select(*FIELDS, *(F.col(name).alias(f"raw_{name}") for name in FIELDS))
    )
    summaries = [
        {
            "column_name": F.lit(name),
            "total_rows": F.count("*"),
            "nulls_before": _count_nulls(comparison_df.schema[f"raw_{name}"]),
            "type_after": F.lit(comparison_df.schema[name].dataType.simpleString()),
            "nulls_after": _count_nulls(comparison_df.schema[name]),
        }
        for name in FIELDS
    ]
    return _summaries_to_rows(comparison_df, summaries)
