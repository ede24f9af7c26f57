"""Helpers for adding and formatting columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Projections applied in order. Put a reused expression in its own step so that it is computed only once.
ProjectionSteps = list[dict[str, Column]]


def apply_projections(df: DataFrame, steps: ProjectionSteps) -> DataFrame:
    for step in steps:
        df = df.withColumns(step)
    return df


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown for filters on it.

    Spark pushes a filter below projections by inlining their expressions, which would re-parse a line for every
    reference to one of its fields. A filter on a generator's output cannot be pushed below that generator, and a
    single-element generator stays within whole-stage codegen.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def format_date_columns(df: DataFrame) -> DataFrame:
    """Format all date columns as `YYYY-MM-DD`. Reports group by native dates and format only the small result."""
    return df.withColumns(
        {
            name: F.col(name).cast("string")
            for name, dtype in df.dtypes
            if dtype == "date"
        }
    )
