"""Build small DataFrames from Python literals, such as a list of codes or one row per day."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Embed the rows as a literal in the query plan. `createDataFrame` would start Python workers to unpickle them."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(json.dumps(records)), ArrayType(schema)))
    )
    return df if records else df.limit(0)
