"""Parquet readers for event logs and the partitioned tables written by the jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwright.events import EVENT_LOG_SCHEMA
from tillwright.functions.text import named
from tillwright.literals import to_struct_type, create_literal_df
from tillwright.storage import exists, input_size_bytes

_SMALL_INPUT_BYTES = 32 * 2**20
_MIN_BYTES_PER_TASK = 256 * 2**10


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across the cores. Use when per-row work outweighs the shuffle cost."""
    size_bytes = input_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if size_bytes <= _SMALL_INPUT_BYTES and num_partitions > len(df.inputFiles())
        else df
    )


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table of raw events, including `seq` and `received_at`."""
    return spark.read.schema(EVENT_LOG_SCHEMA).parquet(path)


def _read_with_base_path(
    spark: SparkSession, base_path: str, schema: str | StructType, paths: list[str]
) -> DataFrame:
    schema = to_struct_type(schema)
    if not paths:
        return create_literal_df(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*paths)
        .select(*map(named, schema.names))
    )


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read the columns of `schema` from a table, in schema order. Return an empty DataFrame if the table is missing.

    The schema also sets the partition column types. Without it, `hour=09` would be inferred as the integer 9.
    """
    return _read_with_base_path(
        spark, path, schema, [path] if exists(spark, path) else []
    )


def read_partitions(
    spark: SparkSession, path: str, schema: str | StructType, partition_dirs: list[str]
) -> DataFrame:
    """Read some partition folders of a table, such as `date=2026-03-01`, without even listing the others."""
    return _read_with_base_path(
        spark,
        path,
        schema,
        [f"{path}/{partition_dir}" for partition_dir in partition_dirs],
    )


def read_date_partition(
    spark: SparkSession, path: str, schema: str | StructType, date: str
) -> DataFrame:
    """Read a single `date=` partition. Return an empty DataFrame if it does not exist."""
    partition_dir = f"date={date}"
    return read_partitions(
        spark,
        path,
        schema,
        [partition_dir] if exists(spark, f"{path}/{partition_dir}") else [],
    )
