"""Quarantine sink that stores rejected input verbatim as JSON Lines so it can be repaired and replayed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.literals import create_literal_df
from tillwright.sinks.parquet import append_writer, partitioned_writer
from tillwright.storage import list_child_names


def to_json_line(*columns: str) -> Column:
    """Serialize `columns` to a JSON `line` column. Null fields are omitted because they represent missing keys."""
    options = {
        "ignoreNullFields": "true",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return F.to_json(F.struct(*columns), options).alias("line")


def append_lines(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append the `line` column to the quarantine, partitioned by the `partition_by` columns."""
    append_writer(df.select("line", *partition_by), partition_by).text(path)


def replace_lines(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), whole: bool = False
) -> None:
    """Like `append_lines`, but overwrite the partitions present in `df`, or the entire quarantine if `whole` is set."""
    writer = partitioned_writer(df.select("line", *partition_by), partition_by)
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").mode(
        "overwrite"
    ).text(path)


def read_quarantine(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Read quarantined lines with their partition columns. Return an empty DataFrame if nothing has been written."""
    schema = ", ".join(f"{name} string" for name in ("line", *partition_by))
    if all(name.startswith("_") for name in list_child_names(spark, path)):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).text(path, lineSep="\n")
