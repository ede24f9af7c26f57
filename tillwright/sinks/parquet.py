"""Parquet writers for full-table and partition-level writes."""

import secrets
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from tillwright.storage import list_child_names


def partitioned_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that rebalances by the partition columns, to avoid writing one file per task per partition.

    Unlike `repartition`, rebalancing splits partitions that are too large for one task.
    """
    return (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )


def append_writer(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a `partitioned_writer` in append mode.

    Hadoop's committer stages every job in the same directory and would also commit files left by a killed job.
    A random attempt ID gives this job its own staging directory.
    """
    attempt_id = secrets.randbelow(2**31 - 1) + 1
    return (
        partitioned_writer(df, partition_by)
        .mode("append")
        .option("mapreduce.job.application.attempt.id", attempt_id)
    )


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    row_group_bytes: int | None = None,
) -> None:
    """Overwrite the entire table. Each row group is read by one task, so smaller ones increase read parallelism."""
    writer = partitioned_writer(df, partition_by).option(
        "partitionOverwriteMode", "static"
    )
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    writer.parquet(path, mode="overwrite")


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    partitioned_writer(df, partition_by).option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(path, mode="overwrite")


def append_rows(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to the table without modifying existing files."""
    append_writer(df, partition_by).parquet(path)


def clear_partitions(
    template_df: DataFrame, path: str, partition_col: str, values: Iterable[str]
) -> None:
    """Overwrite the existing partitions for `values` with empty data, using the schema of `template_df`.

    `replace_partitions` skips a partition whose rows have all moved elsewhere, which would leave stale rows behind.
    """
    for partition_dir in {f"{partition_col}={value}" for value in values} & set(
        list_child_names(template_df.sparkSession, path)
    ):
        replace_table(
            template_df.drop(partition_col).limit(0), f"{path}/{partition_dir}"
        )
