"""Streaming file sources. Files must be complete when they appear, and each is read once regardless of age."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillwright.events import EVENT_LOG_SCHEMA
from tillwright.sources.lines import TEXT_OPTIONS, with_file_metadata

# By default, Spark ignores files more than a week older than the newest one, which could skip backfilled files.
_UNLIMITED_MAX_FILE_AGE = "1000000d"


def _create_stream_reader(
    spark: SparkSession, max_batch_bytes: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_MAX_FILE_AGE)
    return (
        reader
        if max_batch_bytes is None
        else reader.option("maxBytesPerTrigger", max_batch_bytes)
    )


def event_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet event log. `max_batch_bytes` splits a backlog into micro-batches, oldest files first."""
    return (
        _create_stream_reader(spark, max_batch_bytes)
        .schema(EVENT_LOG_SCHEMA)
        .parquet(path, recursiveFileLookup=True)
    )


def line_stream(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream text files as `with_file_metadata` rows. Within a micro-batch, input order follows the file names."""
    return with_file_metadata(
        _create_stream_reader(spark, max_batch_bytes).options(**TEXT_OPTIONS).text(path)
    )
