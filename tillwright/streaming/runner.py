"""Helpers for running streaming queries and processing their micro-batches with batch DataFrame code."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwright.session import PARQUET_TIMESTAMP_CONF

BatchHandler = Callable[[DataFrame, int], None]
BatchCheck = Callable[[SparkSession, int], bool]

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield


def for_each_batch(
    stream_df: DataFrame, handler: BatchHandler, done: BatchCheck | None = None
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch's new or updated rows and its batch ID.

    After a restart, the last batch may be replayed with the same rows and ID, so `handler` must be idempotent unless
    `done` detects already processed batches. Those batches skip `handler` but are still consumed by a no-op sink,
    which the query needs in order to update its state store.
    """
    # Spark disables adaptive query execution (AQE) in a stream's cloned session. The handler runs batch queries,
    # which need AQE to split skewed keys and large output partitions.
    batch_conf = {
        _AQE_ENABLED_KEY: stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY),
        **PARQUET_TIMESTAMP_CONF,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _override_spark_conf(batch_df.sparkSession, batch_conf):
            if done and done(batch_df.sparkSession, batch_id):
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def run_streams(
    writers: dict[str, DataStreamWriter],
    state_path: str,
    every_seconds: float | None = None,
) -> None:
    """Run the queries until all terminate or one fails, each with its own checkpoint directory under `state_path`."""
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    with ExitStack() as stack:
        active_queries = []
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger)
                .option("checkpointLocation", f"{state_path}/{name}")
                .start()
            )
            stack.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
