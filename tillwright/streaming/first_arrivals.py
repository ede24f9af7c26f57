"""Deduplicate event IDs across micro-batches, with no time limit on how far apart duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillwright.sources.lines import with_input_seq
from tillwright.streaming.runner import BatchCheck, BatchHandler, for_each_batch


def for_each_deduplicated_batch(
    stream: DataFrame,
    handler: BatchHandler,
    done: BatchCheck | None = None,
    exempt: str | None = None,
    ids: DataFrame | None = None,
) -> DataStreamWriter:
    """Call `handler` on each micro-batch, keeping only the first occurrence of each `event_id` in the whole stream.

    Rows whose `exempt` column is true bypass deduplication. Rows are ordered by `seq`, or by file and line for
    `with_file_metadata` rows. `ids` is an optional cheaper projection of the same rows, with only `event_id` and
    the `exempt` column.

    `dropDuplicates` would keep an arbitrary row rather than the first, and shuffle all rows of a hot key to one task.
    Instead, the state is a running count per ID, which allows partial aggregation and stores no rows. The counts are
    unioned with the batch rows: an ID is new if its count in the batch equals its running total.
    """
    is_exempt = F.col(exempt) if exempt else F.lit(False)
    running_counts = (
        (stream if ids is None else ids)
        .filter(~is_exempt)
        .groupBy("event_id")
        .agg(F.count("*").alias("_ever"))
    )

    def deduplicate_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = with_input_seq(batch_df).drop("file_name")
        is_data_row = F.col("_ever").isNull()
        payload = F.struct(
            *(name for name in batch_df.columns if name not in ("event_id", "_ever"))
        )
        first_rows = batch_df.groupBy("event_id", F.when(is_exempt, F.col("seq"))).agg(
            F.min_by(payload, F.when(is_data_row, F.col("seq"))).alias("first"),
            (F.count_if(is_data_row) >= F.coalesce(F.max("_ever"), F.lit(0))).alias(
                "is_new"
            ),
        )
        handler(first_rows.filter("is_new").select("event_id", "first.*"), batch_id)

    return for_each_batch(
        stream.unionByName(running_counts, allowMissingColumns=True),
        deduplicate_batch,
        done,
    )
