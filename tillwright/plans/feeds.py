"""Append deliveries to a JSON Lines feed and load the feed in arrival order.

A feed has one `delivery=N` partition per delivery, whose files and lines preserve the input order. Malformed
lines are stored separately under `_malformed/`, which readers of the feed skip.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.functions.records import MALFORMED_COLUMN
from tillwright.jobs import Report, job
from tillwright.operators.ordered import with_position, with_running_sum
from tillwright.plans import intake
from tillwright.sinks.parquet import replace_partitions
from tillwright.sinks.quarantine import replace_lines
from tillwright.sources.jsonl import (
    MalformedInputError,
    drop_blank_lines,
    parse_ids,
    parse_whole_lines,
)
from tillwright.sources.lines import (
    file_sort_key,
    is_parquet_archive,
    with_file_metadata,
    read_lines,
    scan_text_files,
)
from tillwright.storage import exists, list_partition_numbers, mark

FEED_TABLE_SCHEMA = (
    f"{intake.LOADED_SCHEMA}, delivery int, position bigint, date string"
)

_COMPLETE = "_COMPLETE"


def _last_complete_delivery(spark: SparkSession, feed_path: str) -> int:
    delivery_numbers = reversed(list_partition_numbers(spark, feed_path, "delivery"))
    return next(
        (
            number
            for number in delivery_numbers
            if exists(spark, f"{feed_path}/delivery={number}/{_COMPLETE}")
        ),
        0,
    )


def append_records(
    lines: DataFrame, feed_path: str, delivery: int | None = None, strict: bool = False
) -> Report:
    """Append the well-formed `lines` to a feed unchanged, in `seq` order, as one delivery (the next one by default).

    A partially written delivery is overwritten. A completed delivery is never modified.
    """
    spark = lines.sparkSession
    last_delivery = _last_complete_delivery(lines.sparkSession, feed_path)
    delivery = last_delivery + 1 if delivery is None else delivery
    if delivery <= last_delivery:
        raise ValueError(
            f"A new delivery needs a number above {last_delivery}, not {delivery}."
        )
    # Sort before parsing: the shuffle spreads the lines across all cores even if the input has few partitions.
    sorted_lines = (
        lines.repartitionByRange("seq").sortWithinPartitions("seq").select("line")
    )
    with cached(parse_ids(sorted_lines).select("line", MALFORMED_COLUMN)) as parsed_df:
        counts = {True: 0, False: 0} | dict(
            parsed_df.groupBy(MALFORMED_COLUMN).count().collect()
        )
        if strict and counts[True]:
            raise MalformedInputError(counts[True])
        records_df = parsed_df.filter(~F.col(MALFORMED_COLUMN)).select("line")
        run_concurrently(
            spark,
            lambda: records_df.write.mode("overwrite").text(
                f"{feed_path}/delivery={delivery}"
            ),
            lambda: replace_lines(
                parsed_df.filter(MALFORMED_COLUMN),
                f"{feed_path}/_malformed/delivery={delivery}",
            ),
        )
    mark(spark, f"{feed_path}/delivery={delivery}/{_COMPLETE}")
    return {"delivery": delivery, "records": counts[False], "malformed": counts[True]}


@job
def append_to_feed(
    spark: SparkSession,
    input_path: str,
    feed_path: str,
    delivery: int | None = None,
    strict: bool = False,
) -> Report:
    """Append raw JSON Lines files to a feed as its next delivery, including duplicate and invalid records."""
    return append_records(read_lines(spark, input_path), feed_path, delivery, strict)


@contextmanager
def _read_lines_with_position(
    spark: SparkSession, feed_path: str
) -> Iterator[DataFrame]:
    """Yield a DataFrame of each non-blank `line` in a feed, with its `delivery` and `position` in that delivery.

    Each file block is read by a single task, which numbers its lines consecutively, so only the blocks need sorting
    and the lines are never shuffled. The lines are cached because a second scan could split the files differently.
    A Parquet archive has no such blocks and is sorted by `seq` instead.
    """
    partition_value = F.regexp_extract("file_name", r"/delivery=(\d+)/[^/]+\z", 1)
    delivery = F.coalesce(partition_value.try_cast("int"), F.lit(0)).alias("delivery")
    text_df = scan_text_files(spark, feed_path)
    if is_parquet_archive(text_df):
        lines = drop_blank_lines(read_lines(spark, feed_path)).select(
            "line", delivery, "seq"
        )
        yield with_position(lines, ["delivery"], ["seq"], "position").drop("seq")
        return
    block_keys = ["file_name", "block_start"]
    block_order = [file_sort_key(F.col("file_name")), "block_start"]
    with cached(
        drop_blank_lines(with_file_metadata(text_df)).withColumn(
            "row", F.monotonically_increasing_id()
        )
    ) as lines:
        blocks_df = lines.groupBy(*block_keys).agg(
            F.count("*").alias("lines"), F.max("row").alias("last_row")
        )
        block_ends_df = with_running_sum(
            blocks_df.select("*", delivery),
            ["delivery"],
            block_order,
            F.col("lines"),
            "last_position",
        )
        offsets_df = block_ends_df.select(
            *block_keys,
            "delivery",
            (F.col("last_position") - F.col("last_row")).alias("shift"),
        )
        position = (F.col("row") + F.col("shift")).alias("position")
        yield lines.join(F.broadcast(offsets_df), block_keys).select(
            "line", "delivery", position
        )


@job
def load_feed(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Load the first occurrence of each event ID in a feed, if valid, with its delivery and 1-based position.

    An invalid first occurrence goes to `rejects/`, and its later duplicates are still dropped. Reloading after more
    deliveries leaves previously loaded rows unchanged. Files outside a delivery partition are treated as delivery 0.
    """
    with _read_lines_with_position(spark, input_path) as lines:
        validated_df = intake.validate_lines(
            parse_whole_lines(lines), [*intake.dated_columns(), "delivery", "position"]
        )
        with cached(
            intake.deduplicate_by_event_id(
                validated_df.withColumn("seq", F.struct("delivery", "position"))
            )
        ) as deduped_df:
            counts = intake.count_outcomes(deduped_df, strict)
            run_concurrently(
                spark,
                lambda: replace_partitions(
                    intake.select_valid_rows(deduped_df),
                    f"{output_path}/events",
                    ["date"],
                ),
                lambda: replace_lines(
                    intake.select_rejected_rows(deduped_df), f"{output_path}/rejects"
                ),
                lambda: intake.write_malformed_lines(deduped_df, counts, output_path),
            )
    return counts
