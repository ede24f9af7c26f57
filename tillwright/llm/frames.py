"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.storage import checkpoint

# Composite key that identifies a document even if its ID is null or duplicated. Rows with equal keys share findings.
TEXT_KEY = ["doc_id", "text_hash"]

# Maximum number of findings to broadcast, at under 100 bytes each. Above this, the join shuffles the documents.
BROADCAST_FINDINGS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def text_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in `rows`."""
    existing_names = {name.lower() for name in rows.columns}
    return next(
        name for i in count() if (name := f"_{prefix}_{i}") not in existing_names
    )


def checkpoint_and_release_shuffle(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` and have Spark clean up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # A DataFrame captures this setting when it is created.
        rows = rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return checkpoint(rows)


def broadcast_if_small(findings: DataFrame, entry_count: Column) -> DataFrame:
    """Materialize `findings` and add a broadcast hint if `entry_count` sums to at most `BROADCAST_FINDINGS`."""
    findings = checkpoint_and_release_shuffle(findings)
    total = findings.agg(F.sum(entry_count)).first()[0] or 0
    return F.broadcast(findings) if total <= BROADCAST_FINDINGS else findings


def with_findings(docs: DataFrame, findings: DataFrame, name: str) -> DataFrame:
    """Add a sorted, possibly empty array of each document's rows in `findings`, which are keyed by `TEXT_KEY`."""
    key_column = unique_column_name(docs, "key")
    findings_column = unique_column_name(docs, "found")
    details = F.struct(*findings.drop(*TEXT_KEY).columns)
    grouped = findings.groupBy(*TEXT_KEY).agg(
        F.sort_array(F.collect_list(details)).alias(findings_column)
    )
    grouped = broadcast_if_small(
        grouped.select(F.struct(*TEXT_KEY).alias(key_column), findings_column),
        F.size(findings_column),
    )
    joined = docs.join(
        grouped, F.struct(*text_key_columns()) == F.col(key_column), "left"
    )
    return joined.withColumn(name, F.coalesce(findings_column, F.array())).drop(
        key_column, findings_column
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly or in a loop."""
    return F.transform(F.array(value), func)[0]


def slices_outside_spans(data: Column, starts: Column, ends: Column) -> Column:
    """Return the slices of binary `data` outside sorted, disjoint spans, as strings without UTF-8 validation."""

    def extract_gaps(bound_data: Column) -> Column:
        return F.zip_with(
            F.array_prepend(ends, 0),
            F.array_append(starts, F.length(bound_data)),
            lambda start, end: F.substring(bound_data, start + 1, end - start).cast(
                "string"
            ),
        )

    return bind_once(data, extract_gaps)
