"""Change detection between two versions of an event, comparing parsed values rather than raw text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.operators.dedupe import keep_first
from tillwright.operators.values import with_parsed_values

_COMPARED_FIELDS = ("user_id", "event", "amount", "ts")


def comparison_struct() -> Column:
    """Build a struct of comparable values from a `with_parsed_values` row. A `ts` with no instant compares as text."""
    timestamp = F.struct(
        "instant", F.when(F.col("instant").isNull(), F.col("ts")).alias("text")
    )
    return F.struct(
        "user_id",
        F.col("kind").alias("event"),
        F.col("amount_value").alias("amount"),
        timestamp.alias("ts"),
    )


def changed_fields(old: Column, new: Column) -> Column:
    """List the fields that differ between two `comparison_struct`s, comma-separated. Null-safe, and NaN equals NaN."""
    return F.concat_ws(
        ",",
        *(
            F.when(~old[field].eqNullSafe(new[field]), field)
            for field in _COMPARED_FIELDS
        ),
    )


def fingerprint(df: DataFrame) -> str:
    """Return a short checksum of the rows that is independent of row order and file names."""
    row_hash = F.xxhash64(*df.columns, *(F.col(name).isNull() for name in df.columns))
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def reconcile(original: DataFrame, resent: DataFrame) -> DataFrame:
    """Classify each event ID in a redelivered batch as `new`, `same` or `changed`, and list the changed fields.

    Compares the first occurrence of each ID, without validation. The join needs no shuffle beyond the two used for
    deduplication, which also removes any key skew.
    """

    def deduplicate_by_event_id(events: DataFrame) -> DataFrame:
        return keep_first(events.filter(F.col("event_id").isNotNull()))

    resent_values = with_parsed_values(deduplicate_by_event_id(resent)).select(
        "event_id", F.col("seq").alias("resent_seq"), comparison_struct().alias("new")
    )
    joined_df = with_parsed_values(
        resent_values.join(deduplicate_by_event_id(original), "event_id", "left")
    ).withColumn("old", comparison_struct())
    is_new = F.col("seq").isNull()
    changes = F.col("changed_fields")
    return joined_df.withColumn(
        "changed_fields",
        F.when(is_new, "").otherwise(changed_fields(F.col("old"), F.col("new"))),
    ).select(
        "event_id",
        "resent_seq",
        F.col("seq").alias("original_seq"),
        F.when(is_new, "new")
        .when(changes == "", "same")
        .otherwise("changed")
        .alias("status"),
        changes,
    )
