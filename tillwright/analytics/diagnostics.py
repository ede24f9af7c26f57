"""Load diagnostics: row reconciliation, reject rates, retry delays and reload impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.calendar import seconds_between
from tillwright.functions.text import named
from tillwright.operators.dedupe import keep_first_with_count
from tillwright.operators.event_time import date_hour_columns, local_hour_index
from tillwright.operators.joins import lookup_join
from tillwright.operators.validation import MALFORMED_CODE, is_valid, with_error_code
from tillwright.operators.values import sum_amount_for_kind
from tillwright.sources.jsonl import parse_lines, select_records_with_keys
from tillwright.storage import checkpoint


def summarize_ingestion_by_file(lines: DataFrame) -> DataFrame:
    """Count each file's non-blank `lines` by outcome: `malformed`, `repeated`, `rejected` or `loaded`.

    A record is `repeated` if an earlier record in any file has the same id. As in `compare_dedupe_totals`, two
    grouping sets compute the per-file counts and find each id's first occurrence while parsing the input only once.
    """
    is_record = ~F.col("error_code").eqNullSafe(MALFORMED_CODE)
    is_id_group = F.col("of_id")
    validated_lines = with_error_code(parse_lines(lines)).select(
        "file_name",
        F.when(is_record, F.struct("event_id")).alias("id"),
        "seq",
        is_valid().alias("valid"),
    )
    id_and_file_counts = validated_lines.groupingSets(
        [["id"], ["file_name"]], "id", "file_name"
    ).agg(
        (F.grouping("id") == 0).alias("of_id"),
        F.min_by(F.struct("file_name", "valid"), "seq").alias("first"),
        F.count("*").alias("lines"),
        F.count("id").alias("records"),
    )
    file_counts = id_and_file_counts.groupBy("first.file_name").agg(
        *(
            F.sum(F.when(~is_id_group, F.col(name))).alias(name)
            for name in ("lines", "records")
        ),
        F.count("id").alias("firsts"),
        F.count_if(is_id_group & F.col("first.valid")).alias("loaded"),
    )
    return file_counts.selectExpr(
        "file_name",
        "lines",
        "lines - records AS malformed",
        "records - firsts AS repeated",
        "firsts - loaded AS rejected",
        "loaded",
    )


def compute_reject_rates_by_value(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the reject rate for each value of each key, to trace rejects to a channel or a client build.

    `z_score` is the number of standard errors by which that rate exceeds the overall rate. Nulls form their own group.
    """
    stack_args = (arg for key in keys for arg in (F.lit(key), named(key)))
    counts = checkpoint(
        with_error_code(select_records_with_keys(lines, keys))
        .select(
            "error_code", F.stack(F.lit(len(keys)), *stack_args).alias("field", "value")
        )
        .groupBy("field", "value")
        .agg(F.count("*").alias("records"), F.count("error_code").alias("rejected"))
        .withColumn("reject_rate", F.col("rejected") / F.col("records"))
    )
    overall_rate = counts.agg(F.sum("rejected") / F.sum("records")).first()[0] or 0.0
    standard_error = F.sqrt(overall_rate * (1 - overall_rate) / F.col("records"))
    z_score = F.try_divide(F.col("reject_rate") - overall_rate, standard_error)
    return counts.withColumn("z_score", F.coalesce(z_score, F.lit(0.0)))


def compute_retry_delays(
    event_log: DataFrame, placeholder_ids: Sequence[str] = ()
) -> DataFrame:
    """Build a histogram of duplicate arrival delays in a raw event log, for sizing the deduplication window.

    Delays are measured from an id's first occurrence. The `retry` category has one row per power-of-two bucket, where
    `repeats` counts the duplicates delayed by more than half of `within_seconds` and at most `within_seconds`. Two
    other categories have one row each, with a null bucket: `placeholder` for ids shared by unrelated events, and
    `out_of_order` for duplicates received before their first occurrence.
    """
    arrivals = event_log.filter(F.col("event_id").isNotNull()).select(
        "event_id", "seq", "received_at"
    )
    first_arrivals = keep_first_with_count(arrivals).filter("copies > 1")
    first_arrivals = first_arrivals.selectExpr(
        "event_id", "seq AS first_seq", "received_at AS first_at"
    )
    delay_seconds = F.ceil(seconds_between(F.col("first_at"), F.col("received_at")))
    delay_bucket = (
        F.when(delay_seconds > 1, F.pow(2, F.length(F.bin(delay_seconds - 1))))
        .otherwise(1)
        .cast("bigint")
    )
    category = (
        F.when(F.col("event_id").isin(*placeholder_ids), "placeholder")
        .when(F.col("received_at") < F.col("first_at"), "out_of_order")
        .otherwise("retry")
    )
    return (
        lookup_join(arrivals, first_arrivals, ["event_id"], "inner")
        .filter("seq != first_seq")
        .groupBy(
            category.alias("category"),
            F.when(category == "retry", delay_bucket).alias("within_seconds"),
        )
        .agg(F.count("*").alias("repeats"), F.count_distinct("event_id").alias("ids"))
    )


def compute_reload_impact(
    stored_events: DataFrame, incoming_events: DataFrame
) -> DataFrame:
    """Count the events `kept`, `added` and `dropped` in each hour that a batch of clean events would overwrite.

    A reload overwrites whole hourly partitions, so a single incoming row can drop an hour's stored events.
    `dropped_total` is the revenue of the dropped events.
    """
    hour_index = local_hour_index().alias("hour_no")
    in_stored = F.col("old")
    in_incoming = F.col("new")
    incoming_keys = checkpoint(incoming_events.select(hour_index, "event_id"))
    stored_rows = stored_events.select(hour_index, "event_id", "kind", "amount_value")
    return (
        lookup_join(
            stored_rows, incoming_keys.select("hour_no").distinct(), ["hour_no"], "semi"
        )
        .unionByName(incoming_keys, allowMissingColumns=True)
        .groupBy("hour_no", "event_id")
        .agg(
            F.expr("bool_or(kind IS NOT NULL) AS old"),
            F.expr("bool_or(kind IS NULL) AS new"),
            sum_amount_for_kind("purchase"),
        )
        .groupBy(*date_hour_columns(F.col("hour_no")))
        .agg(
            F.count_if(in_stored & in_incoming).alias("kept"),
            F.count_if(~in_stored).alias("added"),
            F.count_if(~in_incoming).alias("dropped"),
            F.sum(F.when(in_incoming, 0.0).otherwise(F.col("purchase_total"))).alias(
                "dropped_total"
            ),
        )
    )
