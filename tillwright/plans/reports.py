"""Reports computed directly from raw JSON-lines files.

Malformed lines are excluded from the metrics. They are returned as `malformed`, or fail the job in `strict` mode.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.jobs import Report, job
from tillwright.operators.aggregates import count_per_minute, kind_stats_by_user
from tillwright.operators.dedupe import find_duplicate_keys, compare_dedupe_totals
from tillwright.operators.filters import is_event
from tillwright.operators.values import get_number_or_default
from tillwright.plans import intake
from tillwright.sinks.parquet import replace_table
from tillwright.sinks.quarantine import append_lines
from tillwright.sources.inference import describe_keys
from tillwright.sources.jsonl import find_malformed_lines, parse_lines, parse_records
from tillwright.sources.lines import read_lines
from tillwright.sources.parquet import read_table
from tillwright.storage import checkpoint


@job
def validated_revenue(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Sum purchase amounts per user over valid, deduplicated events.

    Deduplication keeps the first occurrence even if it is invalid and a later one is valid. `event` must match
    `purchase` exactly. The totals overwrite `revenue/`, and rejected records are appended to `quarantine/`.
    """
    parsed_df = parse_lines(read_lines(spark, input_path))
    with cached(
        intake.validate_and_deduplicate(
            parsed_df, ["event_id", "user_id", "event", "amount_value"]
        )
    ) as validated_df:
        counts = intake.count_outcomes(validated_df, strict)
        purchases = intake.select_valid_rows(validated_df).filter(is_event("purchase"))
        revenue = purchases.groupBy("user_id").agg(
            F.sum("amount_value").alias("purchase_total")
        )
        run_concurrently(
            spark,
            lambda: replace_table(revenue, f"{output_path}/revenue"),
            lambda: append_lines(
                intake.select_rejected_rows(validated_df), f"{output_path}/quarantine"
            ),
            lambda: intake.write_malformed_lines(validated_df, counts, output_path),
        )
    return counts | {
        "revenue": read_table(spark, f"{output_path}/revenue", revenue.schema)
    }


def _user_event_totals(records: DataFrame) -> DataFrame:
    """Checkpoint `compare_dedupe_totals` per user and event. The reports below aggregate their metrics from it."""
    return checkpoint(
        compare_dedupe_totals(
            records, ["user_id", "event"], get_number_or_default("amount")
        )
    )


def _overall_totals(totals: DataFrame) -> DataFrame:
    def sum_or_zero(column: str, only_purchases: bool = False):
        return F.coalesce(
            F.sum(
                F.when(is_event("purchase"), F.col(column))
                if only_purchases
                else column
            ),
            F.lit(0),
        )

    return totals.agg(
        sum_or_zero("rows_before").alias("total_records"),
        sum_or_zero("rows_after").alias("after_dedupe"),
        sum_or_zero("rows_before", only_purchases=True).alias("raw_purchase_records"),
        sum_or_zero("total_before", only_purchases=True).alias("raw_purchase_total"),
        sum_or_zero("rows_after", only_purchases=True).alias("purchase_records"),
        sum_or_zero("total_after", only_purchases=True).alias("purchase_total"),
    )


def _to_metric_rows(
    overall: DataFrame, by_user: DataFrame, value_col: str
) -> DataFrame:
    """Unpivot `overall` and union it with `by_user` as rows of `metric`, `user_id` and `value`."""
    overall_metrics = overall.select(
        *(F.col(name).cast("double") for name in overall.columns)
    )
    user_metrics = by_user.selectExpr(
        "'purchase_by_user' AS metric",
        "user_id",
        f"CAST({value_col} AS double) AS value",
    )
    return user_metrics.unionByName(
        overall_metrics.unpivot([], None, "metric", "value"), allowMissingColumns=True
    )


@job
def purchase_report(
    spark: SparkSession, input_path: str, strict: bool = False
) -> Report:
    """Report record counts and purchase amounts, overall and per user, after deduplication and without validation."""
    lines = read_lines(spark, input_path)
    totals = _user_event_totals(parse_records(lines, strict=strict))
    overall = _overall_totals(totals).selectExpr(
        "total_records",
        "after_dedupe",
        "purchase_records",
        "purchase_total AS total_purchase",
    )
    by_user = totals.filter(is_event("purchase") & (F.col("rows_after") > 0))
    return {
        "metrics": _to_metric_rows(overall, by_user, "total_after"),
        "malformed": find_malformed_lines(lines),
    }


@job
def purchase_activity(
    spark: SparkSession, input_path: str, strict: bool = False
) -> Report:
    """Report the deduplicated purchase total and each user's purchase record count before deduplication."""
    lines = read_lines(spark, input_path)
    totals = _user_event_totals(parse_records(lines, strict=strict))
    overall = _overall_totals(totals).select(
        "total_records", "after_dedupe", "purchase_total"
    )
    by_user = totals.filter(is_event("purchase"))
    return {
        "metrics": _to_metric_rows(overall, by_user, "rows_before"),
        "malformed": find_malformed_lines(lines),
    }


@job
def duplicate_audit(
    spark: SparkSession, input_path: str, strict: bool = False
) -> Report:
    """Report how duplicates affect counts and amounts per user and event, and list the duplicate ids."""
    lines = read_lines(spark, input_path)
    records = parse_records(lines, strict=strict)
    totals = _user_event_totals(records)
    by_user_event = totals.selectExpr(
        "user_id",
        "event",
        "rows_before AS raw_count",
        "total_before AS raw_amount",
        "rows_after AS deduped_count",
    )
    return {
        "overall": _overall_totals(totals),
        "by_user_event": by_user_event,
        "raw_purchases_by_user": by_user_event.filter(is_event("purchase")).select(
            "user_id", "raw_count", "raw_amount"
        ),
        "repeated_ids": find_duplicate_keys(records),
        "malformed": find_malformed_lines(lines),
    }


@job
def minute_counts(spark: SparkSession, input_path: str, strict: bool = False) -> Report:
    """Count all records by the date, hour and minute of their timestamp, without time zone conversion."""
    lines = read_lines(spark, input_path)
    return {
        "minutes": count_per_minute(parse_records(lines, strict=strict)),
        "malformed": find_malformed_lines(lines),
    }


@job
def user_stats(
    spark: SparkSession, kind: str, input_path: str, strict: bool = False
) -> Report:
    """Count and sum each user's events whose normalized type matches `kind`, and report the feed's columns."""
    lines = read_lines(spark, input_path)
    return {
        "columns": describe_keys(lines),
        "users": kind_stats_by_user(parse_records(lines, strict=strict), kind),
        "malformed": find_malformed_lines(lines),
    }
