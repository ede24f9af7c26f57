"""Jobs that publish data only if it passes data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.events import EVENT_LOG_SCHEMA
from tillwright.functions.calendar import local_date
from tillwright.jobs import Report, job
from tillwright.operators.cleaning import normalize_strictly
from tillwright.operators.dedupe import keep_first
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.sinks.parquet import replace_partitions, replace_table, clear_partitions
from tillwright.sources.parquet import read_event_log, read_table
from tillwright.storage import checkpoint

GATED_SCHEMA = f"{EVENT_LOG_SCHEMA}, arrival_date string"


@job
def publish_normalized(
    spark: SparkSession, input_path: str, output_path: str
) -> Report:
    """Overwrite the output with the strictly normalized event log, or write nothing if any row fails."""
    normalized_df = normalize_strictly(read_event_log(spark, input_path))
    failure_counts = {
        failure: count
        for failure, count in normalized_df.groupBy("failure").count().collect()
        if failure
    }
    if not failure_counts:
        replace_table(normalized_df.drop("failure"), output_path)
    return {
        "failed": bool(failure_counts),
        "failures": failure_counts,
        "rows": normalized_df,
    }


def _replace_date_partitions(
    df: DataFrame, path: str, all_dates: set[str], dates_to_write: set[str]
) -> None:
    """Overwrite the `arrival_date` partitions in `dates_to_write` and clear the rest of `all_dates`."""
    replace_partitions(
        df.filter(F.col("arrival_date").isin(*dates_to_write)), path, ["arrival_date"]
    )
    clear_partitions(df, path, "arrival_date", all_dates - dates_to_write)


@job
def gate_by_day(
    spark: SparkSession, input_path: str, output_path: str, max_reject_rate: float = 0.1
) -> Report:
    """Deduplicate events and publish each arrival date only if its reject rate is at most `max_reject_rate`.

    Valid rows go to `published/`, or to `held/` if their date fails the check. Invalid rows go to `quarantine/` with
    their error code. Rerunning a date replaces its partition in all three outputs, so each row is in exactly one.
    """
    log_df = read_event_log(spark, input_path)
    arrival_date = local_date(F.col("received_at")).cast("string").alias("arrival_date")
    with cached(
        with_error_code(keep_first(log_df)).select(
            *log_df.columns, arrival_date, "error_code"
        )
    ) as validated_df:
        daily_stats_df = checkpoint(
            validated_df.groupBy("arrival_date")
            .agg(F.count("*").alias("checked"), F.count("error_code").alias("rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("checked"))
            .withColumn("passed", F.col("reject_rate") <= max_reject_rate)
        )
        daily_stats = daily_stats_df.collect()
        all_dates = {stats.arrival_date for stats in daily_stats}
        passed_dates = {stats.arrival_date for stats in daily_stats if stats.passed}
        dates_with_valid_rows = {
            stats.arrival_date
            for stats in daily_stats
            if stats.rejected < stats.checked
        }
        dates_with_rejects = {
            stats.arrival_date for stats in daily_stats if stats.rejected
        }
        valid_df = validated_df.filter(is_valid()).drop("error_code")
        invalid_df = validated_df.filter(~is_valid())
        run_concurrently(
            spark,
            lambda: _replace_date_partitions(
                valid_df,
                f"{output_path}/published",
                all_dates,
                dates_with_valid_rows & passed_dates,
            ),
            lambda: _replace_date_partitions(
                valid_df,
                f"{output_path}/held",
                all_dates,
                dates_with_valid_rows - passed_dates,
            ),
            lambda: _replace_date_partitions(
                invalid_df, f"{output_path}/quarantine", all_dates, dates_with_rejects
            ),
        )
    published_counts_df = (
        read_table(spark, f"{output_path}/published", GATED_SCHEMA)
        .groupBy("arrival_date")
        .count()
    )
    return {
        "held_dates": sorted(all_dates - passed_dates),
        "days": daily_stats_df.join(published_counts_df, "arrival_date", "left").select(
            *daily_stats_df.columns, F.coalesce("count", F.lit(0)).alias("published")
        ),
    }
