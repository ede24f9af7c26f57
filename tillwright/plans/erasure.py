"""Apply user erasure requests to tables partitioned by `date`.

Overwriting a partition is not atomic, so the retained rows of the affected partitions are staged first, under
`_erasures/run=N/` in the store itself. Each run first completes any interrupted run, and clears its staged rows at
the end so that no copy of the data is left there.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import run_concurrently
from tillwright.jobs import Report, job
from tillwright.literals import create_literal_df
from tillwright.sinks.parquet import partitioned_writer
from tillwright.sinks.quarantine import read_quarantine
from tillwright.storage import list_child_names, exists, list_partition_numbers, mark

_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_CLEARED = "_CLEARED"
_REPORT_SCHEMA = (
    "store string, date string, rows_before bigint, erased bigint, rows_after bigint"
)


def _read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read the table with schema merging, so that rewriting a partition does not drop any columns."""
    if not any(name.startswith("date=") for name in list_child_names(spark, path)):
        return create_literal_df(spark, [], "user_id string, date string")
    schema = spark.read.parquet(path, mergeSchema=True).drop("date").schema
    return spark.read.schema(schema.add("date", "string")).parquet(path)


def _read_quarantine_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_quarantine(spark, path, ["date"])


@dataclass(frozen=True)
class _ErasureTarget:
    spark: SparkSession
    path: str
    file_format: str
    read: Callable[[SparkSession, str], DataFrame]

    def require_date_folders(self) -> None:
        """Raise unless all data files are directly inside `date=` partitions.

        Rows stored elsewhere would be missed, or would lose their nested partitioning when rewritten.
        """
        for name in list_child_names(self.spark, self.path):
            has_subpartitions = any(
                "=" in child
                for child in list_child_names(self.spark, f"{self.path}/{name}")
            )
            if not name.startswith(("_", ".")) and (
                has_subpartitions or not name.startswith("date=")
            ):
                raise ValueError(
                    f"{self.path} must hold its files directly in date= folders, but has {name}."
                )

    def _write(self, rows: DataFrame, path: str, partition_by: list[str]) -> None:
        writer = partitioned_writer(rows, partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(path, self.file_format, "overwrite")

    def _empty(self, target_path: str, template_df: DataFrame) -> None:
        self._write(template_df.drop("date").limit(0), target_path, [])

    def _finish(self, run_path: str) -> None:
        """Publish a staged run and clear its staged rows. Safe to retry because it never reads the table."""
        spark = self.spark
        empty_df = create_literal_df(self.spark, [], "line string")
        if exists(spark, f"{run_path}/{_STAGED}") and not exists(
            spark, f"{run_path}/{_PUBLISHED}"
        ):
            self._write(self.read(spark, f"{run_path}/rows"), self.path, ["date"])
            for partition in list_child_names(spark, f"{run_path}/emptied"):
                self._empty(
                    f"{self.path}/{partition}",
                    spark.read.load(f"{run_path}/columns", self.file_format),
                )
            mark(spark, f"{run_path}/{_PUBLISHED}")
        if not exists(spark, f"{run_path}/{_CLEARED}"):
            self._empty(f"{run_path}/rows", empty_df)
            mark(spark, f"{run_path}/{_CLEARED}")

    def erase(self, predicate: Column) -> list[tuple[str, int, int, int]]:
        """Delete the rows matching `predicate`. Return `(date, rows_before, erased, rows_after)` for each date."""
        spark = self.spark
        runs_path = f"{self.path}/_erasures"
        previous_runs = list_partition_numbers(spark, runs_path, "run")
        for run_number in previous_runs:
            self._finish(f"{runs_path}/run={run_number}")
        rows = self.read(spark, self.path)
        date_stats = (
            rows.groupBy("date")
            .agg(F.count("*").alias("before"), F.count_if(predicate).alias("erased"))
            .collect()
        )
        if affected_stats := [stats for stats in date_stats if stats.erased]:
            run_path = f"{runs_path}/run={max(previous_runs, default=0) + 1}"
            retained_df = rows.filter(
                F.col("date").isin([stats.date for stats in affected_stats])
                & ~predicate.eqNullSafe(True)
            )
            self._write(retained_df, f"{run_path}/rows", ["date"])
            self._empty(f"{run_path}/columns", rows)
            for stats in affected_stats:
                if stats.erased == stats.before:
                    mark(spark, f"{run_path}/emptied/date={stats.date}")
            mark(spark, f"{run_path}/{_STAGED}")
            self._finish(run_path)
        counts_after = dict(
            self.read(spark, self.path).groupBy("date").count().collect()
        )
        return [(*stats, counts_after.get(stats.date, 0)) for stats in date_stats]


def mentions_user(line: Column, user_ids: list[str]) -> Column:
    """Return whether raw text contains any of the user IDs, ignoring ASCII case.

    Matches that are part of a `\\u` escape or a longer number are excluded.
    """
    escaped_ids = (
        "".join(f"\\x{{{ord(character):x}}}" for character in user_id)
        for user_id in user_ids
    )
    return line.rlike(rf"(?i)(?<!\\)(?:{'|'.join(escaped_ids)})(?![0-9])")


@job
def erase_users(
    spark: SparkSession, events_path: str, quarantine_path: str, user_ids: list[str]
) -> Report:
    """Erase users from a Parquet events table and a quarantine, both partitioned by `date`.

    An event is deleted if its `user_id` is in `user_ids`. A quarantined line may be unparseable, so it is deleted if
    its text contains one of the IDs. Only partitions with deleted rows are rewritten. An interrupted run is safe to
    retry.
    """
    if not user_ids or not all(user_ids):
        raise ValueError("Name at least one user, and no empty one.")
    events = _ErasureTarget(spark, events_path, "parquet", _read_events)
    quarantine = _ErasureTarget(spark, quarantine_path, "text", _read_quarantine_lines)
    for target in (events, quarantine):
        if not exists(spark, target.path):
            raise ValueError(f"There is no store at {target.path}.")
        target.require_date_folders()
    results = run_concurrently(
        spark,
        lambda: events.erase(F.col("user_id").isin(user_ids)),
        lambda: quarantine.erase(mentions_user(F.col("line"), user_ids)),
    )
    rows = [
        (name, *stats)
        for name, date_stats in zip(("events", "quarantine"), results)
        for stats in date_stats
    ]
    return {
        "erased": sum(erased for *_, erased, _ in rows),
        "dates": create_literal_df(spark, rows, _REPORT_SCHEMA),
    }
