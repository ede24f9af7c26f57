"""Load a feed incrementally by arrival date, so an interrupted load can resume without data loss or duplicates.

The output path contains `events/` and `quarantine/`, with one `batch_date=` partition per batch, and `ledger/`, the
durable commit log. A batch is committed only once it is in the ledger. Until then its partitions are ignored, and
the next run overwrites them.
"""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.analytics.sketches import bloom_semi_join
from tillwright.events import EVENT_LOG_SCHEMA
from tillwright.functions.calendar import local_date
from tillwright.jobs import Report, job
from tillwright.literals import create_literal_df
from tillwright.operators.dedupe import keep_first
from tillwright.operators.validation import is_valid, with_error_code
from tillwright.sinks.parquet import append_rows, replace_partitions, clear_partitions
from tillwright.sources.parquet import read_event_log, read_table

BATCH_SCHEMA = f"{EVENT_LOG_SCHEMA}, batch_date string"
_LEDGER_SCHEMA = (
    "batch_date string, received bigint, duplicates bigint, entry_no bigint"
)


class BatchLedgerEntry(NamedTuple):
    """A ledger entry. The latest entry per date takes precedence; null counts mark the batch as pending again."""

    batch_date: str
    received: int | None
    duplicates: int | None


class BatchLoader:
    """The steps of an incremental load, orchestrated by `resume_load`."""

    def __init__(self, events: DataFrame, output_path: str):
        self._spark = events.sparkSession
        self._path = output_path
        self._feed = events.withColumn(
            "batch_date", local_date(F.col("received_at")).cast("string")
        )
        arrival_micros = F.unix_micros("received_at")
        daily_stats_df = self._feed.groupBy("batch_date").agg(
            F.count("*").alias("received"),
            F.min(arrival_micros).alias("first"),
            F.max(arrival_micros).alias("last"),
        )
        self._days = {row.batch_date: row for row in daily_stats_df.collect()}
        ledger_rows = read_table(
            self._spark, f"{self._path}/ledger", _LEDGER_SCHEMA
        ).collect()
        self._entries = [
            BatchLedgerEntry(*row[:-1])
            for row in sorted(ledger_rows, key=lambda row: row.entry_no or 0)
        ]

    @property
    def _finished(self) -> dict[str, BatchLedgerEntry]:
        latest_entries = {entry.batch_date: entry for entry in self._entries}
        return {
            date: entry
            for date, entry in latest_entries.items()
            if entry.received is not None
        }

    def _output(self, table_name: str) -> DataFrame:
        return read_table(self._spark, f"{self._path}/{table_name}", BATCH_SCHEMA)

    def _rows_of(self, dates: Sequence[str]) -> DataFrame:
        """Return the input rows for `dates`. Unlike the derived date, the `received_at` range enables data skipping."""
        bounds = (
            F.timestamp_micros(F.lit(micros))
            for micros in (self._days[min(dates)].first, self._days[max(dates)].last)
        )
        return self._feed.filter(
            F.col("received_at").between(*bounds) & F.col("batch_date").isin(*dates)
        )

    def pending(self) -> list[str]:
        """Return the dates of uncommitted batches in ascending order."""
        return sorted(self._days.keys() - self._finished.keys())

    def outgrown(self) -> list[str]:
        """Return the dates of batches that were committed too early and have since received more rows."""
        committed = self._finished
        common_dates = committed.keys() & self._days.keys()
        return sorted(
            date
            for date in common_dates
            if self._days[date].received > committed[date].received
        )

    def reopen(self, start_date: str) -> None:
        """Mark a batch and all later ones as pending, since its new rows may change which duplicates they keep."""
        entries_to_reopen = [
            entry for date, entry in self._finished.items() if date >= start_date
        ]
        for date, received, _ in entries_to_reopen:
            if date not in self._days or self._days[date].received < received:
                raise ValueError(
                    f"Reopening {start_date} needs all rows of {date} in the input again."
                )
        self.record(
            [
                BatchLedgerEntry(entry.batch_date, None, None)
                for entry in entries_to_reopen
            ]
        )

    def earlier_ids(self, dates: Sequence[str]) -> DataFrame:
        """Return committed event IDs, valid or not, that may recur in `dates`. A Bloom filter avoids shuffling the rest."""
        is_committed = F.col("batch_date").isin(*self._finished)
        committed_ids_df = (
            self._output("events")
            .unionByName(self._output("quarantine"))
            .filter(is_committed)
            .select("event_id")
        )
        return bloom_semi_join(
            committed_ids_df,
            self._rows_of(dates),
            sum(self._days[date].received for date in dates),
        )

    def write(self, dates: Sequence[str]) -> list[BatchLedgerEntry]:
        """Deduplicate, validate and write the next pending batches without committing them to the ledger.

        The `earlier_ids` are included in the deduplication as rows that sort first. This costs one shuffle of
        roughly the size of the batches and is not affected by hot event IDs.
        """
        if not dates:
            return []
        combined_df = self._rows_of(dates).unionByName(
            self.earlier_ids(dates), allowMissingColumns=True
        )
        deduplicated_df = keep_first(
            combined_df, order=[F.asc_nulls_first("batch_date"), "seq"]
        ).filter("batch_date IS NOT NULL")
        with cached(
            with_error_code(deduplicated_df).select(*combined_df.columns, "error_code")
        ) as validated_df:
            count_rows = (
                validated_df.groupBy("batch_date", is_valid()).count().collect()
            )
            output_counts = Counter(
                {(date, valid): count for date, valid, count in count_rows}
            )

            def write_table(table_name: str, df: DataFrame, valid: bool) -> None:
                replace_partitions(df, f"{self._path}/{table_name}", ["batch_date"])
                empty_dates = [date for date in dates if not output_counts[date, valid]]
                clear_partitions(
                    df, f"{self._path}/{table_name}", "batch_date", empty_dates
                )

            run_concurrently(
                self._spark,
                lambda: write_table(
                    "events",
                    validated_df.filter(is_valid()).drop("error_code"),
                    valid=True,
                ),
                lambda: write_table(
                    "quarantine", validated_df.filter(~is_valid()), valid=False
                ),
            )
        input_counts = {date: self._days[date].received for date in dates}
        return [
            BatchLedgerEntry(
                date,
                count,
                count - output_counts[date, True] - output_counts[date, False],
            )
            for date, count in input_counts.items()
        ]

    def record(self, entries: Sequence[BatchLedgerEntry]) -> None:
        """Append entries to the ledger as a single file, so that they are committed atomically."""
        if entries:
            ledger_rows = [
                (*entry, entry_no)
                for entry_no, entry in enumerate(entries, len(self._entries))
            ]
            append_rows(
                create_literal_df(self._spark, ledger_rows, _LEDGER_SCHEMA),
                f"{self._path}/ledger",
            )
            self._entries += entries

    def summary(self) -> DataFrame:
        """Return each batch's ledger counts with the actual `rejected` and `loaded` row counts from the output."""
        count_columns = ("received", "duplicates", "rejected", "loaded")
        rejected_df = self._output("quarantine").selectExpr(
            "batch_date", "1 AS rejected"
        )
        loaded_df = self._output("events").selectExpr("batch_date", "1 AS loaded")
        return (
            create_literal_df(self._spark, self._finished.values(), _LEDGER_SCHEMA)
            .unionByName(rejected_df, allowMissingColumns=True)
            .unionByName(loaded_df, allowMissingColumns=True)
            .groupBy("batch_date")
            .agg(
                *(
                    F.coalesce(F.sum(name), F.lit(0)).alias(name)
                    for name in count_columns
                )
            )
        )


@job
def resume_load(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    days_per_pass: int = 31,
    reopen: bool = False,
) -> Report:
    """Load the uncommitted arrival dates of an event log, deduplicating by event ID against all earlier rows.

    A backlog is processed `days_per_pass` days at a time. Smaller values lose less work on interruption; larger values
    scan the committed IDs less often. The result is the same. If a committed date has late-arriving rows, the run is
    reported as failed. With `reopen`, that date and all later ones are reloaded instead.
    """
    loader = BatchLoader(read_event_log(spark, input_path), output_path)
    if reopen and loader.outgrown():
        loader.reopen(min(loader.outgrown()))
    pending_dates = loader.pending()
    for start in range(0, len(pending_dates), days_per_pass):
        loader.record(loader.write(pending_dates[start : start + days_per_pass]))
    stale_dates = loader.outgrown()
    return {
        "loaded_dates": pending_dates,
        "outgrown_dates": stale_dates,
        "failed": bool(stale_dates),
        "batches": loader.summary(),
    }
