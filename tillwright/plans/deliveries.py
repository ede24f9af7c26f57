"""Incrementally update a store of clean events as new deliveries arrive.

A store is a directory containing:

- `events/`: one row per event ID, partitioned by business date. Fields keep their raw values.
- `quarantine/delivery=N/`: the rejected rows of each delivery.
- `journal/delivery=N/`: the change log of each delivery.
- `totals/`: purchase totals per user.

Deliveries are numbered from 1 and applied in order, one at a time. Rerun an interrupted delivery to recover it.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.events import FIELDS
from tillwright.functions.amounts import is_finite
from tillwright.jobs import Report, job
from tillwright.operators.changes import changed_fields, fingerprint, comparison_struct
from tillwright.operators.dedupe import clean_events, keep_first
from tillwright.operators.event_time import event_date
from tillwright.operators.joins import lookup_join
from tillwright.operators.validation import is_valid, ledger_rules, with_error_code
from tillwright.operators.values import (
    count_of,
    has_kind,
    sum_amount_for_kind,
    with_parsed_values,
)
from tillwright.sinks.parquet import (
    append_rows,
    replace_partitions,
    replace_table,
    clear_partitions,
)
from tillwright.sinks.quarantine import to_json_line, replace_lines
from tillwright.sinks.upsert import VersionedUpsertTable, hash_bucket
from tillwright.sources.parquet import read_event_log, read_table
from tillwright.storage import checkpoint, exists, list_partition_numbers, mark

# `state` is the change type from the last delivery that touched the event: inserted, updated or unchanged.
STORED_SCHEMA = (
    "event_id string, user_id string, event string, amount string, ts string, "
    "source string, seq bigint, state string, date string"
)
_STORED_COLUMNS = (*FIELDS, "source", "seq", "state", "date")
_CHANGE_SCHEMA = f"old struct<{STORED_SCHEMA}>, new struct<{STORED_SCHEMA}>"

# Journal markers, in order: change log written, affected partitions staged, changes fully applied to the table.
_RECORDED = "_RECORDED"
_STAGED = "_STAGED"
_APPLIED = "_APPLIED"

# Subtracting an amount this many times larger than the remaining total loses too much floating-point precision.
_PRECISION_LOSS_FACTOR = 1e6


@dataclass(frozen=True)
class _DeliveryJournal:
    """The change log and progress markers of one delivery. The `origin` marker identifies its operation and input."""

    spark: SparkSession
    store_path: str
    delivery: int
    origin: str | None = None

    @property
    def path(self) -> str:
        return f"{self.store_path}/journal/delivery={self.delivery}"

    def has(self, marker: str) -> bool:
        return exists(self.spark, f"{self.path}/{marker}")

    def mark(self, marker: str) -> None:
        mark(self.spark, f"{self.path}/{marker}")

    def changes(self) -> DataFrame:
        return read_table(self.spark, f"{self.path}/changes", _CHANGE_SCHEMA)

    def record(self, changes: DataFrame) -> None:
        """Write the change log only once, since a retry may find some of the changes already applied."""
        if not self.has(_RECORDED):
            replace_table(changes, f"{self.path}/changes")
            self.mark(self.origin)
            self.mark(_RECORDED)


def read_stored_events(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the store's events table, which has one row per event ID."""
    return read_table(spark, f"{store_path}/events", STORED_SCHEMA)


def user_totals_table(store_path: str) -> VersionedUpsertTable:
    """Return the table maintained by `refresh_user_totals`."""
    schema = "user_id string, purchases bigint, purchase_total double"
    return VersionedUpsertTable(
        f"{store_path}/totals", schema, ["user_id"], hash_bucket("user_id")
    )


def _stored_columns(source: str, state: str) -> list[Column | str]:
    date = event_date().cast("string").alias("date")
    return [
        *FIELDS,
        F.lit(source).alias("source"),
        "seq",
        F.lit(state).alias("state"),
        date,
    ]


def _validate_delivery(delivery: DataFrame, source: str) -> DataFrame:
    """Validate a delivery and format its rows for insertion, adding a quarantine `line` to invalid rows."""
    line = F.when(~is_valid(), to_json_line(*delivery.columns, "error_code")).alias(
        "line"
    )
    return with_error_code(delivery, ledger_rules()).select(
        *_stored_columns(source, "inserted"), "error_code", line
    )


def _quarantine_invalid(validated_df: DataFrame, journal: _DeliveryJournal) -> None:
    replace_lines(
        validated_df.filter(~is_valid()),
        f"{journal.store_path}/quarantine/delivery={journal.delivery}",
    )


def _collect_distinct_dates(rows: DataFrame, *columns: str) -> set[str]:
    return {
        row.date
        for row in rows.select(F.explode(F.array(*columns)).alias("date"))
        .distinct()
        .collect()
    } - {None}


def _publish_delivery(journal: _DeliveryJournal) -> None:
    """Copy a staged delivery into the table. Safe to retry at any point because it never reads the table."""
    table_path = f"{journal.store_path}/events"
    staged_df = read_table(journal.spark, f"{journal.path}/dates", STORED_SCHEMA)
    _, old_dates, staged_dates = run_concurrently(
        journal.spark,
        lambda: replace_partitions(staged_df, table_path, ["date"]),
        lambda: _collect_distinct_dates(journal.changes(), "old.date"),
        lambda: _collect_distinct_dates(staged_df, "date"),
    )
    clear_partitions(staged_df, table_path, "date", old_dates - staged_dates)
    journal.mark(_APPLIED)


def _recover_applied_journals(
    spark: SparkSession, store_path: str
) -> list[_DeliveryJournal]:
    """Finish publishing any staged deliveries, then return the journals of all applied deliveries."""
    delivery_numbers = list_partition_numbers(
        spark, f"{store_path}/journal", "delivery"
    )
    journals = [
        _DeliveryJournal(spark, store_path, delivery) for delivery in delivery_numbers
    ]
    for journal in journals:
        if not journal.has(_APPLIED) and journal.has(_STAGED):
            _publish_delivery(journal)
    return [journal for journal in journals if journal.has(_APPLIED)]


def _open_journal(
    log_df: DataFrame, operation: str, store_path: str, delivery: int
) -> _DeliveryJournal:
    """Return the journal for a new delivery, or for a retry with the same operation and input rows."""
    applied_deliveries = [
        journal.delivery
        for journal in _recover_applied_journals(log_df.sparkSession, store_path)
    ]
    if delivery not in applied_deliveries and delivery <= max(
        applied_deliveries, default=0
    ):
        raise ValueError(
            f"A new delivery needs a number above {max(applied_deliveries, default=0)}, not {delivery}."
        )
    journal = _DeliveryJournal(
        log_df.sparkSession,
        store_path,
        delivery,
        f"changes/_{operation}-{fingerprint(log_df)}",
    )
    if journal.has(_RECORDED) and not journal.has(journal.origin):
        raise ValueError(
            f"Delivery {delivery} was already used, with other rows or for another operation."
        )
    return journal


@job
def start_store(
    spark: SparkSession, input_path: str, store_path: str, source: str
) -> None:
    """Initialize a store with the clean events of an event log, labelled with their `source`."""
    if exists(spark, f"{store_path}/journal") or exists(
        spark, user_totals_table(store_path).path
    ):
        raise FileExistsError(f"The store {store_path} is already in use.")
    events_df = clean_events(read_event_log(spark, input_path))
    replace_table(
        events_df.select(*_stored_columns(source, "unchanged")),
        f"{store_path}/events",
        ["date"],
    )


@job
def merge_new_events(
    spark: SparkSession, input_path: str, store_path: str, source: str, delivery: int
) -> Report:
    """Insert the clean events of a delivery whose IDs are not in any date partition of the store.

    Existing rows are never updated. A rerun, including after a partial failure, inserts only the missing rows.
    """
    log_df = read_event_log(spark, input_path)
    journal = _open_journal(log_df, "MERGE", store_path, delivery)
    existing_ids_df = read_stored_events(spark, store_path).selectExpr(
        "event_id", "true AS known"
    )
    outcome = (
        F.when(~is_valid(), "rejected")
        .when(F.col("known"), "already_present")
        .otherwise("added")
    )
    validated_df = _validate_delivery(keep_first(log_df), source)
    # Checkpoint rather than cache: recomputing this after the append has started would give a different result.
    validated_df = checkpoint(
        validated_df.join(existing_ids_df, "event_id", "left").withColumn(
            "outcome", outcome
        )
    )
    added_df = validated_df.filter("outcome = 'added'").select(*_STORED_COLUMNS)
    counts, *_ = run_concurrently(
        spark,
        validated_df.groupBy("outcome").count().collect,
        lambda: journal.record(
            added_df.select(F.struct(*_STORED_COLUMNS).alias("new"))
        ),
        lambda: _quarantine_invalid(validated_df, journal),
    )
    append_rows(added_df, f"{store_path}/events", ["date"])
    journal.mark(_APPLIED)
    return dict.fromkeys(("added", "already_present", "rejected"), 0) | dict(counts)


def _find_changes(stored_df: DataFrame, validated_df: DataFrame) -> DataFrame:
    """Return the `old` and `new` row of each event whose raw fields change, using the latest valid row per ID."""
    corrections_df = keep_first(
        validated_df.filter(is_valid()).select(*_STORED_COLUMNS), order=[F.desc("seq")]
    )

    def build_join_side(rows: DataFrame, alias: str) -> DataFrame:
        return with_parsed_values(rows).select(
            "event_id",
            F.struct(*_STORED_COLUMNS).alias(alias),
            comparison_struct().alias(f"{alias}_meaning"),
        )

    def raw_fields_struct(alias: str) -> Column:
        return F.struct(*(f"{alias}.{field}" for field in FIELDS))

    matched_df = stored_df.join(corrections_df.select("event_id"), "event_id", "semi")
    state = (
        F.when(F.col("old").isNull(), "inserted")
        .when(
            changed_fields(F.col("old_meaning"), F.col("new_meaning")) != "", "updated"
        )
        .otherwise("unchanged")
    )
    return (
        build_join_side(corrections_df, "new")
        .join(build_join_side(matched_df, "old"), "event_id", "left")
        .filter(~raw_fields_struct("old").eqNullSafe(raw_fields_struct("new")))
        .select("old", F.col("new").withField("state", state).alias("new"))
    )


def _stage_delivery(
    delivery: DataFrame, source: str, journal: _DeliveryJournal
) -> None:
    """Write the change log and the full new contents of the affected date partitions to the journal."""
    stored_df = read_stored_events(journal.spark, journal.store_path)
    with cached(_validate_delivery(delivery, source)) as validated_df:
        run_concurrently(
            journal.spark,
            lambda: journal.record(_find_changes(stored_df, validated_df)),
            lambda: _quarantine_invalid(validated_df, journal),
        )
    changes = journal.changes()
    new_df = changes.select("new.*")
    affected_df = stored_df.filter(
        F.col("date").isin(*_collect_distinct_dates(changes, "old.date", "new.date"))
    )
    replace_table(
        affected_df.join(new_df, "event_id", "anti").unionByName(new_df),
        f"{journal.path}/dates",
    )
    journal.mark(_STAGED)


@job
def upsert_corrections(
    spark: SparkSession, input_path: str, store_path: str, source: str, delivery: int
) -> Report:
    """Upsert a delivery into the store by event ID, rewriting only the affected date partitions.

    Overwriting partitions is not atomic, so their new contents are staged first. Any job that finds a staged delivery
    publishes it before doing anything else, and an applied delivery is never reapplied. Reusing a delivery number
    with different rows raises an error.
    """
    log_df = read_event_log(spark, input_path)
    journal = _open_journal(log_df, "UPSERT", store_path, delivery)
    if not journal.has(_APPLIED):
        _stage_delivery(log_df, source, journal)
        _publish_delivery(journal)
    return {"changes": journal.changes().groupBy("new.state").count()}


def _aggregate_user_totals(events_df: DataFrame) -> DataFrame:
    purchases_df = with_parsed_values(events_df).filter(has_kind("purchase"))
    return purchases_df.groupBy("user_id").agg(
        count_of("purchase"), sum_amount_for_kind("purchase")
    )


def _apply_changes_to_totals(
    totals: VersionedUpsertTable, changes: DataFrame
) -> DataFrame:
    """Return updated totals for the users in `changes`, subtracting old rows and adding new ones."""
    retractions_df = _aggregate_user_totals(changes.select("old.*")).selectExpr(
        "user_id", "-purchases", "-purchase_total"
    )
    deltas_df = _aggregate_user_totals(changes.select("new.*")).union(retractions_df)
    count = F.sum("purchases")
    total = F.sum("purchase_total")
    is_precise = is_finite(total) & (
        -F.min("purchase_total") < total * _PRECISION_LOSS_FACTOR
    )
    return (
        totals.read_keys(deltas_df)
        .unionByName(deltas_df)
        .groupBy("user_id")
        .agg(
            count.alias("purchases"),
            total.alias("purchase_total"),
            ((count > 0) & ~is_precise).alias("swamped"),
        )
    )


@job
def refresh_user_totals(spark: SparkSession, store_path: str) -> Report:
    """Update each user's purchase totals with the deliveries applied since the last refresh.

    The first refresh aggregates the whole store. Later refreshes read only the changed events, but fully recompute
    any user whose total would lose precision when an extreme amount is retracted. The totals are versioned by the
    latest delivery number, so no delivery is counted twice.
    """
    totals = user_totals_table(store_path)
    applied_journals = _recover_applied_journals(spark, store_path)
    current_version = totals.latest_version(spark)
    target_version = applied_journals[-1].delivery if applied_journals else 0
    pending_journals = [
        journal
        for journal in applied_journals
        if journal.delivery > (current_version or 0)
    ]
    if current_version is None:
        totals.apply(
            target_version,
            _aggregate_user_totals(read_stored_events(spark, store_path)),
        )
    elif pending_journals:
        changes = reduce(
            lambda rows, next_rows: rows.union(next_rows),
            (journal.changes() for journal in pending_journals),
        )
        with cached(_apply_changes_to_totals(totals, changes)) as adjusted_df:
            updates_df, imprecise_users_df = adjusted_df.filter("NOT swamped").drop(
                "swamped"
            ), adjusted_df.filter("swamped").select("user_id")
            if not imprecise_users_df.isEmpty():
                updates_df = updates_df.union(
                    _aggregate_user_totals(
                        lookup_join(
                            read_stored_events(spark, store_path),
                            imprecise_users_df,
                            ["user_id"],
                            "semi",
                        )
                    )
                )
            totals.apply(
                target_version,
                updates_df.withColumn("withdrawn", F.col("purchases") == 0),
            )
    return {
        "deliveries": [journal.delivery for journal in pending_journals],
        "totals": totals.read(spark),
    }
