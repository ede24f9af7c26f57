"""Track every version of each event with its validity period (SCD Type 2), so past reports can be reproduced.

A history is append-only: `versions/delivery=N/` holds the versions created by one delivery and becomes visible once
its commit marker exists. `valid_to` is derived from the next version rather than stored. Rejected rows go to
`quarantine/delivery=N/`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.actions import cached, run_concurrently
from tillwright.jobs import Report, job
from tillwright.operators.changes import fingerprint
from tillwright.operators.dedupe import clean_events, keep_first
from tillwright.operators.joins import lookup_join
from tillwright.operators.ordered import with_previous, with_running_sum
from tillwright.operators.validation import is_valid, ledger_rules, with_error_code
from tillwright.sinks.parquet import replace_table
from tillwright.sinks.quarantine import to_json_line, replace_lines
from tillwright.sources.parquet import read_event_log, read_partitions
from tillwright.storage import list_child_names, list_partition_numbers, mark

_VERSION_SCHEMA = (
    "event_id string, version bigint, user_id string, kind string, amount double, "
    "event_time timestamp, valid_from timestamp"
)
_TRACKED_COLUMNS = ("user_id", "kind", "amount", "event_time")
_EVENT_SELECT_EXPRS = (
    "user_id",
    "kind",
    "amount_value AS amount",
    "instant AS event_time",
    "received_at AS valid_from",
)

# Prefix of the commit marker's name. The suffix is the fingerprint of the delivery's rows.
_APPLIED = "_APPLIED-"


def _read_applied_fingerprints(
    spark: SparkSession, history_path: str
) -> dict[int, str]:
    """Map each committed delivery number to its fingerprint. Delivery 0 is the initial load."""
    return {
        number: name.removeprefix(_APPLIED)
        for number in list_partition_numbers(
            spark, f"{history_path}/versions", "delivery"
        )
        for name in list_child_names(
            spark, f"{history_path}/versions/delivery={number}"
        )
        if name.startswith(_APPLIED)
    }


def _read_versions(spark: SparkSession, history_path: str) -> DataFrame:
    partitions = [
        f"delivery={number}"
        for number in _read_applied_fingerprints(spark, history_path)
    ]
    if not partitions:
        raise ValueError(f"There is no history at {history_path}.")
    return read_partitions(
        spark, f"{history_path}/versions", _VERSION_SCHEMA, partitions
    )


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    """Return one row per event version. `valid_to` is the next version's `valid_from`, or null for the latest."""
    versions_df = _read_versions(spark, history_path)
    valid_to_df = versions_df.filter("version > 1").selectExpr(
        "event_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions_df.join(valid_to_df, ["event_id", "version"], "left")


@job
def start_history(spark: SparkSession, input_path: str, history_path: str) -> None:
    """Initialize a history with the clean events of an event log, each as version 1."""
    if _read_applied_fingerprints(spark, history_path):
        raise FileExistsError(f"The history {history_path} is already in use.")
    events_df = clean_events(read_event_log(spark, input_path))
    replace_table(
        events_df.selectExpr("event_id", "1L AS version", *_EVENT_SELECT_EXPRS),
        f"{history_path}/versions/delivery=0",
    )
    mark(spark, f"{history_path}/versions/delivery=0/{_APPLIED}start")


def _build_new_versions(valid_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the rows that differ from the previous row of their event ID, numbered after its latest version.

    The input may be skewed by hot event IDs.
    """
    existing_df = lookup_join(
        versions_df, valid_df.select("event_id").distinct(), ["event_id"], "semi"
    )
    # The latest stored version has a null seq, so it sorts first and its version number seeds the running sum.
    combined_df = valid_df.unionByName(
        keep_first(existing_df, order=[F.desc("version")]), allowMissingColumns=True
    )
    lagged_df = with_previous(
        combined_df, ["event_id"], ["seq"], F.struct(*_TRACKED_COLUMNS), "before"
    )
    changed_df = lagged_df.filter(
        ~F.struct(*_TRACKED_COLUMNS).eqNullSafe(F.col("before"))
    ).drop("before")
    numbered_df = with_running_sum(
        changed_df, ["event_id"], ["seq"], F.coalesce("version", F.lit(1)), "number"
    )
    return numbered_df.filter("seq IS NOT NULL").selectExpr(
        "event_id", "number AS version", *_TRACKED_COLUMNS, "valid_from"
    )


def apply_delivery(log_df: DataFrame, history_path: str) -> Report:
    """Add a version for each valid row of `log_df`, in `seq` order, that changes the user, kind, amount or event time.

    Deliveries are identified by a fingerprint of their rows, so reapplying one is a no-op, even after later ones.
    """
    spark = log_df.sparkSession
    versions_df = _read_versions(spark, history_path)
    applied_fingerprints = _read_applied_fingerprints(spark, history_path)
    log_fingerprint = fingerprint(log_df)
    if matching_deliveries := [
        number
        for number, applied_fingerprint in applied_fingerprints.items()
        if applied_fingerprint == log_fingerprint
    ]:
        return {"delivery": matching_deliveries[0], "already_applied": True}
    delivery = max(applied_fingerprints) + 1
    line = F.when(~is_valid(), to_json_line(*log_df.columns, "error_code"))
    validated_df = with_error_code(log_df, ledger_rules()).withColumn("line", line)
    with cached(
        validated_df.selectExpr("event_id", "seq", *_EVENT_SELECT_EXPRS, "line")
    ) as events_df:
        valid_df = events_df.filter("line IS NULL").drop("line")
        partition_path = f"{history_path}/versions/delivery={delivery}"
        run_concurrently(
            spark,
            lambda: replace_table(
                _build_new_versions(valid_df, versions_df), partition_path
            ),
            lambda: replace_lines(
                events_df.filter("line IS NOT NULL"),
                f"{history_path}/quarantine/delivery={delivery}",
            ),
        )
    mark(spark, f"{partition_path}/{_APPLIED}{log_fingerprint}")
    return {"delivery": delivery, "already_applied": False}


@job
def extend_history(spark: SparkSession, input_path: str, history_path: str) -> Report:
    """Apply an event log to a history as its next delivery. Formatting-only changes do not create a version."""
    return apply_delivery(read_event_log(spark, input_path), history_path)


@job
def versions_in_force(
    spark: SparkSession, history_path: str, moment: datetime
) -> Report:
    """Return a point-in-time snapshot: the highest version of each event received at or before `moment`."""
    as_of_df = _read_versions(spark, history_path).filter(F.col("valid_from") <= moment)
    return {"events": keep_first(as_of_df, order=[F.desc("version")])}
