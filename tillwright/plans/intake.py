"""Shared ingestion steps for the load jobs: parse, deduplicate, validate, count, and quarantine bad lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwright.events import FIELDS
from tillwright.functions.records import EXTRA_COLUMN, MALFORMED_COLUMN
from tillwright.functions.timestamps import extract_valid_date
from tillwright.jobs import Report
from tillwright.operators.dedupe import keep_first_with_count
from tillwright.operators.validation import MALFORMED_CODE, is_valid, with_error_code
from tillwright.sinks.quarantine import replace_lines
from tillwright.sources.jsonl import MalformedInputError

# Base schema for all loaded event tables. Keys other than the event fields go into the `extra` map, so the table
# schema stays stable when those keys are added, removed or change type.
LOADED_SCHEMA = "event_id string, user_id string, event string, amount double, ts string, extra map<string, string>"


def loaded_fields() -> list[Column]:
    """Return the event columns to store for a validated row, with `amount` replaced by its parsed value."""
    return [
        F.col("amount_value" if name == "amount" else name).alias(name)
        for name in FIELDS
    ]


def loaded_columns() -> list[Column]:
    """Return the columns that project validated `parse_whole_lines` output to `LOADED_SCHEMA`."""
    return [*loaded_fields(), F.col(EXTRA_COLUMN).alias("extra")]


def dated_columns() -> list[Column]:
    """Return `loaded_columns` plus a `date` column taken from the timestamp without time zone conversion."""
    return [*loaded_columns(), extract_valid_date(F.col("ts")).alias("date")]


def line_if_invalid() -> Column:
    """Return the raw line only for invalid rows, which need it for quarantine, to keep the cache small."""
    return F.when(~is_valid(), F.col("line")).alias("line")


def validate_lines(parsed_df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Add an `error_code` to every parsed line, including malformed ones.

    The result also contains the requested `columns` (which may reference those added by `with_parsed_values`), the
    number of `copies` each row represents, and the raw `line` for invalid rows. It is intended to be cached and
    written to multiple sinks.
    """
    return with_error_code(parsed_df).select(
        *columns, "error_code", line_if_invalid(), F.lit(1).alias("copies")
    )


def deduplicate_by_event_id(validated_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest `seq` per `event_id`, recording the number of occurrences in `copies`."""
    # Malformed lines have no id, so give each a unique key to avoid treating them as duplicates of each other.
    keyed_df = validated_df.drop("copies").withColumn(
        "_apart", F.when(F.col("error_code") == MALFORMED_CODE, F.col("seq"))
    )
    return keep_first_with_count(keyed_df, ["event_id", "_apart"]).drop("seq", "_apart")


def validate_and_deduplicate(
    parsed_df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Run `validate_lines` and deduplicate by `event_id`, which must be included in `columns`.

    The first occurrence is kept even if it is invalid. Validation runs first only to avoid shuffling the raw text of
    valid lines.
    """
    return deduplicate_by_event_id(validate_lines(parsed_df, [*columns, "seq"]))


def select_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows without the validation metadata columns."""
    return validated_df.filter(is_valid()).drop("error_code", "copies", "line")


def select_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed a validation rule, excluding malformed lines."""
    return validated_df.filter(F.col("error_code") != MALFORMED_CODE)


def count_outcomes(validated_df: DataFrame, strict: bool = False) -> Report:
    """Count rows by validation outcome. Call before writing so that `strict` mode fails without producing output."""
    by_code = (
        validated_df.groupBy("error_code")
        .agg(F.count("*").alias("kept"), F.sum("copies").alias("copies"))
        .collect()
    )
    errors = {row.error_code: row.kept for row in by_code}
    valid = errors.pop(None, 0)
    malformed = errors.pop(MALFORMED_CODE, 0)
    if strict and malformed:
        raise MalformedInputError(malformed)
    return {
        "total": sum(row.copies for row in by_code) - malformed,
        "deduped": valid + sum(errors.values()),
        "valid": valid,
        "invalid": sum(errors.values()),
        "malformed": malformed,
        "errors": dict(sorted(errors.items())),
    }


def write_malformed_lines(
    validated_df: DataFrame, counts: Report, output_path: str
) -> None:
    """Overwrite `malformed/` with this run's malformed lines, if there are any."""
    if counts["malformed"]:
        replace_lines(
            validated_df.filter(F.col("error_code") == MALFORMED_CODE),
            f"{output_path}/malformed",
        )
