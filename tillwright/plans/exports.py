"""Convert feeds to other formats without validating them.

The Parquet exports infer their schema from the data. With `strict`, a malformed line fails the job before anything
is written.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillwright.actions import cached, run_concurrently
from tillwright.events import EVENT_LOG_SCHEMA, FIELDS, UNKNOWN_DATE
from tillwright.functions.calendar import HOUR, local_date, period_index
from tillwright.functions.records import EXTRA_COLUMN, MALFORMED_COLUMN
from tillwright.jobs import Report, job
from tillwright.literals import create_literal_df
from tillwright.operators.cleaning import coerced_fields
from tillwright.operators.dedupe import keep_first, find_duplicate_keys
from tillwright.operators.event_time import date_hour_columns
from tillwright.operators.joins import lookup_join
from tillwright.operators.profiling import profile
from tillwright.operators.values import get_number_or_default, with_parsed_values
from tillwright.sinks.csv import write_csv
from tillwright.sinks.jsonl import append_delivery, write_jsonl
from tillwright.sinks.parquet import replace_partitions, replace_table
from tillwright.sinks.quarantine import replace_lines
from tillwright.sources.inference import (
    KEYS_SCHEMA,
    InferredSchema,
    find_schema,
    to_inferred_table,
)
from tillwright.sources.jsonl import (
    extra_column_if_present,
    find_malformed_lines,
    parse_matching_records,
    parse_lines,
    parse_whole_lines,
    select_records_with_keys,
    get_text_field,
    unpack_extra,
)
from tillwright.sources.lines import read_lines
from tillwright.sources.parquet import read_event_log, read_table
from tillwright.storage import checkpoint

JSONL_SCHEMA = "seq bigint, event_id string, user_id string, event string, amount string, ts string"
DATED_LOG_SCHEMA = f"{EVENT_LOG_SCHEMA}, event_date string, date string"

# Base schemas of these two tables. Extra keys in the input are stored in additional columns.
DAILY_EXPORT_SCHEMA = "date string, event_date string, event_id string, user_id string, event string, amount string, ts string"
CLEANED_SCHEMA = "event_id string, user_id string, event string, amount double, ts timestamp, event_date string, event_hour string"


def _wall_clock_date_columns() -> list[Column]:
    """Return the wall-clock `event_date` and the `date` partition column for `with_parsed_values` output."""
    event_date = local_date(F.col("wall_clock"), "UTC").cast("string")
    return [
        event_date.alias("event_date"),
        F.coalesce(event_date, F.lit(UNKNOWN_DATE)).alias("date"),
    ]


def _parse_once(parsed_df: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Select each record's `columns` and extra keys, plus the raw `line` of malformed rows, in one DataFrame."""
    line = F.when(F.col(MALFORMED_COLUMN), F.col("line")).alias("line")
    return with_parsed_values(parsed_df).select(
        "seq", *columns, *extra_column_if_present(parsed_df), line
    )


def _well_formed_records(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter(F.col("line").isNull()).drop("line")


def _write_malformed_lines(
    parsed_df: DataFrame, schema: InferredSchema, output_path: str
) -> None:
    if schema.malformed:
        replace_lines(
            parsed_df.filter(F.col("line").isNotNull()), f"{output_path}/malformed"
        )


@job
def daily_export(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool = False,
    keys_as_map: bool = False,
) -> Report:
    """Write the first occurrence of each event with its raw values, partitioned by wall-clock date.

    Only the `events/` partitions present in the input are overwritten. Records without a parseable date go to
    `date=unknown`. Extra keys are stored as strings, so partitions stay compatible across runs even if a key changes
    type. Each extra key gets its own column; read with `mergeSchema` if only some partitions have it. With
    `keys_as_map`, they are stored in the single map column `extra` instead.
    """
    lines = read_lines(spark, input_path)
    schema = find_schema(lines, strict)
    raw_df = (
        parse_whole_lines(lines)
        if keys_as_map
        else parse_lines(lines, dict.fromkeys(schema.types, StringType()))
    )
    with cached(
        _parse_once(raw_df, [*FIELDS, *_wall_clock_date_columns()])
    ) as parsed_df:
        deduped_df = keep_first(_well_formed_records(parsed_df)).drop("seq")
        output_df = (
            deduped_df.withColumnRenamed(EXTRA_COLUMN, "extra")
            if keys_as_map
            else unpack_extra(deduped_df)
        )
        replace_partitions(output_df, f"{output_path}/events", ["date"])
        _write_malformed_lines(parsed_df, schema, output_path)
    return {"columns": schema.type_names, "malformed": schema.malformed}


@job
def clean_and_profile(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Coerce field types, report nulls and duplicates, and overwrite `events/` with each event's first occurrence.

    Nulls are counted after coercion and before deduplication. All rows with a duplicated ID are written to
    `duplicates/`. `event_date` and `event_hour` are derived from each event's wall-clock time.
    """
    lines = read_lines(spark, input_path)
    schema = find_schema(lines, strict)
    coerced_columns = coerced_fields()
    field_columns = [
        coerced_columns.get(name, F.col(name)).alias(name) for name in FIELDS
    ]
    time_columns = date_hour_columns(period_index(F.col("wall_clock"), HOUR))
    with cached(
        _parse_once(parse_lines(lines, schema.types), [*field_columns, *time_columns])
    ) as parsed_df:
        records_df = _well_formed_records(parsed_df)
        column_stats = profile(unpack_extra(records_df.drop("seq"))).collect()
        duplicates_df = lookup_join(
            records_df.select("seq", *FIELDS),
            find_duplicate_keys(records_df),
            ["event_id"],
            "semi",
        )
        run_concurrently(
            spark,
            lambda: replace_table(
                unpack_extra(keep_first(records_df).drop("seq")),
                f"{output_path}/events",
            ),
            lambda: replace_table(duplicates_df, f"{output_path}/duplicates"),
            lambda: _write_malformed_lines(parsed_df, schema, output_path),
        )
    return {
        "total": column_stats[0].total_rows,
        "malformed": schema.malformed,
        "types_before": schema.type_names,
        "types_after": {stats.column_name: stats.column_type for stats in column_stats},
        "nulls": {stats.column_name: stats.nulls for stats in column_stats},
        "duplicates": read_table(
            spark, f"{output_path}/duplicates", duplicates_df.schema
        ),
    }


@job
def jsonl_to_parquet(
    spark: SparkSession, input_path: str, output_path: str, strict: bool = False
) -> Report:
    """Overwrite `events/` with all records, including duplicates, using one column per JSON key.

    A key with mixed JSON types is stored as a string, so no value is lost. No table is written if the feed has no
    keys.
    """
    lines = read_lines(spark, input_path)
    schema = find_schema(lines, strict)
    if schema.types:
        replace_table(to_inferred_table(lines, schema), f"{output_path}/events")
    keys_df = create_literal_df(spark, schema.keys, KEYS_SCHEMA)
    return {
        "columns": schema.type_names,
        "keys": keys_df,
        "malformed": find_malformed_lines(lines),
    }


@job
def export_csv(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    columns: list[str],
    strict: bool = False,
) -> Report:
    """Overwrite the output with the selected keys of all records as CSV. Missing and null values are left empty."""
    lines = read_lines(spark, input_path)
    write_csv(select_records_with_keys(lines, columns, strict), output_path, columns)
    return {"malformed": find_malformed_lines(lines)}


@job
def extract_records(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    where: str | Column,
    keys: list[str],
    strict: bool = False,
) -> Report:
    """Overwrite the output with the complete records that match `where`, in input order.

    The condition may reference any key. The report lists each match's `seq` and the selected `keys` as strings,
    except for `amount`, which is numeric. In the report, a key that collides case-insensitively with another column
    name gets a suffix.
    """
    lines = read_lines(spark, input_path)
    records_df = parse_matching_records(lines, keys, where, strict)
    selected_fields = (
        (
            get_number_or_default(key)
            if key == "amount"
            else get_text_field(records_df, key)
        )
        for key in keys
    )
    selected_fields = F.struct(
        *(value.alias(key) for key, value in zip(keys, selected_fields))
    )
    matches_df = checkpoint(
        records_df.select("seq", "line", selected_fields.alias(EXTRA_COLUMN))
    )
    matches_df.orderBy("seq").select("line").write.mode("overwrite").text(output_path)
    return {
        "matches": unpack_extra(matches_df.drop("line")),
        "malformed": find_malformed_lines(lines),
    }


@job
def export_jsonl(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Overwrite the output with the rows of an event log as JSON Lines."""
    write_jsonl(read_event_log(spark, input_path).select("seq", *FIELDS), output_path)


@job
def append_jsonl(
    spark: SparkSession, input_path: str, output_path: str, delivery: int | None = None
) -> Report:
    """Append an event log to a JSON Lines dataset in `seq` order, as one delivery (the next one by default)."""
    sorted_df = read_event_log(spark, input_path).select("seq", *FIELDS).orderBy("seq")
    return {"delivery": append_delivery(sorted_df, output_path, delivery)}


@job
def store_log_by_date(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write all rows of an event log partitioned by wall-clock date, so each day can be read on its own."""
    log_df = read_event_log(spark, input_path)
    replace_partitions(
        with_parsed_values(log_df).select(*log_df.columns, *_wall_clock_date_columns()),
        output_path,
        ["date"],
    )
