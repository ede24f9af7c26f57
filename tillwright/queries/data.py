"""Readers for the tables in a data directory, each stored as `<name>.parquet`.

- `shop_events`: an event log.
- `event_resends`: a redelivery of some days of that log, with corrections.
- `event_lines`: archived JSON-lines files.
- `reject_lines`: archived quarantine files.
- `csv_files`: archived CSV files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwright.operators.dedupe import clean_events
from tillwright.session import configure
from tillwright.sources.lines import read_lines
from tillwright.sources.parquet import read_event_log


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table. Also applies the session defaults, since every query calls this first."""
    configure(spark)
    return f"{data_dir}/{name}.parquet"


def shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_log(spark, table_path(spark, data_dir, "shop_events"))


def clean_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_events(shop_events(spark, data_dir))


def event_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_log(spark, table_path(spark, data_dir, "event_resends"))


def event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(spark, data_dir, "event_lines"))
