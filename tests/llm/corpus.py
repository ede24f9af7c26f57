"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that collide with the operators' temporary columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "text_hash",
    "_key_0",
    "_FOUND_0",
    "data",
    "start",
    "hash",
    "place",
    "count",
    "node",
    "host",
    "a.b",
    "a `b`",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def create_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def added(df: DataFrame, column_name: str, sort_key: str = "doc_id") -> list:
    """Return a column's values ordered by `sort_key`, asserting that any conflicting columns present are unchanged."""
    rows = sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[sort_key] is None, row[sort_key])
    )
    assert all(
        row.get(column, "mine") == "mine"
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
    )
    return [row[column_name] for row in rows]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te vi wo zu",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def read_parquet_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def run_sql(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
        return conn.sql(sql).fetchall()
