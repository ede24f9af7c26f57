"""Read text files into a DataFrame of lines with a sort key for their input order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.sources.parquet import repartition_if_small
from tillwright.storage import read_first_bytes

# Split on LF only. A preceding CR is treated as whitespace and is preserved in quarantined lines.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# The Parquet magic number, followed by the control byte that starts both a page and the footer.
_PARQUET_MAGIC = "PAR1\x15"


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a text scan of a file, directory or glob."""
    return spark.read.options(**TEXT_OPTIONS).text(path)


def is_parquet_archive(text_df: DataFrame) -> bool:
    """Return whether `scan_text_files` found a Parquet archive of raw files, based on content rather than file name."""
    return read_first_bytes(text_df, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC.encode()


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select `file_name`, `block_start` and `line` from a text scan. The query fails if any input file is Parquet."""
    file_name = F.col("_metadata.file_path")
    line = F.col("value")
    format_error = F.raise_error(
        F.concat(file_name, F.lit(" is a Parquet file, where text was expected."))
    )
    return text_df.filter(
        F.when(line.startswith(_PARQUET_MAGIC), format_error).otherwise(True)
    ).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        line.alias("line"),
    )


def file_sort_key(file_name: Column) -> Column:
    """Return the file name with delivery numbers zero-padded, so that `delivery=2` sorts before `delivery=10`."""
    padded = F.replace(file_name, F.lit("/delivery="), F.lit("/delivery=" + "0" * 10))
    fixed_width = F.regexp_replace(padded, r"(?<=/delivery=)0+(?=\d{10}/)", "")
    return F.when(file_name.contains("/delivery="), fixed_width).otherwise(file_name)


def with_input_seq(df: DataFrame) -> DataFrame:
    """Add a `seq` that orders `with_file_metadata` rows by file name and position. Call this before any shuffle.

    Each block is read from its start by a single task, so the ordering needs no extra pass, is independent of file
    splits, and is stable across task retries. An existing `seq` column is left unchanged.
    """
    if "seq" in df.columns:
        return df
    file_key = file_sort_key(F.col("file_name")).alias("file")
    row_id = F.monotonically_increasing_id().alias("row")
    return df.select(F.struct(file_key, "block_start", row_id).alias("seq"), "*").drop(
        "block_start"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` as one row per line, with `seq` (input order), `file_name` and `line`.

    `path` is a file, directory or glob, or a Parquet archive with those columns.
    """
    text_df = scan_text_files(spark, path)
    return (
        repartition_if_small(spark.read.parquet(path))
        if is_parquet_archive(text_df)
        else with_input_seq(with_file_metadata(text_df))
    )
