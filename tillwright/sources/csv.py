"""Read CSV files into string columns, resolving each file's columns from its own header.

Files of any size, compressed or not, are read as lines and grouped into chunks. Each chunk's quote state is computed
for both possible start states: inside or outside a quoted field. That metadata alone determines the record boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.functions import csv_text
from tillwright.operators.projection import with_column_no_pushdown
from tillwright.sources.lines import (
    is_parquet_archive,
    with_file_metadata,
    scan_text_files,
)
from tillwright.storage import checkpoint

CHUNK_LINES = 8192

# A record must fit in a single task. Exceeding this limit indicates an unclosed quote and fails the read.
MAX_RECORD_BYTES = 256 * 2**20

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CHUNK_KEYS = ["file_id", "block_start", "chunk_no"]


def _parse_header(header: Column) -> Column:
    return F.transform(csv_text.split_fields(header), csv_text.unquoted)


def _strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _split_records(df: DataFrame) -> DataFrame:
    return with_column_no_pushdown(
        df, "records", csv_text.split_records(F.col("csv_text"))
    ).drop("csv_text")


def _collect_header_names(splits: DataFrame) -> list[str]:
    names = (
        splits.select("header")
        .distinct()
        .select(F.posexplode(_parse_header(F.col("header"))).alias("place", "name"))
    )
    min_positions = names.groupBy("name").agg(F.min("place").alias("place"))
    return [row.name for row in min_positions.orderBy("place", "name").collect()]


def _select_fields(splits: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Explode each split's `records` into rows, skipping the header. `before` counts the file's preceding records."""
    columns = _collect_header_names(splits) if columns is None else columns
    positions = F.array(
        *(
            (F.array_position(_parse_header(F.col("header")), name) - 1).cast("int")
            for name in columns
        )
    )
    records = (
        splits.select("file_id", "records", positions.alias("places"), "before")
        .select(
            "file_id",
            "places",
            "before",
            F.posexplode("records").alias("offset", "record"),
        )
        .withColumn("record_no", F.col("before") + F.col("offset"))
    )
    fields = with_column_no_pushdown(
        records.filter("record_no > 0"),
        "fields",
        csv_text.split_fields(F.col("record")),
    )
    values = (
        csv_text.unquoted(F.get("fields", F.col("places")[i])).alias(name)
        for i, name in enumerate(columns)
    )
    return fields.select("file_id", "record_no", *values)


def parse_csv(files: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse `files` (`file_id`, `csv_text`) into rows of `file_id`, `record_no` (1-based) and the requested columns.

    Empty fields are ''. Fields missing from the header or from a short record are null. Extra fields are dropped.
    `columns` defaults to the union of all header names.
    """
    terminator = F.when(F.col("csv_text").endswith("\n"), "").otherwise("\n")
    normalized = files.select(
        "file_id", F.concat(_strip_bom(F.col("csv_text")), terminator).alias("csv_text")
    )
    return _select_fields(
        _split_records(normalized).selectExpr(
            "*", "get(records, 0) AS header", "0L AS before"
        ),
        columns,
    )


def _chunk_lines(text: DataFrame) -> DataFrame:
    """Group lines into chunks of up to `CHUNK_LINES` and compute the ending quote state for each start state."""
    lines = (
        with_file_metadata(text)
        .withColumnRenamed("file_name", "file_id")
        .withColumn("no", F.monotonically_increasing_id())
    )
    joined_lines = F.array_join(
        F.sort_array(F.collect_list(F.struct("no", "line")))["line"], "\n"
    )
    chunks = lines.groupBy(
        "file_id", "block_start", F.expr(f"no div {CHUNK_LINES}").alias("chunk_no")
    ).agg(F.concat(joined_lines, F.lit("\n")).alias("text"))
    chunk_text = F.col("text")
    opens_quote_without_bom = csv_text.ends_in_quotes(_strip_bom(chunk_text), False)
    return chunks.select(
        "*",
        csv_text.ends_in_quotes(chunk_text, False).alias("opens"),
        F.when(chunk_text.startswith(_BYTE_ORDER_MARK), opens_quote_without_bom).alias(
            "if_first"
        ),
        csv_text.ends_in_quotes(chunk_text, True).alias("stays_open"),
        csv_text.open_record_length(chunk_text).alias("rest_of_record"),
        F.octet_length(chunk_text).alias("bytes"),
    )


def _find_split_points(chunks: DataFrame) -> DataFrame:
    """Return the split each chunk continues (`piece`) and the offset where the next split starts (`cut`).

    The text is dropped first, so the window functions only process chunk metadata.
    """
    file_window = Window.partitionBy("file_id").orderBy(*_CHUNK_KEYS)
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens_quote, stays_open, in_quotes, cut_offset = map(
        F.col, ("opens", "stays_open", "inside", "cut")
    )
    # A chunk preserves the quote state, toggles it, or resets it to a fixed value. The current state is therefore
    # the value at the last reset, toggled once for each toggling chunk since then.
    toggle_count = F.col("flips")
    last_reset = F.last(
        F.when(opens_quote == stays_open, opens_quote.cast("int") + toggle_count),
        ignorenulls=True,
    ).over(preceding)
    unsplit_bytes = F.sum(F.when(cut_offset.isNull(), F.col("bytes"))).over(
        Window.partitionBy("file_id", "piece")
    )
    size_error = F.raise_error(
        F.format_string(
            f"A quote in %s is open for over {MAX_RECORD_BYTES} bytes.", "file_id"
        )
    )
    return (
        chunks.drop("text")
        .withColumn(
            "opens",
            F.coalesce(
                F.when(F.row_number().over(file_window) == 1, F.col("if_first")),
                opens_quote,
            ),
        )
        .withColumn("flips", F.count_if(opens_quote & ~stays_open).over(preceding))
        .withColumn(
            "inside", (F.coalesce(last_reset, F.lit(0)) + toggle_count) % 2 == 1
        )
        .withColumn("cut", F.when(in_quotes, F.col("rest_of_record")).otherwise(0))
        .withColumn("piece", F.count(cut_offset).over(preceding))
        .withColumn(
            "cut",
            F.when(unsplit_bytes > MAX_RECORD_BYTES, size_error).otherwise(
                F.coalesce(cut_offset, "bytes")
            ),
        )
        .select(*_CHUNK_KEYS, "piece", "cut")
    )


def split_on_record_boundaries(text: DataFrame) -> DataFrame:
    """Divide each file of a text scan into numbered, roughly chunk-sized `csv_text` splits of complete records."""
    chunks = checkpoint(_chunk_lines(text))
    split_expr = "stack(2, piece, left(text, cut), piece + 1, substr(text, cut + 1)) AS (piece, text)"
    joined_text = F.array_join(
        F.sort_array(F.collect_list(F.struct(*_CHUNK_KEYS, "text")))["text"], ""
    )
    grouped = (
        chunks.join(_find_split_points(chunks), _CHUNK_KEYS)
        .selectExpr(*_CHUNK_KEYS, split_expr)
        .groupBy("file_id", "piece")
    )
    split_text = F.col("csv_text")
    return grouped.agg(joined_text.alias("csv_text")).withColumn(
        "csv_text",
        F.when(F.col("piece") == 1, _strip_bom(split_text)).otherwise(split_text),
    )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read UTF-8 CSV files with the semantics of `parse_csv`. Sort by `file_id`, `record_no` to get the input order.

    `path` is a file, directory or glob (file paths become `file_id`), or a Parquet archive with one row per file.
    """
    text = scan_text_files(spark, path)
    if is_parquet_archive(text):
        return parse_csv(spark.read.parquet(path), columns)
    splits = checkpoint(_split_records(split_on_record_boundaries(text)))
    running_window = Window.partitionBy("file_id").orderBy("piece")
    record_count = F.col("count")
    split_metadata = splits.selectExpr(
        "file_id", "piece", "size(records) AS count", "get(records, 0) AS first"
    ).select(
        "file_id",
        "piece",
        F.first("first", ignorenulls=True).over(running_window).alias("header"),
        (F.sum(record_count).over(running_window) - record_count).alias("before"),
    )
    return _select_fields(splits.join(split_metadata, ["file_id", "piece"]), columns)
