"""CSV writer whose output round-trips through other tools."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.text import named

# Multiline fields make CSV hard to split, so write large exports as many moderately sized files.
RECORDS_PER_FILE = 200_000


def write_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Overwrite `path` with UTF-8 CSV files, each with a header and the given columns in order.

    Nulls and columns missing from `df` are written as empty fields. Quotes are escaped by doubling and whitespace
    is preserved, unlike Spark's defaults, which escape with backslashes and trim.
    """
    existing_cols = set(df.columns)
    string_cols = (
        named(name).cast("string") if name in existing_cols else F.lit(None)
        for name in columns
    )
    output_df = df.select(
        *(
            F.coalesce(value, F.lit("")).alias(name)
            for name, value in zip(columns, string_cols)
        )
    )
    output_df.write.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        # Quote empty values in single-column output, or the record would be a blank line, which readers skip.
        emptyValue='""' if len(columns) == 1 else "",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
