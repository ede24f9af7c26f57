"""UTF-8 JSON Lines writers that preserve null fields and leave non-ASCII text unescaped."""

from pyspark.sql import DataFrame

from tillwright.storage import list_partition_numbers


def write_jsonl(df: DataFrame, path: str, append: bool = False) -> None:
    """Write one JSON object per row, overwriting the dataset unless `append` is set."""
    df.write.json(
        path, mode="append" if append else "overwrite", ignoreNullFields=False
    )


def append_delivery(df: DataFrame, path: str, delivery: int | None = None) -> int:
    """Append `df` to a dataset as its next delivery and return the delivery number.

    Part files do not record write order, so each delivery goes to its own `delivery=N` partition, which reads back
    as a column. Earlier files are not modified. Retrying with the same number overwrites the previous attempt.
    """
    if delivery is None:
        delivery = (
            max(list_partition_numbers(df.sparkSession, path, "delivery"), default=0)
            + 1
        )
    write_jsonl(df, f"{path}/delivery={delivery}")
    return delivery
