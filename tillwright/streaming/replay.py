"""Replay an archived table through a streaming job, to backfill its output or bootstrap its state before go-live.

The table is split by `seq` into chunks (deliveries) of roughly equal size. Each chunk is written to the job's input
directory, and the job then runs until it has caught up. Because the job is stopped and restarted between chunks, it
never reads a partially written one.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_by_seq(df: DataFrame, max_chunks: int) -> Iterator[DataFrame]:
    """Yield up to `max_chunks` chunks of roughly equal size, covering consecutive `seq` ranges."""
    seq = F.col("seq")
    probabilities = [i / max_chunks for i in range(1, max_chunks + 1)]
    (quantiles,) = df.agg(F.percentile_approx(seq, probabilities, 100)).first()
    split_points = sorted(set((quantiles or [])[:-1]))
    for lower_bound, upper_bound in pairwise([None, *split_points, None]):
        chunk_df = df if lower_bound is None else df.filter(seq > lower_bound)
        yield chunk_df if upper_bound is None else chunk_df.filter(seq <= upper_bound)


def replay_events(
    log: DataFrame, input_path: str, run_job: Callable[[], None], deliveries: int
) -> None:
    """Replay an event log as Parquet files, running the job after each chunk."""
    for chunk_index, chunk_df in enumerate(split_by_seq(log, deliveries)):
        chunk_df.write.parquet(f"{input_path}/delivery-{chunk_index:06}")
        run_job()


def replay_lines(
    lines: DataFrame, input_path: str, run_job: Callable[[], None], deliveries: int
) -> None:
    """Replay archived lines as text files, with both file names and lines in `seq` order."""
    for chunk_index, chunk_df in enumerate(split_by_seq(lines, deliveries)):
        chunk_df.orderBy("seq").select("line").write.text(
            f"{input_path}/delivery-{chunk_index:06}"
        )
        run_job()
