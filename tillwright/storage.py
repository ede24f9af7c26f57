"""Shared storage utilities: scratch directories, reliable checkpoints and basic file operations.

Paths are resolved through the Hadoop FileSystem API, so any storage that Spark can read is supported.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwright.session import is_local


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: `spark.checkpoint.dir`, or a temporary one in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwright-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint in the shared directory, so executor loss cannot change them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def input_size_bytes(df: DataFrame) -> int:
    """Return the total size of a scan's input files, using the statistics from Spark's file listing."""
    return int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def read_first_bytes(df: DataFrame, num_bytes: int) -> bytes:
    """Return the first `num_bytes` bytes of one of a scan's input files, or empty bytes if there are no files."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return b""
    decoded_path = spark._jvm.org.apache.hadoop.fs.Path(
        spark._jvm.java.net.URI(files[0])
    )
    fs, hadoop_path = _get_fs_and_path(spark, decoded_path.toString())
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def paths_overlap(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether the two paths are equal or one is nested under the other."""
    resolved = (_get_fs_and_path(spark, path) for path in (path_a, path_b))
    outer, inner = sorted(
        fs.makeQualified(path).toString().rstrip("/") + "/" for fs, path in resolved
    )
    return inner.startswith(outer)


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the entries directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_numbers(
    spark: SparkSession, directory: str, column: str
) -> list[int]:
    """Return the values N of the `<column>=N` partitions under `directory`, in ascending order."""
    prefix = f"{column}="
    return sorted(
        int(child.removeprefix(prefix))
        for child in list_child_names(spark, directory)
        if child.startswith(prefix)
    )


@contextmanager
def new_file(spark: SparkSession, path: str) -> Iterator[Callable[[bytes], None]]:
    """Create a file and yield a function that appends bytes to it. Fail if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        yield stream.write


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic on every store, so the marker can commit earlier writes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()
