"""Default Spark configuration for the jobs. Cluster and caller settings always take precedence."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Can be set on a running session. These affect performance only, never query results or written data.
SQL_DEFAULTS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Event rows compress very well, so even a small shuffle partition can mean heavy parsing or many output partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Python workers use memory outside the JVM heap and hold several copies of each batch of long strings.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Streaming state retains every event ID, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Additional defaults for local mode.
LOCAL_DEFAULTS = {
    # Split files across cores even when they are only a few megabytes.
    "spark.sql.files.openCostInBytes": "512k",
    # On a local filesystem, the default manager spawns several processes for each streaming checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
PARQUET_TIMESTAMP_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Applied only to sessions created by this library.
STARTUP_DEFAULTS = {
    **PARQUET_TIMESTAMP_CONF,
    "spark.app.name": "tillwright",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loops and micro-batches rerun the same plans, so cache generated code to avoid recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the call site of every column operation makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def configure(spark: SparkSession) -> SparkSession:
    """Apply `SQL_DEFAULTS` to an existing session without overriding explicit settings."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        defaults |= LOCAL_DEFAULTS | {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. `settings` override both the defaults and the `spark-submit` configuration."""
    overrides = list((settings or {}).items())
    # Settings from `spark-submit` and `spark-defaults.conf` are visible only after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in STARTUP_DEFAULTS.items():
        conf.setIfMissing(key, value)
    return configure(SparkSession.builder.config(conf=conf).getOrCreate())
