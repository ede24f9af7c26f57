"""A keyed Parquet table that applies versioned batches of upserts and deletes exactly once."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.operators.dedupe import keep_first
from tillwright.operators.joins import lookup_join
from tillwright.sinks.parquet import replace_table
from tillwright.sources.parquet import read_partitions
from tillwright.storage import exists, list_partition_numbers, mark

_CHANGES, _SNAPSHOT = "_CHANGES", "_SNAPSHOT"


def hash_bucket(key: str, num_buckets: int = 32) -> Column:
    """Return a hash-based `VersionedUpsertTable.bucket` expression for keys with no useful ordering."""
    return F.pmod(F.xxhash64(key), num_buckets)


@dataclass(frozen=True, eq=False)
class VersionedUpsertTable:
    """Merge-on-read table: each batch writes its changes to `version=N`, and readers take the latest row per key.

    A version is committed once its marker file exists, so an interrupted batch has no effect and can be retried.
    A full snapshot is written every `snapshot_every` batches, and readers skip all older versions.

    `bucket` is an integer expression derived from a row's keys, such as its week. When set, rows are partitioned by
    bucket, and a batch reads only the buckets for its own keys. It must not change for the lifetime of the table.
    """

    path: str
    schema: str
    keys: Sequence[str]
    bucket: Column | None = None
    snapshot_every: int = 20

    def _has(self, spark: SparkSession, version: int, marker: str) -> bool:
        return exists(spark, f"{self.path}/version={version}/{marker}")

    def has_version(self, spark: SparkSession, version: int) -> bool:
        """Return whether `version` has been committed."""
        return self._has(spark, version, _CHANGES) or self._has(
            spark, version, _SNAPSHOT
        )

    def _live_versions(self, spark: SparkSession) -> list[int]:
        delta_versions = []
        for version in reversed(list_partition_numbers(spark, self.path, "version")):
            if self._has(spark, version, _SNAPSHOT):
                return [*delta_versions, version]
            if self._has(spark, version, _CHANGES):
                delta_versions.append(version)
        return delta_versions

    def latest_version(self, spark: SparkSession) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return max(self._live_versions(spark), default=None)

    def _history(
        self,
        spark: SparkSession,
        versions: list[int],
        buckets: Collection[int] | None = None,
    ) -> DataFrame:
        schema = f"{self.schema}, withdrawn boolean, version bigint, bucket bigint"
        history_df = read_partitions(
            spark, self.path, schema, [f"version={version}" for version in versions]
        )
        return (
            history_df
            if buckets is None
            else history_df.filter(F.col("bucket").isin(*buckets))
        ).drop("bucket")

    def _latest(self, history_df: DataFrame) -> DataFrame:
        return (
            keep_first(history_df, self.keys, [F.desc("version")])
            .filter("NOT withdrawn")
            .drop("version")
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the Parquet scan."""
        return self._latest(self._history(spark, self._live_versions(spark))).drop(
            "withdrawn"
        )

    def read_keys(
        self, lookup_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match `lookup_df` on `keys`, which defaults to all key columns.

        A subset of the key columns must still determine the bucket, because other buckets are pruned.
        If `lookup_df` is small, non-matching stored rows are not shuffled.
        """
        spark = lookup_df.sparkSession
        keys = keys or self.keys
        buckets = None
        versions = self._live_versions(spark)
        if versions and self.bucket is not None:
            buckets = lookup_df.agg(F.collect_set(self.bucket)).first()[0]
        history_df = lookup_join(
            self._history(spark, versions, buckets),
            lookup_df.select(*keys),
            keys,
            "semi",
        )
        return self._latest(history_df).drop("withdrawn")

    def apply(self, version: int, changes_df: DataFrame) -> None:
        """Upsert the rows of `changes_df`, deleting those whose optional `withdrawn` column is true.

        Versions must increase. An already committed version is skipped, so `changes_df` may be derived from `read`.
        """
        spark = changes_df.sparkSession
        if self.has_version(spark, version):
            return
        live_versions = self._live_versions(spark)
        if live_versions and version < max(live_versions):
            raise ValueError(
                f"Version {version} comes after version {max(live_versions)} of {self.path}."
            )
        if "withdrawn" not in changes_df.columns:
            changes_df = changes_df.withColumn("withdrawn", F.lit(False))
        is_snapshot = len(live_versions) >= self.snapshot_every
        if is_snapshot:
            versioned_df = changes_df.withColumn("version", F.lit(version))
            changes_df = self._latest(
                self._history(spark, live_versions).unionByName(versioned_df)
            )
        if self.bucket is None:
            replace_table(changes_df, f"{self.path}/version={version}")
        else:
            replace_table(
                changes_df.withColumn("bucket", self.bucket),
                f"{self.path}/version={version}",
                ["bucket"],
            )
        mark(
            spark,
            f"{self.path}/version={version}/{_SNAPSHOT if is_snapshot else _CHANGES}",
        )
