"""A table that changes by whole new versions, never by overwriting the version being read.

Each attempt to write a version is a Parquet folder of its own; a small log ``<root>/_versions`` records the
committed ones. A reader takes the greatest committed version, so a run that fails part-way
leaves all committed versions readable, and so does a failed rerun of the newest one.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_LOG_SCHEMA = "version bigint, path string"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def versions(self) -> DataFrame:
        """(version, path) of every committed version."""
        log = self._log()
        log = self.spark.createDataFrame([], _LOG_SCHEMA) if log is None else log
        return log.groupBy("version").agg(F.max("path").alias("path"))

    def latest(self, before: int | None = None) -> tuple[int, str] | None:
        """(version, path) of the greatest committed version, optionally below ``before``."""
        log = self._log()
        if log is None:
            return None
        if before is not None:
            log = log.where(F.col("version") < before)
        row = log.agg(F.max_by("path", "version").alias("path"), F.max("version").alias("version")).collect()[0]
        if row["version"] is None:
            return None
        return int(row["version"]), row["path"]

    def read(self, schema: StructType, before: int | None = None) -> DataFrame | None:
        found = self.latest(before)
        if found is None:
            return None
        return self.spark.read.schema(schema).parquet(found[1])

    def next_version(self) -> int:
        found = self.latest()
        return 0 if found is None else found[0] + 1

    def write(self, df: DataFrame, version: int) -> str:
        """Write ``df`` as version ``version`` and commit it to the log.

        Every attempt has a folder of its own, so a replay that fails leaves the committed one whole.
        """
        path = f"{self.root}/v={version:012d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        self.spark.createDataFrame([(version, path)], _LOG_SCHEMA).write.mode("append").parquet(self.log_path)
        return path


class IncrementalTable:
    """A table kept as a compacted snapshot plus a log of per-batch increments.

    ``append(df, batch_id)`` writes only the batch's increment (``<root>/log/batch=<id>``,
    overwritten on replay, so a replayed batch changes nothing). Every ``compact_every`` batches
    the increments are folded into a new snapshot version. A reader merges the newest snapshot
    with the increments after it. ``merge(base, increments)`` must give the table from a base
    and later increments, and must be idempotent for a repeated increment.
    Cost per batch is the batch's size, not the table's.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, merge, compact_every: int = 10):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.merge = merge
        self.compact_every = compact_every
        self.snapshots = VersionedTable(spark, f"{self.root}/snapshot")

    @property
    def log_root(self) -> str:
        return f"{self.root}/log"

    def _increments(self, after: int, upto: int | None) -> DataFrame | None:
        with_batch = StructType(self.schema.fields + [StructField("batch", LongType(), True)])
        try:
            log = self.spark.read.schema(with_batch).parquet(self.log_root)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        log = log.where(F.col("batch") > after)
        if upto is not None:
            log = log.where(F.col("batch") <= upto)
        return log.drop("batch")

    def _state(self, upto: int | None, snapshot_before: int | None, restrict=None) -> DataFrame:
        found = self.snapshots.latest(snapshot_before)
        if found is None:
            base, version = self.spark.createDataFrame([], self.schema), -1
        else:
            base, version = self.spark.read.schema(self.schema).parquet(found[1]), found[0]
        increments = self._increments(version, upto)
        if restrict is not None:
            base = restrict(base)
            increments = None if increments is None else restrict(increments)
        return base if increments is None else self.merge(base, increments)

    def read(self, restrict: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """The table now. ``restrict`` narrows the snapshot and the increments before they are
        merged; it must keep or drop whole keys, so that the merge of each kept key is unchanged."""
        return self._state(None, None, restrict)

    def append(self, increment: DataFrame, batch_id: int) -> None:
        increment.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.log_root}/batch={batch_id}"
        )
        if (batch_id + 1) % self.compact_every == 0:
            compacted = self._state(batch_id, batch_id)
            self.snapshots.write(compacted, batch_id)
