"""Spark session settings and the shared work folder of a job run."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, adaptive execution (runtime broadcast of a side
# whose measured size is small, coalescing of small shuffle partitions, splitting of skewed
# partitions such as the one very active user's).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a job's checkpointed copies once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (the lifetime per-user partials) lives in RocksDB off the JVM heap and is
    # checkpointed as changelogs, so it can outgrow executor memory and commits stay small.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "myolake", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a folder of its own, under the system
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="myolake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job`` under the checkpoint root.

    Only Spark writes below it, and Spark's writers create the folders on whichever file
    system the root names, so nothing is created here.
    """
    root = checkpoint_root(spark)
    return f"{root}/myolake-runs/{job}-{uuid.uuid4().hex[:12]}"
