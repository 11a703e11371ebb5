"""Streaming per-user signal summary, backfilled from history and maintained as telemetry arrives.

The stream keeps mergeable (user, muscle) partials — counts, sums and maxima — as Structured
Streaming state (``groupBy`` without a watermark, kept for ever, as the summary is lifetime).
Each micro-batch emits the partials it changed (update mode, so each row is the key's cumulative
state) and appends them as its increment of an ``IncrementalTable``; the newest emitted row per
key wins, so a replayed batch changes nothing, and a batch costs its own size. The summary is finished when read: partials are rolled up per user
and joined to the live customer dimension as it stands then, so a signal that arrived before its
customer counts once the customer exists, and a customer deleted later drops out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from myolake.operators import telemetry as tel
from myolake.plans.summary import summary_from_partials
from myolake.schemas import EMG_READINGS
from myolake.sources.versioned import IncrementalTable
from myolake.streaming.files import file_stream

PARTIALS = StructType(
    [
        StructField("user_id", LongType(), True),
        StructField("muscle_group", StringType(), True),
        StructField("n_rows", LongType(), True),
        StructField("n_timed", LongType(), True),
        StructField("sum_duration", LongType(), True),
        StructField("sum_amplitude", DecimalType(15, 2), True),
        StructField("max_frequency", LongType(), True),
        StructField("last_signal_time", TimestampNTZType(), True),
    ]
)
# Stored partial rows also carry the batch that emitted them: the newest row of a key wins.
STORED_PARTIALS = StructType(PARTIALS.fields + [StructField("state_batch", LongType(), True)])


def _newest_partials(base: DataFrame, increments: DataFrame) -> DataFrame:
    """The newest row of each (user, muscle) key, by the batch that emitted it.

    A key has at most one row per batch (a replayed batch emits the same cumulative row), so
    taking each field's value at the greatest ``state_batch`` gives one whole row. Per-field
    ``max_by`` keeps every aggregation buffer fixed-width, so Spark hash-aggregates it.
    """
    cols = STORED_PARTIALS.fieldNames()
    rows = base.select(*cols).unionByName(increments.select(*cols))
    payload = [c for c in cols if c not in ("user_id", "muscle_group", "state_batch")]
    return rows.groupBy("user_id", "muscle_group").agg(
        *[F.max_by(c, "state_batch").alias(c) for c in payload], F.max("state_batch").alias("state_batch")
    )


def partials_table(spark: SparkSession, state_root: str, compact_every: int = 10) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{state_root.rstrip('/')}/partials", STORED_PARTIALS, _newest_partials, compact_every
    )


def telemetry_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Telemetry Parquet files in ``source_path``: the files already present form the backfill,
    later files are followed as they arrive."""
    return file_stream(spark, EMG_READINGS, source_path, max_files_per_trigger, glob)


class PartialsSink:
    """``foreachBatch`` body: upsert the changed (user, muscle) partials into the next version."""

    def __init__(self, spark: SparkSession, state_root: str, compact_every: int = 10):
        self.table = partials_table(spark, state_root, compact_every)

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        self.table.append(changed.select(*PARTIALS.fieldNames(), F.lit(batch_id).cast("bigint").alias("state_batch")), batch_id)


def run_partials(spark: SparkSession, telemetry: DataFrame, state_root: str, available_now: bool = True):
    """Start the stateful partial aggregation over a telemetry stream."""
    partials = tel.muscle_partials(telemetry)
    writer = (
        partials.writeStream.outputMode("update")
        .foreachBatch(PartialsSink(spark, state_root))
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .queryName("user_summary_partials")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_partials(spark: SparkSession, state_root: str) -> DataFrame:
    return partials_table(spark, state_root).read().select(*PARTIALS.fieldNames())


def read_summary(spark: SparkSession, state_root: str, live_dim: DataFrame) -> DataFrame:
    """The summary now: committed partials finished per user and joined to ``live_dim``."""
    return summary_from_partials(read_partials(spark, state_root), live_dim)

