"""Streaming job: the CRM change topic -> the latest-version customer dimension.

Each micro-batch keeps only customer-topic messages, decodes them, quarantines the ones that do
not decode, and upserts the versions into the dimension (``IncrementalTable``): the batch's
versions are written as its increment, and every few batches the increments are compacted into
a new snapshot, so a batch costs its own size, not the dimension's. The newest version per id
wins by log position, so a replayed batch or a message delivered twice changes nothing. Offsets
are tracked by the query's checkpoint, so a restart resumes without loss or double application.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.functions.times import as_of_literal
from myolake.operators import cdc
from myolake.schemas import CRM_CDC_MESSAGES, DIM_SNAPSHOT
from myolake.sources.versioned import IncrementalTable
from myolake.streaming.files import file_stream


class CustomerDimensionSink:
    """``foreachBatch`` body that upserts one micro-batch of messages into the dimension."""

    def __init__(
        self,
        spark: SparkSession,
        state_root: str,
        as_of: str,
        topic: str = cdc.CUSTOMERS_TOPIC,
        compact_every: int = 10,
    ):
        self.spark = spark
        self.root = state_root.rstrip("/")
        self.as_of = as_of
        self.topic = topic
        self.dimension = dimension_table(spark, self.root, compact_every)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = cdc.classify_changes(cdc.customer_messages(batch, self.topic), as_of_literal(self.as_of))
        classified = classified.persist()
        try:
            cdc.rejected_messages(classified).write.mode("overwrite").parquet(
                f"{self.root}/rejects/batch={batch_id:012d}"
            )
            self.dimension.append(cdc.latest_versions(cdc.decoded_versions(classified)), batch_id)
        finally:
            classified.unpersist()


def dimension_table(spark: SparkSession, state_root: str, compact_every: int = 10) -> IncrementalTable:
    return IncrementalTable(
        spark, f"{state_root.rstrip('/')}/dimension", DIM_SNAPSHOT, cdc.merge_snapshot, compact_every
    )


def message_stream(
    spark: SparkSession, source_path: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Messages from Parquet files arriving in ``source_path``, in stored order."""
    return file_stream(spark, CRM_CDC_MESSAGES, source_path, max_files_per_trigger, glob)


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topics: str) -> DataFrame:
    """The same columns read from Kafka (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", "earliest")
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_ts"),
    )


def run_customer_dimension(
    spark: SparkSession,
    messages: DataFrame,
    state_root: str,
    as_of: str,
    available_now: bool = True,
    query_name: str | None = None,
):
    """Start the dimension query over a message stream. With ``available_now`` it processes
    what is there and stops; otherwise it keeps following the topic."""
    sink = CustomerDimensionSink(spark, state_root, as_of)
    writer = (
        messages.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{state_root.rstrip('/')}/checkpoint")
        .queryName(query_name or "customer_dimension")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_dimension(spark: SparkSession, state_root: str, ids: DataFrame | None = None) -> DataFrame:
    """The dimension as committed so far: newest snapshot merged with the later increments.

    With ``ids`` (a column ``id``), only those ids are merged: the newest version is decided per
    id, so narrowing first gives the same rows for them and spares merging the rest.
    """
    restrict = None if ids is None else (lambda df: df.join(ids.select("id"), "id", "left_semi"))
    return cdc.published(dimension_table(spark, state_root).read(restrict))


def read_rejects(spark: SparkSession, state_root: str) -> DataFrame:
    """Every rejected message once, also when a later batch delivered it again."""
    rejects = spark.read.parquet(f"{state_root.rstrip('/')}/rejects")
    return rejects.dropDuplicates(["kafka_partition", "kafka_offset"])
