"""Streaming subscription to one captured topic, delivering each message once.

The query's checkpoint tracks which input was consumed; the delivered table tracks which
(partition, offset) pairs were handed on. Each micro-batch keeps its topic's messages, drops
repeats within the batch, and appends only pairs not delivered by an earlier batch. The check
against earlier batches reads only offsets at or above the batch's lowest offset per partition
(offsets grow within a partition), so Parquet statistics skip old files. A replayed batch
rewrites its own folder and checks only batches before it, so it delivers the same rows again
and nothing twice.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.operators import cdc

_DELIVERED = "kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_ts timestamp_ntz, batch bigint"


class DeliveredMessagesSink:
    def __init__(self, spark: SparkSession, root: str, topic: str = cdc.CUSTOMERS_TOPIC):
        self.spark = spark
        self.root = root.rstrip("/")
        self.topic = topic

    @property
    def delivered_path(self) -> str:
        return f"{self.root}/delivered"

    def _earlier(self, batch_id: int) -> DataFrame | None:
        try:
            seen = self.spark.read.schema(_DELIVERED).parquet(self.delivered_path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return seen.where(F.col("batch") < batch_id).select("kafka_partition", "kafka_offset")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        messages = cdc.customer_messages(batch, self.topic).persist()
        try:
            earlier = self._earlier(batch_id)
            # One row per topic partition, so the partition count bounds what reaches the driver.
            floors = messages.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("floor")).collect()
            if earlier is not None and floors:
                # Literal bounds reach the Parquet scan, whose statistics skip older batches' files.
                since = reduce(
                    or_,
                    [
                        (F.col("kafka_partition") == F.lit(r["kafka_partition"])) & (F.col("kafka_offset") >= F.lit(r["floor"]))
                        for r in floors
                    ],
                )
                messages_new = messages.join(earlier.where(since), ["kafka_partition", "kafka_offset"], "left_anti")
            else:
                messages_new = messages
            messages_new.write.mode("overwrite").parquet(f"{self.delivered_path}/batch={batch_id}")
        finally:
            messages.unpersist()


def run_topic_filter(spark: SparkSession, messages: DataFrame, root: str, topic: str = cdc.CUSTOMERS_TOPIC,
                     available_now: bool = True):
    writer = (
        messages.writeStream.foreachBatch(DeliveredMessagesSink(spark, root, topic))
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .queryName("topic_filter")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_delivered(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_DELIVERED).parquet(f"{root.rstrip('/')}/delivered").drop("batch")


def consumed_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per partition: messages delivered and the lowest and highest offset delivered."""
    return read_delivered(spark, root).groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )
