"""Streaming enrichment: each new telemetry block joined to the customer dimension as it stands.

The dimension is re-read inside every micro-batch, so a block sees the newest committed
snapshot at the moment it is processed; only the block's own user ids are merged from it, so a
batch costs a scan of the dimension but not a merge of all of it. Signals of customers unknown at that moment are dropped
and never revisited; later dimension changes trigger nothing. Each batch's output goes to its
own folder, overwritten on replay, so a restart never duplicates rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.operators import cdc
from myolake.operators import telemetry as tel


class EnrichSink:
    """``foreachBatch`` body. ``dimension`` is called with the batch's distinct user ids (column
    ``id``) and returns the dimension rows of at least those ids as they stand now."""

    def __init__(self, dimension: Callable[[DataFrame], DataFrame], output_path: str):
        self.dimension = dimension
        self.output_path = output_path.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The id pass reads only ``user_id``; caching the whole batch for it cost more than it saved.
        ids = batch.select(F.col("user_id").alias("id")).distinct()
        live = cdc.live_customers(self.dimension(ids))
        tel.join_live_customers(batch, live).write.mode("overwrite").parquet(
            f"{self.output_path}/batch={batch_id:012d}"
        )


def run_enrichment(
    spark: SparkSession,
    telemetry: DataFrame,
    dimension: Callable[[], DataFrame],
    output_path: str,
    checkpoint_path: str,
    available_now: bool = True,
):
    """Start the enrichment query. ``dimension`` returns the current dimension rows of the ids
    it is given (see ``EnrichSink``)."""
    writer = (
        telemetry.writeStream.foreachBatch(EnrichSink(dimension, output_path))
        .option("checkpointLocation", checkpoint_path)
        .queryName("telemetry_enrichment")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_enriched(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).drop("batch")
