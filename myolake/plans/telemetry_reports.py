"""From raw telemetry to stored user reports, reading every telemetry file once.

The telemetry table is followed as a stream, whose checkpoint knows the files already read. A batch of new
files adds to the stored usage slots and recomputes the daily rows of just the users and dates it
touches. Reports are then made from the daily rows, and only documents that change are written.
"""

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from myolake.functions.times import as_of_literal
from myolake.operators import reports as rep
from myolake.operators import usage
from myolake.plans.report_jobs import now
from myolake.schemas import DAILY_USAGE_REPORTS, REPORT_COLUMNS
from myolake.sources.report_docs import ReportStore, import_reports, report_objects
from myolake.sources.versioned import IncrementalTable

SLOTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("report_date", DateType()),
        StructField("slot", TimestampNTZType()),
        StructField("first_signal", TimestampNTZType()),
        StructField("last_signal", TimestampNTZType()),
        StructField("signals", LongType()),
        StructField("sum_duration", LongType()),
        StructField("accurate", LongType()),
        StructField("muscles", ArrayType(StringType())),
    ]
)


def _slots_table(spark: SparkSession, root: str) -> IncrementalTable:
    return IncrementalTable(spark, f"{root}/slots", SLOTS, usage.merge_slots)


class DailyUsageSink:
    """``foreachBatch`` body that brings the daily report table up to date with a batch of telemetry."""

    def __init__(self, spark: SparkSession, root: str, as_of: str, gap: timedelta):
        self.spark, self.root, self.as_of, self.gap = spark, root, as_of, gap

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        slots = _slots_table(self.spark, self.root)
        slots.append(usage.usage_slots(batch, self.gap), batch_id)
        touched = self.spark.read.parquet(f"{slots.log_root}/batch={batch_id}").select("user_id", "report_date").distinct()
        of_days = slots.read(lambda df: df.join(touched, ["user_id", "report_date"], "left_semi"))
        rows = usage.daily_usage_rows(of_days, as_of_literal(self.as_of), self.gap)
        rows.write.mode("overwrite").parquet(f"{self.root}/daily/batch={batch_id}")


def update_daily_usage(spark: SparkSession, telemetry: DataFrame, root: str, as_of: str, gap: timedelta = usage.GAP) -> None:
    """Read the stream's new files into the daily report table under ``root``, then stop.

    ``gap`` has to stay the same for as long as the folder is used."""
    sink = DailyUsageSink(spark, root, as_of, gap)
    writer = telemetry.writeStream.foreachBatch(sink).option("checkpointLocation", f"{root}/checkpoint")
    writer.queryName("daily_usage").trigger(availableNow=True).start().awaitTermination()


def read_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """All daily rows written so far. A recomputed date has further rows, of which the newest one counts."""
    try:
        return spark.read.schema(DAILY_USAGE_REPORTS).parquet(f"{root}/daily/batch=*")
    except AnalysisException as error:  # no telemetry file has arrived yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], DAILY_USAGE_REPORTS)


def store_customer_reports(
    spark: SparkSession, daily: DataFrame, live_dim: DataFrame, store: ReportStore, as_of: str, run_path: str, bucket: str = rep.DEFAULT_BUCKET
) -> DataFrame:
    """The report of every live customer with a daily row, as its stored document holds it.

    A document is replaced when its report changes in anything but the time it was made; the others
    keep their bytes and that time.
    """
    latest = rep.latest_report_per_user(daily)
    ids = live_dim.select(F.col("id").alias("user_id")).join(latest.select("user_id"), "user_id", "left_semi")
    fresh = rep.assemble_reports(ids, live_dim, latest, as_of_literal(as_of))
    stored = import_reports(store.objects(), as_of_literal(as_of)).select(F.col("user_id"), F.struct(*REPORT_COLUMNS).alias("_stored"))
    same = F.col("_stored").isNotNull()
    for name in REPORT_COLUMNS:
        if name != "report_generated_at":
            same &= F.col(name).eqNullSafe(F.col(f"_stored.{name}"))
    compared = fresh.join(stored, "user_id", "left").withColumn("_same", same)
    compared.withColumn(
        "report_generated_at", F.when(F.col("_same"), F.col("_stored.report_generated_at")).otherwise(F.col("report_generated_at"))
    ).select(*REPORT_COLUMNS, "_same").write.parquet(f"{run_path}/result")
    result = spark.read.parquet(f"{run_path}/result")
    changed = result.where(~F.col("_same"))
    if not changed.isEmpty():
        store.publish(report_objects(changed, bucket, now()))
    return result.select(*REPORT_COLUMNS)
