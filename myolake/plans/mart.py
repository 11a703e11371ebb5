"""The nightly patient activity mart: one row per CRM customer with lifetime telemetry figures.

One lazy plan: telemetry is reduced to (user, muscle) partials map-side, regrouped per user, and
left-joined to the customers, so every customer appears once and signals of unknown users drop
out. The mart is written as a new version and replaces the previous one only once complete.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from myolake.operators import telemetry as tel
from myolake.schemas import MART
from myolake.session import checkpoint_root
from myolake.sources.versioned import VersionedTable

IDLE_HISTOGRAM = '{"unknown":0}'


class EmptyInputError(RuntimeError):
    pass


def customer_projection(customers: DataFrame) -> DataFrame:
    """Customers as the mart reads them: ``id`` renamed to ``user_id``."""
    return customers.select(
        F.col("id").alias("user_id"), "name", "email", "age", "gender", "country", "address", "phone"
    )


def build_mart(customers: DataFrame, telemetry: DataFrame) -> DataFrame:
    stats = tel.user_rollup(tel.muscle_partials(telemetry))
    users = customer_projection(customers).drop("address", "phone")
    joined = users.join(stats, "user_id", "left")

    def text(c):
        return F.coalesce(F.col(c), F.lit("")).alias(c)

    return joined.select(
        "user_id",
        text("name"),
        F.coalesce(F.col("age").cast("int"), F.lit(0)).alias("age"),
        text("gender"),
        text("email"),
        text("country"),
        F.coalesce(F.col("total_signals"), F.lit(0)).cast("int").alias("total_signals"),
        F.coalesce(F.col("avg_signal_duration_sec"), F.lit(0.0)).cast("float").alias("avg_signal_duration_sec"),
        F.coalesce(F.col("avg_signal_amplitude"), F.lit(0.0)).cast("float").alias("avg_signal_amplitude"),
        F.coalesce(F.col("max_frequency"), F.lit(0)).cast("int").alias("max_frequency"),
        "last_signal_time",
        F.coalesce(tel.histogram_json(F.col("muscles")), F.lit(IDLE_HISTOGRAM)).alias("muscle_usage_count"),
    )


def require_rows(df: DataFrame, what: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"{what} has no rows; the previous result is kept")


def refresh_mart(spark: SparkSession, customers: DataFrame, telemetry: DataFrame, mart_root: str) -> DataFrame:
    """Nightly entry point: build the mart and publish it as the next version.

    No customers fails the run before anything is written. No telemetry is allowed: every
    customer then gets the idle defaults.
    """
    require_rows(customers, "the customer table")
    mart = build_mart(customers, telemetry)
    table = VersionedTable(spark, mart_root)
    # Range partitioning samples its input in a pass of its own; the mart is written to the
    # checkpoint folder once so the aggregation is not computed twice.
    checkpoint_root(spark)
    built = mart.checkpoint(eager=True)
    ordered = built.repartitionByRange("user_id").sortWithinPartitions("user_id")
    table.write(ordered, table.next_version())
    return table.read(MART)


def mart_versions(spark: SparkSession, mart_root: str) -> DataFrame:
    """The published versions of the mart, from 1 for the oldest: version, rows stored in it, and whether
    it is the one that readers get. A run that failed or found no customers has published nothing."""
    published = VersionedTable(spark, mart_root).versions()
    paths = [r["path"] for r in published.collect()]
    folder = F.regexp_extract("_metadata.file_path", r"/(v=[^/]+)/[^/]+$", 1)
    stored = spark.read.schema(MART).parquet(*paths).groupBy(folder.alias("folder")).count() if paths else None
    numbered = published.select(
        F.row_number().over(Window.orderBy("version")).cast("bigint").alias("version"),
        F.substring_index("path", "/", -1).alias("folder"),
        (F.col("version") == F.max("version").over(Window.partitionBy())).alias("is_current"),
    )
    rows = numbered.join(stored, "folder", "left") if paths else numbered.withColumn("count", F.lit(0).cast("bigint"))
    return rows.select("version", F.coalesce("count", F.lit(0)).alias("rows"), "is_current")
