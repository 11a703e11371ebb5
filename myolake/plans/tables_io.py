"""Writers for stored tables: the daily report table, clustered layouts and the audit of counts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from myolake.schemas import DAILY_COLUMNS, DAILY_USAGE_REPORTS
from myolake.session import checkpoint_root


def clustered_write(
    df: DataFrame,
    keys: list[str],
    path: str,
    mode: str = "errorifexists",
    num_files: int | None = None,
    materialize: bool = False,
) -> None:
    """Store ``df`` ordered by ``keys``: range-partitioned so files hold ascending, non-overlapping
    key ranges, and sorted within each file. Parquet min/max statistics then let readers skip
    files by key. Range bounds are sampled over all keys, so one very hot user is spread over
    several files by its later keys instead of landing in one task. Without ``num_files``,
    adaptive execution sizes the files (adjacent ranges are merged, so order is kept).

    Range partitioning samples its input in a separate pass, which recomputes the input's whole
    plan; with ``materialize`` an expensive input (an aggregate, a join) is written once to the
    checkpoint folder first (``checkpoint``, which survives executor loss) and both passes read it.
    """
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    ranged = df.repartitionByRange(num_files, *keys) if num_files else df.repartitionByRange(*keys)
    ranged.sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def append_daily_reports(
    spark: SparkSession, batch: DataFrame, path: str, as_of: Column, materialize: bool = False
) -> DataFrame:
    """Append daily usage rows, stamping ``created_at``; the table is created when missing.

    Rows already stored are never rewritten, and repeated rows are kept."""
    rows = batch.select(*[c for c in DAILY_COLUMNS if c != "created_at"]).withColumn("created_at", as_of)
    clustered_write(rows, ["user_id", "report_date"], path, mode="append", materialize=materialize)
    return spark.read.schema(DAILY_USAGE_REPORTS).parquet(path)


ROW_COUNT_SCHEMA = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("rows", LongType(), True),
        StructField("error", StringType(), True),
    ]
)


def table_row_counts(spark: SparkSession, tables: dict[str, "str | Callable[[], DataFrame]"]) -> DataFrame:
    """Row count of each named table, given as a Parquet path or a function that reads it; a
    missing or unreadable table gives an error text instead of failing the audit. Each count is
    one distributed job; only counts reach the driver."""
    rows = []
    for name, source in tables.items():
        try:
            table = source() if callable(source) else spark.read.parquet(source)
            rows.append((name, table.count(), None))
        except Exception as exc:
            rows.append((name, None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(rows, ROW_COUNT_SCHEMA)
