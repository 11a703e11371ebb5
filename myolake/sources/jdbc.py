"""Full extract of the CRM customers table over JDBC, in parallel id ranges.

The id bounds come from one pushed-down ``min``/``max`` query; Spark then reads
``num_partitions`` disjoint ranges, each exactly once (the first and last ranges are open-ended,
so no row falls outside them).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.schemas import CUSTOMER_FIELDS


def extract_customers(
    spark: SparkSession, url: str, table: str, num_partitions: int = 8, properties: dict | None = None
) -> DataFrame:
    """All customers, renamed as the nightly mart reads them (``id`` becomes ``user_id``)."""
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=props)
        .collect()[0]
    )
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        raw = spark.read.jdbc(url, table, properties=props)
    else:
        raw = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=max(1, min(num_partitions, int(hi) - int(lo) + 1)),
            properties=props,
        )
    return raw.select(
        F.col("id").cast("bigint").alias("user_id"),
        *[F.col(name).cast(dtype).alias(name) for name, dtype in CUSTOMER_FIELDS if name != "id"],
    )
