"""Remove what is stored of deleted customers from several tables.

A table here is a list of Parquet files. Only files that hold rows of deleted customers are written anew;
the others go on to the new list as they are. All new files are complete before any list is published,
and readers follow the newest list, so a run that breaks off changes nothing for them.
"""

import uuid
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from myolake.sources.versioned import VersionedTable

FILES = StructType([StructField("path", StringType())])


class Purged(NamedTuple):
    """A table to purge: its files at first, its schema, and the key that tells whose a row is.

    ``owner`` is computed from a row, ``owned`` from the id of a deleted customer."""

    source: str
    schema: StructType
    owner: Column
    owned: Column
    count: str


def _files(spark: SparkSession, root: str, name: str, table: Purged) -> list[str]:
    """The table's current files. There is a name per file on Spark's driver, as for any scan."""
    published = VersionedTable(spark, f"{root}/{name}").read(FILES)
    return [r["path"] for r in published.collect()] if published else spark.read.parquet(table.source).inputFiles()


def _location(path: str) -> tuple[str, str, str]:
    """What a file's address names, however many slashes and escapes Spark writes it with."""
    parts = urlsplit(path)
    return parts.scheme, parts.netloc, unquote(parts.path)


def read_purged(spark: SparkSession, root: str, name: str, table: Purged) -> DataFrame:
    return spark.read.schema(table.schema).parquet(*_files(spark, root, name, table))


def purge_customers(spark: SparkSession, deleted: DataFrame, tables: dict[str, Purged], root: str, run_path: str) -> DataFrame:
    """Purge all tables of the ``deleted`` ids (column ``user_id``) and return, per id, the number of rows
    removed from each. ``deleted`` should be a stored table, as every purged table is joined to it."""
    counts, published = deleted, {}
    for name, table in tables.items():
        files = _files(spark, root, name, table)
        rows = spark.read.schema(table.schema).parquet(*files)
        owned = deleted.select("user_id", table.owned.alias("_owner"))
        # Rows are counted per owner and file first, so a customer with very many rows is no burden to the join.
        per_file = rows.groupBy(table.owner.alias("_owner"), F.col("_metadata.file_path").alias("path")).count()
        found_path = f"{run_path}/{name}-removed"
        per_file.join(owned, "_owner").select("user_id", "path", "count").write.parquet(found_path)
        found = spark.read.parquet(found_path)
        counts = counts.join(found.groupBy("user_id").agg(F.sum("count").alias(table.count)), "user_id", "left")

        touched = {r["path"] for r in found.select("path").distinct().collect()}
        if touched:
            part = spark.read.schema(table.schema).parquet(*sorted(touched)).withColumn("_owner", table.owner)
            rewritten = f"{root}/{name}/data/{uuid.uuid4().hex}"
            part.join(owned.select("_owner"), "_owner", "left_anti").select(*table.schema.fieldNames()).write.parquet(rewritten)
            gone = set(map(_location, touched))
            files = [f for f in files if _location(f) not in gone] + spark.read.schema(table.schema).parquet(rewritten).inputFiles()
        published[name] = files
    counts.na.fill(0).write.parquet(f"{run_path}/counts")
    for name, files in published.items():
        versions = VersionedTable(spark, f"{root}/{name}")
        versions.write(spark.createDataFrame([(f,) for f in files], FILES), versions.next_version())
    return spark.read.parquet(f"{run_path}/counts")
