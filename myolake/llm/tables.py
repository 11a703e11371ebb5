"""Shared pieces of the text jobs: table readers, written intermediates and size-checked joins."""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.session import run_folder
from myolake.sources.tables import table_path

# Rows of (id, small value) that every executor can hold: about 100 MB as a hashed relation.
BROADCAST_ROWS = 1_000_000


# Folders that ``written`` made since the innermost ``settled`` began.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def read_text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as a table in the cluster's shared folder and read back, which cuts its lineage."""
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    made = _on_the_way.get()
    if made is not None:
        made.append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def settled(build: Callable[[], DataFrame], job: str) -> DataFrame:
    """What ``build`` returns, stored as a table. Tables that were written on the way to it are then removed,
    so ``build`` must return everything that is still needed of them."""
    made: list[str] = []
    outer = _on_the_way.set(made)
    try:
        result = build()
    finally:
        _on_the_way.reset(outer)
    result = written(result, job)
    jvm, conf = result.sparkSession._jvm, result.sparkSession._jsparkSession.sessionState().newHadoopConf()
    for folder in made:
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(conf).delete(path, True)
    return result


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add ``row_id``, a number that no other row has. It holds once the result is stored."""
    return df.withColumn("row_id", F.monotonically_increasing_id())


def narrow(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi", limit: int = BROADCAST_ROWS) -> DataFrame:
    """Join wide rows with narrow ``keys``. The keys are counted first: up to ``limit`` rows go to
    every executor and the wide rows stay in place; more keys make it a shuffled join."""
    few = keys.limit(limit + 1).count() <= limit
    return df.join(F.broadcast(keys) if few else keys, on, how)
