"""Streams over the files of a table, taken in batches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Bytes of files in one batch. A backfill over years of files is then many batches, oldest files first,
# each of which can be repeated on its own.
BATCH_BYTES = 256 << 30


def file_stream(
    spark: SparkSession, schema: StructType, path: str, max_files: int | None = None, glob: str | None = None, max_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Rows of the Parquet files in ``path`` and of those that arrive later. A batch takes up to
    ``max_files`` files if given, else files of up to ``max_bytes`` together."""
    reader = spark.readStream.schema(schema)
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", max_bytes)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)
