"""Comma-separated text: the CRM export loader and the header-CSV hand-off format.

Files are read with a declared schema, never inferred. Fields are quoted where needed with
quotes doubled, so text with commas, quotes and line breaks survives; records may span lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from myolake.schemas import CRM_CUSTOMERS, EMG_READINGS

# The parser reports a quoted empty field as this marker, so it stays apart from an unquoted
# empty field (null). It is mapped back to '' right after the read.
_EMPTY_MARKER = "\u0000<empty>\u0000"

# Spark's CSV writer trims white space around values unless told not to; text must survive as is.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


class DuplicateKeyError(ValueError):
    pass


def _restore_empty(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_customers_csv(spark: SparkSession, path: str, schema: StructType = CRM_CUSTOMERS) -> DataFrame:
    """The CRM export by column position; a malformed line or a wrong-typed value fails the read.

    Unquoted empty fields are null and quoted empty fields are ''.
    """
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    raw = reader.option("emptyValue", _EMPTY_MARKER).option("enforceSchema", "true").csv(path)
    return _restore_empty(raw, schema)


def read_telemetry_csv(
    spark: SparkSession, path: str, header: bool = False, line_breaks_in_text: bool = False
) -> DataFrame:
    """Device telemetry export: seven columns by position, no header unless told, times as
    ``yyyy-MM-dd HH:mm:ss``, an empty time null, a quoted empty text ''. A malformed line fails
    the load.

    A large file is read by many tasks. An export whose texts hold line breaks needs
    ``line_breaks_in_text``, which reads each file in one task."""
    options = {**CSV_OPTIONS, "header": str(header).lower(), "multiLine": str(line_breaks_in_text).lower()}
    raw = (
        spark.read.schema(EMG_READINGS)
        .options(**options)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TIME_FORMAT)
        .option("emptyValue", _EMPTY_MARKER)
        .csv(path)
    )
    return _restore_empty(raw, EMG_READINGS)


def load_telemetry_csv(spark: SparkSession, csv_path: str, table_path: str, header: bool = False) -> DataFrame:
    """Load a telemetry export into a telemetry table stored ordered by its lookup key."""
    from myolake.plans.tables_io import clustered_write

    clustered_write(read_telemetry_csv(spark, csv_path, header), ["user_id", "prosthesis_type", "signal_time"], table_path)
    return spark.read.schema(EMG_READINGS).parquet(table_path)


def check_unique(df: DataFrame, key: str) -> None:
    """Raise when a key value repeats. One aggregation; only the offending count reaches the driver."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise DuplicateKeyError(f"{key} {repeated[0][key]!r} appears {repeated[0]['count']} times")


def load_customers_csv(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load the CRM export into the customer table, refusing repeated ids.

    The file is parsed and checked before anything is written, so a refused load leaves no table.
    """
    customers = read_customers_csv(spark, csv_path)
    check_unique(customers, "id")
    customers.repartitionByRange("id").sortWithinPartitions("id").write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(CRM_CUSTOMERS).parquet(table_path)


def write_handoff_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Header CSV with second-precision times, as one job hands a table to the next."""
    (
        df.write.mode("errorifexists")
        .options(**{**CSV_OPTIONS, "header": str(header).lower()})
        .option("timestampFormat", TIME_FORMAT)
        .option("timestampNTZFormat", TIME_FORMAT)
        .csv(path)
    )


def read_handoff_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a hand-off CSV back with its declared schema: missing text becomes '', a bad time
    value becomes null."""
    raw = (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", TIME_FORMAT)
        .option("timestampNTZFormat", TIME_FORMAT)
        .csv(path)
    )
    return raw.select(
        *[
            F.coalesce(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in schema.fields
        ]
    )


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` as hand-off CSV at ``path`` and import it back."""
    write_handoff_csv(df, path)
    return read_handoff_csv(spark, path, df.schema)
