"""Report documents: JSON text <-> typed report rows, and the document store.

A stored object is ``(object_name, bucket, last_modified, body)``. The store is a Parquet table
of such objects: new documents are appended as whole UTF-8 text, so no document is ever cut
short, and a reader sees an object once its write job has committed. Published documents also
become files, one ``report_<id>.json`` each, which are what links lead to.
"""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.functions.text import json_object
from myolake.functions.times import iso_text, parse_report_time
from myolake.schemas import REPORT_COLUMNS, STORED_REPORT_DOCS

DOC_SCHEMA = (
    "user_id bigint, username string, email string, total_sessions bigint, total_signals bigint, "
    "total_usage_time double, average_session_time double, muscle_groups string, "
    "average_accuracy double, last_activity string, report_generated_at string, "
    "has_data boolean, message string"
)

# The reader's value for a missing or null field.
DEFAULTS = {
    "user_id": (0, "bigint"),
    "username": ("", "string"),
    "email": ("", "string"),
    "total_sessions": (0, "bigint"),
    "total_signals": (0, "bigint"),
    "total_usage_time": (0.0, "double"),
    "average_session_time": (0.0, "double"),
    "muscle_groups": ("", "string"),
    "average_accuracy": (0.0, "double"),
    "has_data": (False, "boolean"),
}


def _parse(objects: DataFrame, keep: tuple = ()) -> DataFrame:
    body = F.col("body")
    return objects.select(
        "object_name",
        "bucket",
        "body",
        *keep,
        json_object(body).isNotNull().alias("_is_object"),
        F.from_json(body, DOC_SCHEMA).alias("_doc"),
    )


def import_reports(objects: DataFrame, as_of: Column, keep: tuple = ()) -> DataFrame:
    """Typed report rows of every object whose body is a JSON object, with the reader's defaults.

    ``keep`` names extra input columns to carry along."""
    parsed = _parse(objects, keep).where("_is_object")
    doc = F.col("_doc")
    cols = []
    for name in REPORT_COLUMNS:
        if name in ("last_activity", "report_generated_at"):
            cols.append(parse_report_time(doc[name], as_of).alias(name))
        elif name == "message":
            cols.append(doc[name].alias(name))
        else:
            value, dtype = DEFAULTS[name]
            cols.append(F.coalesce(doc[name], F.lit(value).cast(dtype)).alias(name))
    return parsed.select("object_name", *keep, *cols)


def unreadable_objects(objects: DataFrame) -> DataFrame:
    """Objects whose body is not a JSON object (cut short, not JSON): the reject list."""
    extra = tuple(c for c in objects.columns if c not in ("object_name", "bucket", "body", "last_modified"))
    return _parse(objects, extra).where(~F.col("_is_object")).select("object_name", "bucket", "body", *extra)


def render_body(reports: DataFrame) -> Column:
    """JSON text of a report with all 13 fields, nulls written, non-ASCII unescaped."""
    fields = [
        iso_text(F.col(c)).alias(c) if c in ("last_activity", "report_generated_at") else F.col(c)
        for c in REPORT_COLUMNS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def report_objects(reports: DataFrame, bucket: str | Column, written_at: Column, name: Column | None = None) -> DataFrame:
    """Store objects for report rows, named ``report_<user_id>.json`` unless a name is given."""
    from myolake.operators.reports import object_name

    return reports.select(
        (name if name is not None else object_name(F.col("user_id"))).alias("object_name"),
        (F.lit(bucket) if isinstance(bucket, str) else bucket).alias("bucket"),
        written_at.alias("last_modified"),
        render_body(reports).alias("body"),
    )


class ReportStore:
    """Stored report objects: a base listing (already published objects) plus a writable table.

    When one object name is written several times, the latest ``last_modified`` is the object.
    """

    def __init__(self, spark: SparkSession, root: str, base: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    @property
    def table_path(self) -> str:
        return f"{self.root}/objects"

    def _written(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(STORED_REPORT_DOCS).parquet(self.table_path)
        except Exception as exc:  # the table does not exist before the first write
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def objects(self, names: DataFrame | None = None) -> DataFrame:
        """The current object of each name; with ``names`` (a column ``object_name``), of those only.

        The versions are narrowed before the newest is picked, so other bodies are not shuffled.
        """
        parts = [p for p in (self.base, self._written()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], STORED_REPORT_DOCS)
        every = parts[0]
        for p in parts[1:]:
            every = every.unionByName(p)
        if names is not None:
            every = every.join(names.select("object_name"), "object_name", "left_semi")
        best = F.max_by(F.struct("bucket", "last_modified", "body"), F.col("last_modified"))
        return every.groupBy("object_name").agg(best.alias("_o")).select(
            "object_name", "_o.bucket", "_o.last_modified", "_o.body"
        )

    def write(self, objects: DataFrame) -> None:
        """Append whole documents; a failed write raises and fails the job."""
        objects.select(*STORED_REPORT_DOCS.fieldNames()).write.mode("append").parquet(self.table_path)

    @property
    def files_path(self) -> str:
        return f"{self.root}/files"

    def publish(self, objects: DataFrame) -> None:
        """Write each document as a file under its name, then list it in the table, so that a listed
        document always has its file."""
        export_named_files(objects, self.files_path)
        self.write(objects)


def writer_address(folder: str, endpoint: str | None = None) -> str:
    """The address by which the executors' own file writer reaches a folder that Spark knows.

    Spark names S3 folders ``s3a://`` or ``s3n://``, other writers ``s3://``. ``endpoint`` is that of a store
    other than Amazon's, with or without ``http://``. All other addresses are the same for both.
    """
    scheme, colon, rest = folder.partition("://")
    if not colon or scheme not in ("s3", "s3a", "s3n"):
        return folder
    if not endpoint:
        return f"s3://{rest}"
    protocol, _, host = endpoint.rpartition("://")
    return f"s3://{rest}?scheme={protocol or 'https'}&endpoint_override={quote(host.rstrip('/'), safe='')}"


def export_named_files(objects: DataFrame, folder: str) -> None:
    """Write each object's body as ``<folder>/<object_name>``, whole UTF-8 bytes, from executors.

    ``folder`` is a path or address that all executors reach. A file appears under its name only when
    it is complete, and every attempt of a task writes files of its own before that. A failed write
    raises in its task, which Spark retries and finally fails the job with.
    """
    address = writer_address(folder, objects.sparkSession.conf.get("spark.hadoop.fs.s3a.endpoint", None))

    def write_partition(rows):
        files, root = FileSystem.from_uri(address)
        files.create_dir(root, recursive=True)
        for row in rows:
            unfinished = f"{root}/.{row['object_name']}.{uuid.uuid4().hex}"
            with files.open_output_stream(unfinished) as out:
                out.write(row["body"].encode("utf-8"))
            files.move(unfinished, f"{root}/{row['object_name']}")

    objects.select("object_name", "body").foreachPartition(write_partition)
