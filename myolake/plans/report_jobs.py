"""Bulk report jobs: view, publish and refresh reports for a whole table of requests.

Each job first writes its result table to its run folder, then writes the new documents derived
from that committed result. The returned DataFrame reads the committed result, so it never
re-evaluates against a store the job itself has just changed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake.functions.text import try_cast
from myolake.operators import reports as rep
from myolake.schemas import REPORT_COLUMNS
from myolake.sources.report_docs import ReportStore, import_reports, report_objects, unreadable_objects


def now() -> Column:
    """The time in UTC, whatever the session's zone, so that the newest object is the last written."""
    since_1970 = F.make_dt_interval(secs=(F.unix_micros(F.current_timestamp()).cast("decimal(20,0)") / 1000000))
    return F.lit("1970-01-01").cast("timestamp_ntz") + since_1970


def fresh_reports(
    requests: DataFrame,
    live_dim: DataFrame,
    daily: DataFrame,
    as_of: Column,
    route: str | None = None,
    no_data_message: str = rep.NO_DATA_MESSAGE,
) -> DataFrame:
    """Reports computed now for every eligible requested id, ignoring stored copies."""
    ids = rep.requested_ids(requests, route)
    return rep.assemble_reports(ids, live_dim, rep.latest_report_per_user(daily), as_of, no_data_message)


def view_reports(
    spark: SparkSession,
    requests: DataFrame,
    live_dim: DataFrame,
    daily: DataFrame,
    store: ReportStore,
    as_of: Column,
    run_path: str,
    bucket: str = rep.DEFAULT_BUCKET,
    no_data_message: str = rep.NO_DATA_MESSAGE,
) -> DataFrame:
    """Answer view requests: a stored report wins whole, however old; otherwise a fresh one,
    stored when it has data. Ids whose stored object is unreadable get no row; they are listed
    in ``<run_path>/failed``."""
    ids = rep.requested_ids(requests, rep.VIEW_ROUTE).select(F.col("user_id").alias("request_user_id"))
    named = ids.withColumn("object_name", rep.object_name(F.col("request_user_id")))
    objects = store.objects(named)
    present = named.join(objects, "object_name", "inner")

    stored = import_reports(present, as_of, keep=("request_user_id",)).select(
        "request_user_id", *REPORT_COLUMNS, F.lit(False).alias("is_fresh")
    )
    missing = named.join(objects.select("object_name"), "object_name", "left_anti").select(
        F.col("request_user_id").alias("user_id")
    )
    fresh = rep.assemble_reports(missing, live_dim, rep.latest_report_per_user(daily), as_of, no_data_message)
    fresh = fresh.select(F.col("user_id").alias("request_user_id"), *REPORT_COLUMNS, F.lit(True).alias("is_fresh"))

    unreadable_objects(present.select("object_name", "bucket", "body", "request_user_id")).write.mode(
        "errorifexists"
    ).parquet(f"{run_path}/failed")
    stored.unionByName(fresh).write.mode("errorifexists").parquet(f"{run_path}/result")
    result = spark.read.parquet(f"{run_path}/result")

    new_docs = rep.reports_with_data(result.where(F.col("is_fresh")))
    if not new_docs.isEmpty():
        store.publish(report_objects(new_docs, bucket, now()))
    return result.select("request_user_id", *REPORT_COLUMNS)


def publish_reports(
    spark: SparkSession,
    requests: DataFrame,
    live_dim: DataFrame,
    daily: DataFrame,
    store: ReportStore,
    as_of: Column,
    run_path: str,
    host: str = rep.DEFAULT_HOST,
    bucket: str = rep.DEFAULT_BUCKET,
    no_data_message: str = rep.NO_DATA_MESSAGE,
) -> DataFrame:
    """Answer publish requests with a link per user: ``linked`` when an object exists (readable
    or not), ``stored`` when a fresh report with data was written, ``no_data`` otherwise."""
    ids = rep.requested_ids(requests, rep.PUBLISH_ROUTE)
    named = ids.withColumn("object_name", rep.object_name(F.col("user_id")))
    names = store.objects(named).select("object_name")
    linked = named.join(names, "object_name", "left_semi").select("user_id", F.lit("linked").alias("status"))
    missing = named.join(names, "object_name", "left_anti").select("user_id")
    fresh = rep.assemble_reports(missing, live_dim, rep.latest_report_per_user(daily), as_of, no_data_message)
    computed = fresh.select(
        "user_id",
        F.when(F.col("has_data"), F.lit("stored")).otherwise(F.lit("no_data")).alias("status"),
        F.struct(*REPORT_COLUMNS).alias("report"),
    )
    outcome = linked.withColumn("report", F.lit(None).cast(computed.schema["report"].dataType)).unionByName(computed)
    outcome.withColumn(
        "url", F.when(F.col("status") != "no_data", rep.link_for(F.col("user_id"), host, bucket))
    ).write.mode("errorifexists").parquet(f"{run_path}/result")
    result = spark.read.parquet(f"{run_path}/result")

    new_docs = result.where(F.col("status") == "stored").select("report.*")
    if not new_docs.isEmpty():
        store.publish(report_objects(new_docs, bucket, now()))
    return result.select("user_id", "status", "url")


def refresh_reports(
    spark: SparkSession,
    requests: DataFrame,
    live_dim: DataFrame,
    daily: DataFrame,
    store: ReportStore,
    as_of: Column,
    run_path: str,
    bucket: str = rep.DEFAULT_BUCKET,
    no_data_message: str = rep.NO_DATA_MESSAGE,
) -> DataFrame:
    """Recompute reports of all requested ids and overwrite the stored objects of those with
    data; other objects stay untouched."""
    fresh = rep.reports_with_data(fresh_reports(requests, live_dim, daily, as_of, None, no_data_message))
    fresh.write.mode("errorifexists").parquet(f"{run_path}/result")
    result = spark.read.parquet(f"{run_path}/result")
    if not result.isEmpty():
        store.publish(report_objects(result, bucket, now()))
    return result.select(*REPORT_COLUMNS)


def repair_reports(
    spark: SparkSession, live_dim: DataFrame, daily: DataFrame, store: ReportStore, as_of: Column, run_path: str
) -> DataFrame:
    """Replace stored documents that cannot be read by fresh reports, where the user has data.

    Returns the readable documents of the store after the repair, with ``repaired`` for those replaced
    now. No other object is written. Those still unreadable are listed in ``<run_path>/still_broken``.
    """
    broken = unreadable_objects(store.objects()).select("object_name", "bucket")
    digits = F.regexp_extract("object_name", r"^report_(-?[1-9][0-9]*)\.json$", 1)
    named = broken.withColumn("user_id", try_cast(F.when(digits != "", digits), "bigint")).where("user_id is not null")
    latest = rep.latest_report_per_user(daily)
    fresh = rep.reports_with_data(rep.assemble_reports(named.select("user_id"), live_dim, latest, as_of))
    fresh.join(named.select("user_id", "bucket"), "user_id").write.parquet(f"{run_path}/repaired")
    repaired = spark.read.parquet(f"{run_path}/repaired")
    names = repaired.select(rep.object_name(F.col("user_id")).alias("object_name"), F.lit(True).alias("_repaired"))
    broken.join(names, "object_name", "left_anti").write.parquet(f"{run_path}/still_broken")
    if not repaired.isEmpty():
        store.publish(report_objects(repaired, F.col("bucket"), now()))
    return (
        import_reports(store.objects(), as_of)
        .join(names, "object_name", "left")
        .select("object_name", *REPORT_COLUMNS, F.coalesce("_repaired", F.lit(False)).alias("repaired"))
    )
