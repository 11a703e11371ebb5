"""User reports: request filtering, latest daily rows, report assembly and presentation.

A report answers "how has this user used the prosthesis": the figures of the user's newest daily
row plus the live customer name. Everything here works on whole request tables at once; a single
user's request is a one-row table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from myolake.functions import labels
from myolake.functions.numbers import header_user_id
from myolake.functions.text import strip_space, try_cast
from myolake.functions.times import iso_text
from myolake.schemas import DAILY_COLUMNS, REPORT_COLUMNS

VIEW_ROUTE = "/reports"
PUBLISH_ROUTE = "/reports/generate"
NO_DATA_MESSAGE = "No report data yet"
DEFAULT_HOST = "localhost:8888"
DEFAULT_BUCKET = "reports"

# Daily rows are ranked by these columns, all descending; together with user_id they are the
# whole row, so exact copies tie completely and collapse to one.
LATEST_ORDER = (
    "report_date",
    "created_at",
    "total_signals",
    "avg_duration",
    "muscle_groups",
    "session_count",
    "avg_accuracy",
)


def eligible_requests(requests: DataFrame) -> DataFrame:
    """Per route and eligible user id, the number of requests naming it."""
    parsed = requests.select("route", header_user_id(F.col("user_header")).alias("user_id"))
    return (
        parsed.where(F.col("user_id").isNotNull())
        .groupBy("route", "user_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def requested_ids(requests: DataFrame, route: str | None = None) -> DataFrame:
    """Distinct eligible user ids, of one route or of all routes."""
    if route is not None:
        requests = requests.where(F.col("route") == F.lit(route))
    parsed = requests.select(header_user_id(F.col("user_header")).alias("user_id"))
    return parsed.where(F.col("user_id").isNotNull()).distinct()


def latest_report_per_user(daily: DataFrame) -> DataFrame:
    """The newest daily row of every user.

    A max over a struct of the ranking columns is a mergeable aggregate, so a user with a row
    for every day costs one partial per map task, not a sorted window over all its rows.
    """
    best = F.max(F.struct(*LATEST_ORDER)).alias("_best")
    return daily.groupBy("user_id").agg(best).select(
        "user_id", *[F.col(f"_best.{c}").alias(c) for c in LATEST_ORDER]
    ).select(*DAILY_COLUMNS)


def latest_report_for_user(daily: DataFrame, user_id: int) -> DataFrame:
    """The newest daily row of one user: zero or one row. The id filter reaches the scan."""
    return latest_report_per_user(daily.where(F.col("user_id") == F.lit(user_id)))


def report_metrics(daily: DataFrame) -> DataFrame:
    """Report figures of every daily row."""
    return daily.select(
        "user_id",
        F.col("session_count").alias("total_sessions"),
        "total_signals",
        (F.col("avg_duration") * F.col("session_count").cast("double")).alias("total_usage_time"),
        F.col("avg_duration").alias("average_session_time"),
        "muscle_groups",
        F.col("avg_accuracy").alias("average_accuracy"),
        F.col("report_date").cast("timestamp_ntz").alias("last_activity"),
        "created_at",
    )


def customer_lookup(ids: DataFrame, live_dim: DataFrame) -> DataFrame:
    """Name and email of every id, '' when the id has no live customer."""
    dim = live_dim.select(F.col("id").alias("user_id"), "name", "email")
    return ids.join(dim, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("name"), F.lit("")).alias("username"),
        F.coalesce(F.col("email"), F.lit("")).alias("email"),
    )


def assemble_reports(
    ids: DataFrame,
    live_dim: DataFrame,
    latest: DataFrame,
    as_of: Column,
    no_data_message: str = NO_DATA_MESSAGE,
) -> DataFrame:
    """A fresh report for every id from its newest daily row and its live customer."""
    names = customer_lookup(ids, live_dim)
    figures = report_metrics(latest).drop("created_at").withColumn("_has", F.lit(True))
    joined = names.join(figures, "user_id", "left")
    has = F.coalesce(F.col("_has"), F.lit(False))

    def fill(c, default):
        return F.when(has, F.col(c)).otherwise(F.lit(default))

    return joined.select(
        "user_id",
        "username",
        "email",
        fill("total_sessions", 0).cast("bigint").alias("total_sessions"),
        fill("total_signals", 0).cast("bigint").alias("total_signals"),
        fill("total_usage_time", 0.0).cast("double").alias("total_usage_time"),
        fill("average_session_time", 0.0).cast("double").alias("average_session_time"),
        fill("muscle_groups", "").alias("muscle_groups"),
        fill("average_accuracy", 0.0).cast("double").alias("average_accuracy"),
        F.when(has, F.col("last_activity")).otherwise(as_of).alias("last_activity"),
        as_of.alias("report_generated_at"),
        has.alias("has_data"),
        F.when(has, F.lit(None).cast("string")).otherwise(F.lit(no_data_message)).alias("message"),
    )


def reports_with_data(reports: DataFrame) -> DataFrame:
    """Only reports with data are stored or linked."""
    return reports.where(F.col("has_data"))


def object_name(user_id: Column) -> Column:
    """Name of a user's stored report object: ``report_<id>.json`` with the id in plain decimal."""
    return F.concat(F.lit("report_"), user_id.cast("string"), F.lit(".json"))


def reports_missing(ids: DataFrame, object_names: DataFrame) -> DataFrame:
    """Ids with no stored object; an unreadable object still counts as present."""
    named = ids.withColumn("object_name", object_name(F.col("user_id")))
    return named.join(object_names.select("object_name"), "object_name", "left_anti").select("user_id")


def report_staleness(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """How far each readable stored report lags behind its user's daily rows.

    ``stored`` holds imported report rows with their ``object_name``; ``latest`` the newest daily
    row per user. A report belongs to the user its object name carries. ``days_behind`` counts
    days from the report's ``last_activity`` to the newest ``report_date`` (null when the user has
    no daily row). A report is ``stale`` when a newer date exists or the newest daily row was
    written after the report was generated (a re-run of a day), and also when the user has a daily
    row but one of the report's times is null (missing or unreadable), since nothing shows that it
    is current. Stored reports are never updated by view requests, so this lists what a forced refresh would change.
    """
    newest = latest.select(
        object_name(F.col("user_id")).alias("object_name"),
        F.col("report_date").alias("newest_report_date"),
        F.col("created_at").alias("newest_created_at"),
    )
    joined = stored.select("object_name", "last_activity", "report_generated_at").join(
        newest, "object_name", "left"
    )
    behind = F.datediff(F.col("newest_report_date"), F.to_date("last_activity"))
    stale = (behind > 0) | (F.col("newest_created_at") > F.col("report_generated_at"))
    undated = F.col("last_activity").isNull() | F.col("report_generated_at").isNull()
    return joined.select(
        "object_name",
        "last_activity",
        "report_generated_at",
        "newest_report_date",
        "newest_created_at",
        behind.alias("days_behind"),
        (F.col("newest_report_date").isNotNull() & (undated | F.coalesce(stale, F.lit(False)))).alias("stale"),
    )


def report_links(objects: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Public link of every stored object, and the user id its name carries."""
    return objects.select(
        "object_name",
        try_cast(F.regexp_extract("object_name", r"^report_(.*)\.json$", 1), "bigint").alias("user_id"),
        F.concat(F.lit(f"http://{host}/"), F.col("bucket"), F.lit("/"), F.col("object_name")).alias("url"),
    )


def link_for(user_id: Column, host: str = DEFAULT_HOST, bucket: str = DEFAULT_BUCKET) -> Column:
    return F.concat(F.lit(f"http://{host}/{bucket}/"), object_name(user_id))


def muscle_rows(latest: DataFrame) -> DataFrame:
    """One row per comma-separated piece of each latest muscle list, white space stripped."""
    pieces = latest.select("user_id", F.posexplode(F.split(F.col("muscle_groups"), ",", -1)).alias("pos", "piece"))
    return pieces.select("user_id", F.col("pos").cast("int").alias("pos"), strip_space(F.col("piece")).alias("muscle"))


def display_labels(reports: DataFrame) -> DataFrame:
    """Page labels of each report: durations, accuracy and dates."""
    return reports.select(
        "object_name",
        labels.duration_label(F.col("total_usage_time")).alias("total_time_label"),
        labels.duration_label(F.col("average_session_time")).alias("mean_time_label"),
        labels.accuracy_label(F.col("average_accuracy")).alias("accuracy_label"),
        labels.date_label(F.col("last_activity")).alias("last_activity_label"),
        labels.date_label(F.col("report_generated_at")).alias("generated_label"),
    )


def times_to_iso(reports: DataFrame) -> DataFrame:
    return reports.select(
        "object_name",
        iso_text(F.col("last_activity")).alias("last_activity_iso"),
        iso_text(F.col("report_generated_at")).alias("report_generated_at_iso"),
    )
