"""Jobs over a folder of raw tables: each takes ``(spark, tables_dir)`` and returns its result.

``tables_dir`` holds the seven raw tables as ``<name>.parquet``. Jobs that write (marts,
snapshots, documents, streams) return their output read back. Those with an ``output_dir`` keep it
there for the next run: a mart replaces the previous one, a stream goes on where it stopped and
stored reports are found again. Without it they write under a fresh run folder inside the cluster's
``spark.checkpoint.dir``. ``as_of`` stands in for "now" so that results are reproducible.
"""

import secrets
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from myolake import DEFAULT_AS_OF
from myolake.functions.numbers import truncated_integer_or_zero
from myolake.functions.times import as_of_literal
from myolake.operators import activity, cdc, history
from myolake.operators import reports as rep
from myolake.operators import telemetry as tel
from myolake.operators import usage
from myolake.operators.dropout import HORIZON, activity_periods
from myolake.operators.dropout import dropout_risk as rate_dropout
from myolake.operators.reconcile import reconcile_customers
from myolake.operators.research import SHARED_BY, research_rows
from myolake.operators.sizing import tasks_for
from myolake.plans import mart as mart_plan
from myolake.plans import report_jobs
from myolake.plans import summary as summary_plan
from myolake.plans import telemetry_reports
from myolake.plans.purge import Purged, purge_customers
from myolake.plans.tables_io import append_daily_reports, clustered_write
from myolake.schemas import DAILY_USAGE_REPORTS, DIM_CUSTOMERS, EMG_FEED_TEXT, EMG_READINGS, REPORT_COLUMNS, STORED_REPORT_DOCS
from myolake.session import run_folder
from myolake.sources import csv_io
from myolake.sources.report_docs import ReportStore, import_reports, report_objects, unreadable_objects
from myolake.sources.tables import Tables
from myolake.streaming import cdc_dimension, enrich, topic_filter
from myolake.streaming import user_summary as summary_stream

TELEMETRY_ORDER = ["user_id", "prosthesis_type", "signal_time"]


def _src(tables: Tables, name: str) -> tuple:
    folder, glob = tables.stream_source(name)
    return folder, None, glob


# ---- change capture and the customer dimension -------------------------------------------------


def _classified(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """Decoded customer-topic messages, re-sent copies included. A copy decodes to the same row
    as its original, so each job drops copies where it is cheapest: newest-version work needs
    no de-duplication at all, and the others de-duplicate their (narrower or fewer) output rows
    instead of the raw log."""
    return cdc.classify_changes(cdc.topic_messages(Tables(spark, tables_dir).crm_cdc_messages), as_of_literal(as_of))


def cdc_topic_filter(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Customer-topic messages, each (partition, offset) once, tombstones kept: the streaming
    subscription run over the whole log, read back from its delivered table."""
    tables = Tables(spark, tables_dir)
    root = output_dir or run_folder(spark, "topic-filter")
    topic_filter.run_topic_filter(
        spark, cdc_dimension.message_stream(spark, *_src(tables, "crm_cdc_messages")), root
    ).awaitTermination()
    return topic_filter.read_delivered(spark, root)


def cdc_decode_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed, flagged customer versions of every decodable change message, each message once.

    Re-sent copies decode to identical rows, so they are dropped after decoding: the shuffle
    carries typed rows instead of the raw JSON."""
    versions = cdc.decoded_versions(_classified(spark, tables_dir, as_of))
    versions = versions.dropDuplicates(["kafka_partition", "seq"])
    return versions.select("kafka_partition", *[c for c in versions.columns if c != "kafka_partition"])


def cdc_rejects(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Change messages that cannot be decoded, with the reason, each message once.

    Copies are dropped after the rejects are picked out, so only the few rejected rows shuffle."""
    rejected = cdc.rejected_messages(_classified(spark, tables_dir, as_of))
    return rejected.dropDuplicates(["kafka_partition", "kafka_offset"])


def latest_dimension(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return cdc.latest_versions(cdc.decoded_versions(_classified(spark, tables_dir, as_of)))


def dim_latest_version(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Batch rebuild of the dimension: newest version of every id, deletes kept as flagged rows."""
    return cdc.published(latest_dimension(spark, tables_dir, as_of))


def dim_live_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The live dimension: newest version per id, then deleted ids removed."""
    return cdc.live_customers(dim_latest_version(spark, tables_dir, as_of))


def cdc_customer_dimension(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Streaming dimension over the whole change log, run to completion, read back."""
    tables = Tables(spark, tables_dir)
    state = output_dir or run_folder(spark, "customer-dimension")
    query = cdc_dimension.run_customer_dimension(
        spark, cdc_dimension.message_stream(spark, *_src(tables, "crm_cdc_messages")), state, as_of
    )
    query.awaitTermination()
    return cdc_dimension.read_dimension(spark, state)


def dimension_changes(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    """What the last ``days`` days of the customer topic did to the live dimension: customers
    added, removed and changed between the dimension as it stood ``days`` days before the newest
    message and as it stands after it. The window's end is a scalar subquery over two columns of
    the topic, so the whole review stays one plan."""
    raw = Tables(spark, tables_dir).crm_cdc_messages
    end = raw.where(F.col("topic") == cdc.CUSTOMERS_TOPIC).agg(F.max("msg_ts")).scalar()
    start = end - F.make_dt_interval(days=F.lit(int(days)))
    versions = cdc.timed_versions(cdc.classify_changes(cdc.topic_messages(raw), as_of_literal(as_of)))
    return cdc.dimension_changes(versions, start, end)


def customer_history(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every version of every customer with the period in which it was in force."""
    return history.customer_history(cdc.timed_versions(_classified(spark, tables_dir, as_of)))


def usage_by_country(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly active patients and signals per country and device type, with all subtotals."""
    return history.usage_by_country(Tables(spark, tables_dir).emg_readings, customer_history(spark, tables_dir, as_of))


# ---- telemetry aggregates -----------------------------------------------------------------------


def telemetry_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.user_stats(Tables(spark, tables_dir).emg_readings)


def muscle_usage_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.muscle_histogram(Tables(spark, tables_dir).emg_readings)


def muscle_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.muscle_list(Tables(spark, tables_dir).emg_readings)


def muscle_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.muscle_distinct(Tables(spark, tables_dir).emg_readings)


def patient_activity_mart(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The nightly mart, published as a new version under a run folder."""
    tables = Tables(spark, tables_dir)
    return mart_plan.refresh_mart(
        spark, tables.crm_customers, tables.emg_readings, output_dir or run_folder(spark, "patient-activity-mart")
    )


def user_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    live = dim_live_customers(spark, tables_dir, as_of)
    return summary_plan.user_summary(Tables(spark, tables_dir).emg_readings, live)


def telemetry_join_customers(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    live = dim_live_customers(spark, tables_dir, as_of)
    return tel.join_live_customers(Tables(spark, tables_dir).emg_readings, live)


def user_summary_stream(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Streaming summary: backfill and follow the telemetry, then read against the live dimension."""
    tables = Tables(spark, tables_dir)
    state = output_dir or run_folder(spark, "user-summary")
    query = summary_stream.run_partials(
        spark, summary_stream.telemetry_stream(spark, *_src(tables, "emg_readings")), state
    )
    query.awaitTermination()
    return summary_stream.read_summary(spark, state, dim_live_customers(spark, tables_dir, as_of))


def telemetry_enrich_stream(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Streaming enrichment of telemetry blocks with the dimension the CDC stream maintains."""
    tables = Tables(spark, tables_dir)
    out = output_dir or run_folder(spark, "telemetry-enrichment")
    dim_state = f"{out}/dimension"
    cdc_dimension.run_customer_dimension(
        spark, cdc_dimension.message_stream(spark, *_src(tables, "crm_cdc_messages")), dim_state, as_of
    ).awaitTermination()
    enrich.run_enrichment(
        spark,
        summary_stream.telemetry_stream(spark, *_src(tables, "emg_readings")),
        lambda ids: cdc_dimension.read_dimension(spark, dim_state, ids),
        f"{out}/rows",
        f"{out}/checkpoint",
    ).awaitTermination()
    return enrich.read_enriched(spark, f"{out}/rows")


def daily_usage_rollup(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily per-user usage rows from raw telemetry, appended to a daily report table."""
    rows = tel.daily_usage(Tables(spark, tables_dir).emg_readings, as_of_literal(as_of))
    target = f"{run_folder(spark, 'daily-usage')}/daily"
    return append_daily_reports(spark, rows, target, as_of_literal(as_of), materialize=True)


def telemetry_quality_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data-quality figures of the telemetry feed."""
    tables = Tables(spark, tables_dir)
    return tel.quality_by_day(tables.emg_readings, tables.crm_customers)


def usage_sessions(spark: SparkSession, tables_dir: str, gap: timedelta = usage.GAP) -> DataFrame:
    """Every user's usage sessions: signals that follow each other without a pause longer than ``gap``."""
    telemetry = Tables(spark, tables_dir).emg_readings
    tasks = tasks_for(telemetry)
    return usage.usage_sessions(usage.usage_slots(telemetry, gap, tasks), gap, tasks)


def usage_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users are still active in each week after the one they began in."""
    return activity.usage_retention(Tables(spark, tables_dir).emg_readings)


def signal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the signal of every user's muscles changes over time."""
    return activity.signal_trends(Tables(spark, tables_dir).emg_readings)


def monthly_usage_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage totals per user and calendar month."""
    return activity.monthly_usage(Tables(spark, tables_dir).daily_usage_reports)


def dropout_risk(
    spark: SparkSession, tables_dir: str, cutoff: datetime | None = None, horizon: timedelta = HORIZON
) -> DataFrame:
    """Every user's risk of having no signal within ``horizon`` after ``cutoff``, which is one horizon
    before the latest signal if not given."""
    telemetry = Tables(spark, tables_dir).emg_readings
    if cutoff is None:
        latest = telemetry.agg(F.max("signal_time")).first()[0]
        cutoff = (latest or datetime(1970, 1, 1)) - horizon
    folder = f"{run_folder(spark, 'dropout-risk')}/users"
    periods = activity_periods(telemetry, F.lit(str(cutoff)).cast("timestamp_ntz"), horizon)
    periods.write.parquet(folder)
    return rate_dropout(spark.read.schema(periods.schema).parquet(folder), horizon)


def research_export(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_AS_OF,
    output_dir: str | None = None,
    secret: bytes | None = None,
    shared_by: int = SHARED_BY,
) -> DataFrame:
    """Telemetry under pseudonyms, written as a table of its own and read back.

    Exports under the same secret use the same pseudonyms. Without one, each export has its own."""
    live = dim_live_customers(spark, tables_dir, as_of)
    rows = research_rows(Tables(spark, tables_dir).emg_readings, live, secret or secrets.token_bytes(32), shared_by)
    target = output_dir or f"{run_folder(spark, 'research-export')}/signals"
    # Ordered by pseudonym, as the order that joins leave behind would follow the customer ids.
    rows.sortWithinPartitions("pseudonym").write.parquet(target)
    return spark.read.schema(rows.schema).parquet(target)


def crm_dimension_reconcile(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers on whom the CRM extract and the dimension built from its changes disagree."""
    return reconcile_customers(Tables(spark, tables_dir).crm_customers, _stored_dimension(spark, tables_dir, as_of))


def _stored_dimension(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    """The latest dimension as a table, for jobs that read it several times."""
    folder = f"{run_folder(spark, 'dimension')}/customers"
    dim_latest_version(spark, tables_dir, as_of).write.parquet(folder)
    return spark.read.schema(DIM_CUSTOMERS).parquet(folder)


def deleted_customers_purge(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """Rows removed per deleted customer from telemetry, upload lines, daily rows and stored reports.

    The purged tables are published under ``output_dir``, where the next run goes on from them. The
    dimension keeps its delete markers."""
    tables, user = Tables(spark, tables_dir), F.col("user_id")
    purged = {
        "emg_readings": Purged(tables.path("emg_readings"), EMG_READINGS, user, user, "telemetry_rows"),
        "emg_feed_text": Purged(tables.path("emg_feed_text"), EMG_FEED_TEXT, truncated_integer_or_zero(user), user, "feed_lines"),
        "daily_usage_reports": Purged(tables.path("daily_usage_reports"), DAILY_USAGE_REPORTS, user, user, "daily_rows"),
        "stored_report_docs": Purged(
            tables.path("stored_report_docs"), STORED_REPORT_DOCS, F.col("object_name"), rep.object_name(user), "stored_reports"
        ),
    }
    deleted = _stored_dimension(spark, tables_dir, as_of).where("is_deleted = 1").select(F.col("id").alias("user_id"))
    run = run_folder(spark, "customer-purge")
    return purge_customers(spark, deleted, purged, output_dir or f"{run}/tables", run)


# ---- raw telemetry text and layouts -------------------------------------------------------------


def clean_signal_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tel.clean_signal_times(Tables(spark, tables_dir).emg_feed_text)


def telemetry_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed telemetry from upload lines, stored clustered by user, type and time, read back."""
    typed = tel.ingest_feed(Tables(spark, tables_dir).emg_feed_text)
    path = f"{run_folder(spark, 'telemetry-feed')}/telemetry"
    # The range sampler would re-run the text parsing; parse once into the checkpoint folder.
    clustered_write(typed, TELEMETRY_ORDER, path, materialize=True)
    return spark.read.parquet(path)


def telemetry_clustered_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The telemetry table rewritten clustered by its lookup key, read back."""
    path = f"{run_folder(spark, 'telemetry-clustered')}/telemetry"
    clustered_write(Tables(spark, tables_dir).emg_readings, TELEMETRY_ORDER, path)
    return spark.read.schema(EMG_READINGS).parquet(path)


def customers_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table exported as hand-off CSV and imported back."""
    customers = Tables(spark, tables_dir).crm_customers
    return csv_io.csv_roundtrip(spark, customers, f"{run_folder(spark, 'customers-csv')}/customers")


# ---- reports -----------------------------------------------------------------------------------


def eligible_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.eligible_requests(Tables(spark, tables_dir).report_requests)


def latest_report_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.latest_report_per_user(Tables(spark, tables_dir).daily_usage_reports)


def latest_report_for_user(spark: SparkSession, tables_dir: str, user_id: int = 1) -> DataFrame:
    return rep.latest_report_for_user(Tables(spark, tables_dir).daily_usage_reports, user_id)


def report_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.report_metrics(Tables(spark, tables_dir).daily_usage_reports)


def report_muscle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.muscle_rows(rep.latest_report_per_user(Tables(spark, tables_dir).daily_usage_reports))


def customer_lookup(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    ids = rep.requested_ids(Tables(spark, tables_dir).report_requests)
    return rep.customer_lookup(ids, dim_live_customers(spark, tables_dir, as_of))


def report_assemble(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return report_jobs.fresh_reports(
        tables.report_requests,
        dim_live_customers(spark, tables_dir, as_of),
        tables.daily_usage_reports,
        as_of_literal(as_of),
    )


def reports_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = Tables(spark, tables_dir)
    return rep.reports_missing(rep.requested_ids(tables.report_requests), tables.stored_report_docs)


def report_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.report_links(Tables(spark, tables_dir).stored_report_docs)


def report_docs_import(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Typed reports of every readable stored document; the unreadable ones are listed in the
    run folder's ``unreadable`` table."""
    docs = Tables(spark, tables_dir).stored_report_docs
    unreadable_objects(docs).write.parquet(f"{run_folder(spark, 'report-import')}/unreadable")
    return import_reports(docs, as_of_literal(as_of))


def _imported(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return import_reports(Tables(spark, tables_dir).stored_report_docs, as_of_literal(as_of))


def report_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable stored report with how far it lags its user's newest daily row."""
    tables = Tables(spark, tables_dir)
    return rep.report_staleness(
        import_reports(tables.stored_report_docs, F.lit(None).cast("timestamp_ntz")),
        rep.latest_report_per_user(tables.daily_usage_reports),
    )


def report_times_to_iso(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.times_to_iso(_imported(spark, tables_dir, as_of))


def report_display_labels(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return rep.display_labels(_imported(spark, tables_dir, as_of))


def report_docs_export(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Imported reports written back as whole documents, then read by the import rules."""
    reports = _imported(spark, tables_dir, as_of)
    store = ReportStore(spark, run_folder(spark, "report-docs"))
    store.write(report_objects(reports, rep.DEFAULT_BUCKET, as_of_literal(as_of), name=F.col("object_name")))
    return import_reports(store.objects(), as_of_literal(as_of))


def _report_inputs(spark: SparkSession, tables_dir: str, as_of: str, output_dir: str | None):
    tables = Tables(spark, tables_dir)
    store = ReportStore(spark, output_dir or run_folder(spark, "report-store"), base=tables.stored_report_docs)
    return tables, store, dim_live_customers(spark, tables_dir, as_of)


def user_reports(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    tables, store, live = _report_inputs(spark, tables_dir, as_of, output_dir)
    return report_jobs.view_reports(
        spark, tables.report_requests, live, tables.daily_usage_reports, store, as_of_literal(as_of),
        run_folder(spark, "user-reports"),
    )


def publish_reports(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    tables, store, live = _report_inputs(spark, tables_dir, as_of, output_dir)
    return report_jobs.publish_reports(
        spark, tables.report_requests, live, tables.daily_usage_reports, store, as_of_literal(as_of),
        run_folder(spark, "publish-reports"),
    )


def reports_force_refresh(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    tables, store, live = _report_inputs(spark, tables_dir, as_of, output_dir)
    return report_jobs.refresh_reports(
        spark, tables.report_requests, live, tables.daily_usage_reports, store, as_of_literal(as_of),
        run_folder(spark, "refresh-reports"),
    ).select(*REPORT_COLUMNS)


def reports_from_telemetry(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """The nightly way from raw telemetry to a stored report for every live customer with signals.

    With an ``output_dir`` the next run reads only telemetry files that are new since."""
    root = output_dir or run_folder(spark, "telemetry-reports")
    telemetry = summary_stream.telemetry_stream(spark, *_src(Tables(spark, tables_dir), "emg_readings"))
    telemetry_reports.update_daily_usage(spark, telemetry, root, as_of)
    return telemetry_reports.store_customer_reports(
        spark,
        telemetry_reports.read_daily_usage(spark, root),
        dim_live_customers(spark, tables_dir, as_of),
        ReportStore(spark, f"{root}/reports"),
        as_of,
        run_folder(spark, "customer-reports"),
    )


def stored_reports_repair(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, output_dir: str | None = None
) -> DataFrame:
    """The readable stored reports after those that could not be read were made anew."""
    tables, store, live = _report_inputs(spark, tables_dir, as_of, output_dir)
    return report_jobs.repair_reports(
        spark, live, tables.daily_usage_reports, store, as_of_literal(as_of), run_folder(spark, "report-repair")
    )
