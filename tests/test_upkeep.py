"""Jobs that keep stored tables and documents in order. All rows are made up for the tests."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from myolake.operators.reconcile import reconcile_customers
from myolake.plans import purge, table_jobs
from myolake.schemas import CRM_CUSTOMERS, DIM_CUSTOMERS
from myolake.sources.report_docs import ReportStore, writer_address
from myolake.sources.tables import Tables
from myolake.streaming import cdc_dimension, user_summary
from myolake.streaming.files import file_stream

ROWS = StructType([StructField("user_id", LongType()), StructField("note", StringType())])


def test_every_kind_of_disagreement_is_named(spark):
    def customer(i, **other):
        return {"id": i, "name": "Ann", "email": "a@b", "age": Decimal("40.00"), "gender": "F", "country": "NA", "address": "x", "phone": "1"} | other

    same, empty = [customer(i) for i in range(1, 3000)], {"name": None, "age": None}
    crm = same + [customer(5000, **empty), customer(5001), customer(5002), customer(5003, name="ann", phone=None), customer(9000)]
    captured = [c | {"is_deleted": 0} for c in same] + [
        customer(5000, name="", age=Decimal("0.00"), is_deleted=0),
        customer(5002, is_deleted=1),
        customer(5003, is_deleted=0),
        customer(5004, is_deleted=0),
        customer(5005, is_deleted=1),
        customer(9000, name="", is_deleted=1),
    ]
    found = reconcile_customers(spark.createDataFrame(crm, CRM_CUSTOMERS), spark.createDataFrame(captured, DIM_CUSTOMERS))
    assert {r["id"]: (r["status"], r["differing_columns"]) for r in found.collect()} == {
        5001: ("not_captured", []),
        5002: ("deleted", []),
        5003: ("different", ["name", "phone"]),
        5004: ("not_in_crm", []),
        9000: ("deleted", []),
    }
    assert reconcile_customers(spark.createDataFrame([], CRM_CUSTOMERS), spark.createDataFrame([], DIM_CUSTOMERS)).count() == 0


def _purgeable(spark, folder, rows):
    for part in rows:
        spark.createDataFrame(part, ROWS).coalesce(1).write.mode("append").parquet(folder)
    user = F.col("user_id")
    return purge.Purged(folder, ROWS, user, user, "rows")


def test_purge_rewrites_only_files_with_deleted_customers(spark, tmp_path):
    table = _purgeable(spark, str(tmp_path / "t"), [[(1, "a"), (1, "a"), (2, "b")], [(3, "c"), (None, "d")], [(2, "e")]])
    gone, root = spark.createDataFrame([(2,), (9,)], "user_id long"), str(tmp_path / "out")
    before = set(spark.read.parquet(table.source).inputFiles())
    first = purge.purge_customers(spark, gone, {"t": table}, root, str(tmp_path / "run1"))
    assert {tuple(r) for r in first.collect()} == {(2, 2), (9, 0)}
    left = purge.read_purged(spark, root, "t", table)
    assert sorted(left.collect(), key=str) == sorted([(1, "a"), (1, "a"), (3, "c"), (None, "d")], key=str)
    assert len(set(left.inputFiles()) & before) == 1
    second = purge.purge_customers(spark, gone, {"t": table}, root, str(tmp_path / "run2"))
    assert {tuple(r) for r in second.collect()} == {(2, 0), (9, 0)} and purge.read_purged(spark, root, "t", table).count() == 4


def test_a_purge_that_breaks_off_publishes_nothing(spark, tmp_path):
    good = _purgeable(spark, str(tmp_path / "good"), [[(1, "a"), (2, "b")]])
    bad = _purgeable(spark, str(tmp_path / "bad"), [[(1, "a"), (2, "b")]])
    bad = bad._replace(owner=F.when(F.col("note") == "b", F.raise_error(F.lit("unreadable"))).otherwise(F.col("user_id")))
    gone, root = spark.createDataFrame([(2,)], "user_id long"), str(tmp_path / "out")
    with pytest.raises(Exception, match="unreadable"):
        purge.purge_customers(spark, gone, {"good": good, "bad": bad}, root, str(tmp_path / "run"))
    assert purge.read_purged(spark, root, "good", good).count() == 2


def test_second_purge_finds_nothing(spark, tables_odd, tmp_path):
    first = table_jobs.deleted_customers_purge(spark, tables_odd, output_dir=str(tmp_path)).collect()
    second = table_jobs.deleted_customers_purge(spark, tables_odd, output_dir=str(tmp_path)).collect()
    assert any(sum(r[1:]) for r in first) and {r["user_id"]: r[1:] for r in second} == {r["user_id"]: (0, 0, 0, 0) for r in first}


def test_repair_leaves_readable_documents_alone(spark, tables_odd, tmp_path):
    raw = Tables(spark, tables_odd).stored_report_docs
    first = table_jobs.stored_reports_repair(spark, tables_odd, output_dir=str(tmp_path)).collect()
    repaired = {r["object_name"] for r in first if r["repaired"]}
    before = {r["object_name"]: tuple(r) for r in raw.collect()}
    after = {r["object_name"]: tuple(r) for r in ReportStore(spark, str(tmp_path), base=raw).objects().collect()}
    assert repaired and set(after) == set(before) and {n for n in after if after[n] != before[n]} == repaired
    assert {p.name for p in (tmp_path / "files").iterdir()} >= repaired
    second = table_jobs.stored_reports_repair(spark, tables_odd, output_dir=str(tmp_path)).collect()
    assert len(second) == len(first) and not any(r["repaired"] for r in second)


def test_backfill_in_several_batches_gives_the_same_tables(spark, tables_odd, tmp_path):
    tables, as_of = Tables(spark, tables_odd), "2024-04-01 00:00:00"
    for name in ("crm_cdc_messages", "emg_readings"):
        getattr(tables, name).repartition(5).write.parquet(str(tmp_path / name))

    def messages(files):
        state = str(tmp_path / f"dimension-{files}")
        stream = cdc_dimension.message_stream(spark, str(tmp_path / "crm_cdc_messages"), files)
        cdc_dimension.run_customer_dimension(spark, stream, state, as_of).awaitTermination()
        return sorted(cdc_dimension.read_dimension(spark, state).collect()), len(list((tmp_path / f"dimension-{files}").rglob("log/batch=*")))

    (many, batches), (one, single) = messages(2), messages(None)
    assert many == one and (batches, single) == (3, 1)
    state = str(tmp_path / "summary")
    stream = file_stream(spark, tables.emg_readings.schema, str(tmp_path / "emg_readings"), max_bytes=1)
    user_summary.run_partials(spark, stream, state).awaitTermination()
    live = table_jobs.dim_live_customers(spark, tables_odd)
    found = user_summary.read_summary(spark, state, live)
    assert sorted(found.collect()) == sorted(table_jobs.user_summary_stream(spark, tables_odd).collect())
    assert len(list((tmp_path / "summary" / "checkpoint" / "commits").glob("[0-9]*"))) >= 5


def test_addresses_for_the_file_writer():
    assert writer_address("/shared/reports") == "/shared/reports"
    assert writer_address("hdfs://host:8020/reports") == "hdfs://host:8020/reports"
    assert writer_address("s3a://bucket/reports") == "s3://bucket/reports"
    local = writer_address("s3a://bucket/reports", "http://store:9000")
    assert local == "s3://bucket/reports?scheme=http&endpoint_override=store%3A9000"
