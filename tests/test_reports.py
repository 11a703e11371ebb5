"""Report jobs on small made-up tables: ties, defaults, stored-report reuse, publishing, refresh."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from myolake.functions.times import as_of_literal
from myolake.operators import reports as rep
from myolake.plans import mart as mart_plan
from myolake.plans import report_jobs
from myolake.schemas import CRM_CUSTOMERS, DAILY_USAGE_REPORTS, EMG_READINGS, REPORT_REQUESTS, STORED_REPORT_DOCS
from myolake.sources.report_docs import ReportStore, import_reports, report_objects, unreadable_objects

T0 = dt.datetime(2024, 1, 20, 2, 0)
DIM_SCHEMA = "id bigint, name string, email string, age decimal(5,2), gender string, country string, is_deleted int"


def _as_of():
    return as_of_literal("2024-04-01 00:00:00")


def _daily(spark, rows):
    return spark.createDataFrame(rows, DAILY_USAGE_REPORTS)


def _requests(spark, headers, route="/reports"):
    return spark.createDataFrame(
        [(i, route, h, T0) for i, h in enumerate(headers)], REPORT_REQUESTS
    )


def test_seed_rows_give_the_expected_report_figures(spark):
    # The two-user, five-day seed pattern: the newest day wins, totals are that day's figures.
    rows = []
    for day, (s1, g1, d1, a1), (s2, g2, d2, a2) in zip(
        range(15, 20),
        [(8, 12, 3000.0, 0.8), (9, 13, 3100.0, 0.82), (10, 14, 3200.0, 0.84), (10, 15, 3250.0, 0.85), (11, 16, 3300.0, 0.87)],
        [(5, 9, 3000.0, 0.8), (6, 10, 3100.0, 0.85), (6, 11, 3200.0, 0.86), (7, 11, 3300.0, 0.88), (7, 12, 3400.0, 0.89)],
    ):
        rows.append((1, dt.date(2024, 1, day), g1, d1, "Biceps,Triceps", s1, a1, T0))
        rows.append((2, dt.date(2024, 1, day), g2, d2, "Quadriceps", s2, a2, T0))
    latest = {r["user_id"]: r for r in rep.report_metrics(rep.latest_report_per_user(_daily(spark, rows))).collect()}
    assert (latest[1]["total_sessions"], latest[1]["total_signals"], latest[1]["total_usage_time"]) == (11, 16, 36300.0)
    assert (latest[2]["total_sessions"], latest[2]["total_signals"], latest[2]["total_usage_time"]) == (7, 12, 23800.0)
    assert latest[1]["last_activity"] == dt.datetime(2024, 1, 19)


def test_latest_row_ties(spark):
    d = dt.date(2024, 1, 19)
    rows = [
        (1, d, 5, 10.0, "a", 1, 0.5, T0),
        (1, d, 9, 10.0, "a", 1, 0.5, T0 + dt.timedelta(hours=1)),
        (1, d, 7, 10.0, "a", 1, 0.5, T0 + dt.timedelta(hours=1)),
        (1, d - dt.timedelta(days=1), 99, 10.0, "a", 1, 0.5, T0 + dt.timedelta(days=5)),
        (2, d, 5, 10.0, "b", 1, 0.5, T0),
        (2, d, 5, 10.0, "b", 1, 0.5, T0),
    ]
    daily = _daily(spark, rows)
    got = {r["user_id"]: r for r in rep.latest_report_per_user(daily).collect()}
    assert got[1]["total_signals"] == 9 and len(got) == 2
    one = rep.latest_report_for_user(daily, 1).collect()
    assert len(one) == 1 and one[0].asDict() == got[1].asDict()
    assert rep.latest_report_for_user(daily, 3).count() == 0


def test_assembled_reports_defaults(spark):
    ids = spark.createDataFrame([(1,), (2,), (3,)], "user_id bigint")
    dim = spark.createDataFrame([(1, "Ann", "a@x", None, "F", "NA", 0)], DIM_SCHEMA)
    daily = _daily(spark, [(2, dt.date(2024, 1, 19), 4, 100.0, "x", 3, 0.9, T0)])
    got = {r["user_id"]: r for r in rep.assemble_reports(ids, dim, rep.latest_report_per_user(daily), _as_of()).collect()}
    assert got[1]["username"] == "Ann" and not got[1]["has_data"] and got[1]["message"] == "No report data yet"
    assert got[1]["last_activity"] == dt.datetime(2024, 4, 1) and got[1]["muscle_groups"] == ""
    assert got[2]["has_data"] and got[2]["username"] == "" and got[2]["total_usage_time"] == 300.0
    assert got[2]["message"] is None and got[2]["report_generated_at"] == dt.datetime(2024, 4, 1)
    assert not got[3]["has_data"]


def _store_with(spark, tmp_path, docs):
    base = spark.createDataFrame(
        [(name, "reports", T0, body) for name, body in docs], STORED_REPORT_DOCS
    )
    return ReportStore(spark, str(tmp_path / "store"), base=base)


def test_view_reports_reuse_stored_and_store_fresh(spark, tmp_path):
    # Made-up stored documents: one stale readable report and one cut-short body.
    stale = json.dumps({"user_id": 1, "username": "Old Name", "total_signals": 3, "last_activity": "2024-01-19"})
    store = _store_with(spark, tmp_path, [("report_1.json", stale), ("report_2.json", '{"user_id": 2, "username": "Жу')])
    daily = _daily(spark, [(1, dt.date(2024, 3, 1), 50, 10.0, "x", 2, 0.5, T0), (3, dt.date(2024, 3, 1), 5, 1.0, "y", 1, 0.5, T0)])
    dim = spark.createDataFrame([(1, "Ann", "a@x", None, "F", "NA", 0), (3, "Cy", "c@x", None, "M", "NA", 0)], DIM_SCHEMA)
    requests = _requests(spark, ["1", "2", " 3", "4", "abc"])
    run = str(tmp_path / "run1")
    out = {r["request_user_id"]: r for r in report_jobs.view_reports(spark, requests, dim, daily, store, _as_of(), run).collect()}
    assert set(out) == {1, 3, 4}
    assert out[1]["username"] == "Old Name" and out[1]["total_signals"] == 3
    assert out[3]["has_data"] and out[3]["username"] == "Cy"
    assert not out[4]["has_data"]
    failed = spark.read.parquet(f"{run}/failed").collect()
    assert [r["request_user_id"] for r in failed] == [2]
    names = {r["object_name"] for r in store.objects().collect()}
    assert names == {"report_1.json", "report_2.json", "report_3.json"}
    again = report_jobs.view_reports(spark, requests, dim, daily, store, _as_of(), str(tmp_path / "run2"))
    assert {r["request_user_id"]: r["username"] for r in again.collect()}[3] == "Cy"
    assert store.objects().count() == 3


def test_publish_twice_writes_nothing_the_second_time(spark, tmp_path):
    store = _store_with(spark, tmp_path, [("report_1.json", "not json")])
    daily = _daily(spark, [(3, dt.date(2024, 3, 1), 5, 1.0, "y", 1, 0.5, T0)])
    dim = spark.createDataFrame([(3, "Жанна", "c@x", None, "M", "NA", 0)], DIM_SCHEMA)
    requests = _requests(spark, ["1", "3", "4", "0"], route="/reports/generate")
    first = {r["user_id"]: (r["status"], r["url"]) for r in report_jobs.publish_reports(
        spark, requests, dim, daily, store, _as_of(), str(tmp_path / "p1")).collect()}
    assert first == {
        1: ("linked", "http://localhost:8888/reports/report_1.json"),
        3: ("stored", "http://localhost:8888/reports/report_3.json"),
        4: ("no_data", None),
    }
    documents = {r["object_name"]: r["body"] for r in store._written().collect()}
    files = {f.name: f.read_text("utf-8") for f in (tmp_path / "store" / "files").glob("report_*")}
    assert list(files) == ["report_3.json"] and files == documents
    assert json.loads(files["report_3.json"])["username"] == "Жанна"
    written = store._written().count()
    second = {r["user_id"]: r["status"] for r in report_jobs.publish_reports(
        spark, requests, dim, daily, store, _as_of(), str(tmp_path / "p2")).collect()}
    assert second == {1: "linked", 3: "linked", 4: "no_data"}
    assert store._written().count() == written


def test_refresh_overwrites_only_users_with_data(spark, tmp_path):
    store = _store_with(spark, tmp_path, [("report_3.json", json.dumps({"user_id": 3, "username": "stale"})),
                                          ("report_9.json", json.dumps({"user_id": 9}))])
    daily = _daily(spark, [(3, dt.date(2024, 3, 1), 5, 1.0, "y", 1, 0.5, T0)])
    dim = spark.createDataFrame([(3, "Cy", "c@x", None, "M", "NA", 0)], DIM_SCHEMA)
    out = report_jobs.refresh_reports(spark, _requests(spark, ["3", "4"]), dim, daily, store, _as_of(), str(tmp_path / "r"))
    assert [r["user_id"] for r in out.collect()] == [3]
    docs = {r["object_name"]: r for r in import_reports(store.objects(), _as_of()).collect()}
    assert docs["report_3.json"]["username"] == "Cy" and docs["report_9.json"]["user_id"] == 9
    assert [f.name for f in (tmp_path / "store" / "files").glob("report_*")] == ["report_3.json"]


def test_documents_round_trip_whole(spark, tmp_path):
    # Made-up report with Cyrillic text, a quote and a null message.
    reports = spark.createDataFrame(
        [(7, 'Жанна "Ж"', "ж@x", 2, 3, 4.5, 2.25, "Бицепс,Triceps", 0.875,
          dt.datetime(2024, 1, 19), dt.datetime(2024, 4, 1, 0, 0, 0, 123456), True, None)],
        "user_id bigint, username string, email string, total_sessions bigint, total_signals bigint, total_usage_time double, average_session_time double, muscle_groups string, average_accuracy double, last_activity timestamp_ntz, report_generated_at timestamp_ntz, has_data boolean, message string",
    )
    objects = report_objects(reports, "reports", _as_of())
    body = objects.collect()[0]["body"]
    assert "Жанна" in body and '"message":null' in body
    back = import_reports(objects, _as_of()).drop("object_name").collect()[0]
    assert back.asDict() == reports.collect()[0].asDict()
    empty = spark.createDataFrame([("report_0.json", "reports", T0, "{}")], STORED_REPORT_DOCS)
    row = import_reports(empty, _as_of()).collect()[0]
    assert (row["user_id"], row["username"], row["has_data"], row["message"]) == (0, "", False, None)
    assert row["last_activity"] == dt.datetime(2024, 4, 1)
    assert unreadable_objects(empty).count() == 0


def test_muscle_rows_split_and_trim(spark):
    latest = spark.createDataFrame([(1, "a, b"), (2, ""), (3, "x ,y, x,")], "user_id bigint, muscle_groups string")
    got = sorted((r["user_id"], r["pos"], r["muscle"]) for r in rep.muscle_rows(latest).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (2, 0, ""), (3, 0, "x"), (3, 1, "y"), (3, 2, "x"), (3, 3, "")]


def test_mart_rules_and_guard(spark, tmp_path):
    customers = spark.createDataFrame(
        [(1, None, "a@x", 41.9, "F", "NA", "addr", "ph"), (2, "Bo", None, None, None, None, None, None)],
        "id bigint, name string, email string, age double, gender string, country string, address string, phone string",
    ).select(*[F.col(f.name).cast(f.dataType) for f in CRM_CUSTOMERS.fields])
    telemetry = spark.createDataFrame(
        [(1, "arm", "b", 100, 1000, 1.0, T0), (1, "arm", "a", 200, 2000, 2.0, None), (1, "arm", "b", 50, 3000, 3.0, T0),
         (99, "arm", "a", 1, 1, 1.0, T0)],
        "user_id bigint, prosthesis_type string, muscle_group string, signal_frequency bigint, signal_duration bigint, signal_amplitude double, signal_time timestamp_ntz",
    ).select(*[F.col(f.name).cast(f.dataType) for f in EMG_READINGS.fields])
    got = {r["user_id"]: r for r in mart_plan.build_mart(customers, telemetry).collect()}
    assert set(got) == {1, 2}
    one, two = got[1], got[2]
    assert (one["name"], one["age"], one["total_signals"], one["max_frequency"]) == ("", 41, 2, 200)
    assert one["avg_signal_duration_sec"] == 2000.0 and one["muscle_usage_count"] == '{"a":1,"b":2}'
    assert (two["age"], two["total_signals"], two["last_signal_time"], two["muscle_usage_count"]) == (0, 0, None, '{"unknown":0}')
    root = str(tmp_path / "mart")
    mart_plan.refresh_mart(spark, customers, telemetry, root)
    with pytest.raises(mart_plan.EmptyInputError):
        mart_plan.refresh_mart(spark, customers.limit(0), telemetry, root)
    assert mart_plan.refresh_mart(spark, customers, telemetry.limit(0), root).count() == 2


def test_report_staleness(spark):
    def doc(uid, last, generated):
        return json.dumps({"user_id": uid, "last_activity": last, "report_generated_at": generated, "has_data": True})

    stored = spark.createDataFrame(
        [
            ("report_1.json", "reports", T0, doc(1, "2024-01-19T00:00:00", "2024-01-20T02:00:00")),
            ("report_2.json", "reports", T0, doc(2, "2024-01-19T00:00:00", "2024-01-20T02:00:00")),
            ("report_3.json", "reports", T0, doc(3, "2024-01-19T00:00:00", "2024-01-20T02:00:00")),
            ("report_4.json", "reports", T0, doc(4, "2024-01-19", "2024-01-20T02:00:00.000000000Z")),
            ("report_6.json", "reports", T0, doc(6, "soon", "2024-01-20T02:00:00")),
            ("report_7.json", "reports", T0, doc(7, "2024-01-19", None)),
            # A stored body cut short (made up for the test): unreadable, so not listed.
            ("report_5.json", "reports", T0, '{"user_id": 5, "username": "Жу'),
        ],
        STORED_REPORT_DOCS,
    )
    daily = _daily(
        spark,
        [
            (1, dt.date(2024, 1, 19), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 19, 23)),
            (1, dt.date(2024, 1, 22), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 22, 23)),
            (2, dt.date(2024, 1, 19), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 19, 23)),
            (2, dt.date(2024, 1, 19), 12, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 21, 8)),
            (4, dt.date(2024, 1, 19), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 19, 23)),
            (5, dt.date(2024, 1, 25), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 25, 23)),
            (6, dt.date(2024, 1, 19), 10, 1.0, "a", 1, 0.5, dt.datetime(2024, 1, 19, 23)),
        ],
    )
    got = rep.report_staleness(import_reports(stored, F.lit(None).cast("timestamp_ntz")), rep.latest_report_per_user(daily))
    rows = {r["object_name"]: (r["days_behind"], r["stale"]) for r in got.collect()}
    assert rows == {
        "report_1.json": (3, True),
        "report_2.json": (0, True),
        "report_3.json": (None, False),
        "report_4.json": (0, False),
        "report_6.json": (None, True),
        "report_7.json": (None, False),
    }
