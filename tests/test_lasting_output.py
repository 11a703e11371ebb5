"""Jobs that are given an output folder go on from what an earlier run left there."""

import pytest
from sample_tables import data_root

from myolake.plans import table_jobs
from myolake.plans.mart import EmptyInputError, refresh_mart
from myolake.schemas import CRM_CUSTOMERS, MART
from myolake.sources.report_docs import ReportStore
from myolake.sources.tables import Tables
from myolake.sources.versioned import VersionedTable


@pytest.fixture(scope="module")
def tables_dir() -> str:
    return str(data_root() / "sf0.001")


def test_second_publish_links_what_the_first_stored(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "reports")
    first = {r["user_id"]: r for r in table_jobs.publish_reports(spark, tables_dir, output_dir=folder).collect()}
    stored = {u for u, r in first.items() if r["status"] == "stored"}
    assert stored
    bodies = {r["object_name"]: r["body"] for r in ReportStore(spark, folder).objects().collect()}
    for user in stored:
        name = first[user]["url"].rsplit("/", 1)[1]
        assert (tmp_path / "reports" / "files" / name).read_text("utf-8") == bodies[name]

    second = {r["user_id"]: r for r in table_jobs.publish_reports(spark, tables_dir, output_dir=folder).collect()}
    assert {u for u, r in second.items() if r["status"] == "linked"} >= stored
    assert {u: r["url"] for u, r in second.items()} == {u: r["url"] for u, r in first.items()}
    assert ReportStore(spark, folder).objects().count() == len(bodies)


def test_stopped_stream_resumes_without_repeating_rows(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "dimension")
    first = sorted(table_jobs.cdc_customer_dimension(spark, tables_dir, output_dir=folder).collect(), key=str)
    batches = sorted(p.name for p in (tmp_path / "dimension").rglob("batch=*"))
    assert first and batches
    again = sorted(table_jobs.cdc_customer_dimension(spark, tables_dir, output_dir=folder).collect(), key=str)
    assert again == first
    assert sorted(p.name for p in (tmp_path / "dimension").rglob("batch=*")) == batches


def test_failed_mart_run_leaves_the_previous_mart(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "mart")
    rows = table_jobs.patient_activity_mart(spark, tables_dir, output_dir=folder).count()
    with pytest.raises(EmptyInputError):
        refresh_mart(spark, spark.createDataFrame([], CRM_CUSTOMERS), Tables(spark, tables_dir).emg_readings, folder)
    mart = VersionedTable(spark, folder)
    assert rows and mart.read(MART).count() == rows and mart.latest()[0] == 0
    table_jobs.patient_activity_mart(spark, tables_dir, output_dir=folder)
    assert mart.latest()[0] == 1
