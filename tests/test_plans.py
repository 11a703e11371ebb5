"""Plan checks: native expressions only, pushdown and pruning, partial aggregation, no
single-partition steps; and exact results when one user owns a third of all signals."""

import contextlib
import datetime as dt
import io
import random
from decimal import Decimal

import pandas as pd
import pytest

from myolake.operators import telemetry as tel
from myolake.plans import table_jobs
from myolake.schemas import EMG_READINGS

READ_ONLY_JOBS = [
    "telemetry_user_stats",
    "muscle_usage_histogram",
    "muscle_list",
    "muscle_distinct",
    "user_summary",
    "telemetry_join_customers",
    "cdc_topic_filter",
    "cdc_decode_changes",
    "cdc_rejects",
    "dim_latest_version",
    "dim_live_customers",
    "clean_signal_times",
    "eligible_requests",
    "latest_report_per_user",
    "latest_report_for_user",
    "report_metrics",
    "report_muscle_rows",
    "customer_lookup",
    "report_assemble",
    "reports_missing",
    "report_links",
    "report_docs_import",
    "report_times_to_iso",
    "report_display_labels",
    "report_staleness",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_stay_native_and_distributed(spark, tables_sf001, name):
    text = plan_text(getattr(table_jobs, name)(spark, tables_sf001))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                   "BroadcastNestedLoopJoin", "SinglePartition"):
        assert banned not in text, f"{name}: {banned}"


def _tree(text: str) -> str:
    return text.split("\n\n")[0]


def test_dimension_builds_shuffle_the_log_once(spark, tables_sf001):
    # Re-sent copies cannot change the newest version, so no de-duplication shuffle precedes it.
    tree = _tree(plan_text(table_jobs.dim_latest_version(spark, tables_sf001)))
    assert tree.count("Exchange") == 1


def test_dimension_changes_is_one_aggregation_without_a_join(spark, tables_sf001):
    text = plan_text(table_jobs.dimension_changes(spark, tables_sf001))
    tree = _tree(text)
    assert tree.count("Exchange") == 1 and "Join" not in tree and "SinglePartition" not in tree
    for banned in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert banned not in text


def test_user_filter_reaches_the_scan(spark, tables_sf001):
    text = plan_text(table_jobs.latest_report_for_user(spark, tables_sf001, 1))
    assert "EqualTo(user_id,1)" in text


def test_aggregates_are_partial_and_pruned(spark, tables_sf001):
    text = plan_text(table_jobs.telemetry_user_stats(spark, tables_sf001))
    assert "partial_count" in text and "partial_sum" in text
    scan = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "prosthesis_type" not in scan
    dim = plan_text(table_jobs.dim_latest_version(spark, tables_sf001))
    assert "partial_max_by" in dim and "PushedFilters: [IsNotNull(topic), EqualTo(topic,dbz.public.customers)]" in dim


def test_hot_user_results_are_exact(spark):
    rng = random.Random(7)
    muscles = ["Biceps", "biceps", " Triceps", "", "Бицепс", 'Quad"s']
    rows = []
    for i in range(30000):
        user = 1 if i % 3 == 0 else rng.randint(2, 400)
        rows.append((
            user, "arm", rng.choice(muscles), rng.randint(20, 500), rng.randint(50, 10000),
            Decimal(rng.randint(0, 9999)) / 100,
            None if i % 301 == 0 else dt.datetime(2024, 1, 1) + dt.timedelta(seconds=rng.randint(0, 7_000_000)),
        ))
    df = spark.createDataFrame(rows, EMG_READINGS).repartition(16)
    got = {r["user_id"]: r for r in tel.user_stats(df).collect()}
    hist = {r["user_id"]: r["muscle_usage_count"] for r in tel.muscle_histogram(df).collect()}
    lists = {r["user_id"]: r["muscle_usage_count_raw"] for r in tel.muscle_list(df).collect()}

    pdf = pd.DataFrame(rows, columns=list(EMG_READINGS.fieldNames()))
    hot = pdf[pdf.user_id == 1]
    assert got[1]["signal_rows"] == len(hot) == 10000
    assert got[1]["total_signals"] == hot.signal_time.notna().sum()
    assert got[1]["avg_signal_duration_sec"] == pytest.approx(hot.signal_duration.sum() / len(hot), rel=1e-12)
    assert got[1]["max_frequency"] == hot.signal_frequency.max()
    assert got[1]["last_signal_time"] == hot.signal_time.max()
    assert lists[1] == sorted(hot.muscle_group.tolist(), key=lambda s: s.encode("utf-8"))
    import json

    counts = hot.muscle_group.value_counts().to_dict()
    expected = "{" + ",".join(
        f"{json.dumps(k, ensure_ascii=False)}:{counts[k]}" for k in sorted(counts, key=lambda s: s.encode("utf-8"))
    ) + "}"
    assert hist[1] == expected
    assert len(got) == pdf.user_id.nunique()


def test_clustered_files_hold_disjoint_ascending_ranges(spark, tables_sf001, tmp_path):
    from pyspark.sql import functions as F

    from myolake.plans.tables_io import clustered_write
    from myolake.sources.tables import read_table

    readings = read_table(spark, tables_sf001, "emg_readings")
    path = str(tmp_path / "clustered")
    clustered_write(readings, ["user_id", "prosthesis_type", "signal_time"], path, num_files=8)
    back = spark.read.parquet(path)
    assert back.count() == readings.count()
    key = F.struct("user_id", "prosthesis_type", "signal_time")
    ranges = sorted(
        (r["lo"], r["hi"])
        for r in back.groupBy(F.input_file_name().alias("f")).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).collect()
    )
    assert len(ranges) > 1

    def order(k):
        return (k["user_id"], k["prosthesis_type"], k["signal_time"] is not None, k["signal_time"] or dt.datetime.min)

    for (lo1, hi1), (lo2, _) in zip(ranges, ranges[1:]):
        assert order(hi1) <= order(lo2)


def test_hot_customer_in_the_change_log_is_exact(spark):
    # One customer id owns a third of all change messages, spread over every input partition.
    import json

    from pyspark.sql import functions as F

    from myolake.functions.times import as_of_literal
    from myolake.operators import cdc

    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1)
    rows, versions = [], []
    for off in range(9000):
        cid = 1 if off % 3 == 0 else rng.randint(2, 300)
        deleted = rng.random() < 0.1
        name = f"n{rng.randint(0, 5)}"
        ts = base + dt.timedelta(minutes=rng.randint(0, 20000))
        value = json.dumps({"id": cid, "name": name, "age": 40, "__deleted": "true" if deleted else "false"})
        rows.append(("dbz.public.customers", off % 4, off, "{}", value, ts))
        versions.append((cid, off, off % 4, ts, deleted, name))
    msgs = spark.createDataFrame(
        rows, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_ts timestamp_ntz"
    ).repartition(16)
    classified = cdc.classify_changes(cdc.topic_messages(msgs), as_of_literal("2024-04-01 00:00:00"))

    newest = {}
    for cid, off, part, ts, deleted, name in versions:
        if cid not in newest or (off, part) > newest[cid][:2]:
            newest[cid] = (off, part, deleted, name)
    got = {r["id"]: (r["seq"], r["is_deleted"], r["name"]) for r in cdc.latest_versions(cdc.decoded_versions(classified)).collect()}
    assert got == {cid: (v[0], int(v[2]), v[3]) for cid, v in newest.items()}

    start, end = base + dt.timedelta(minutes=10000), base + dt.timedelta(minutes=15000)
    changes = cdc.dimension_changes(
        cdc.timed_versions(classified), F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    )
    hot = [r for r in changes.collect() if r["id"] == 1]

    def state(moment):
        seen = [v for v in versions if v[0] == 1 and v[3] <= moment]
        return max(seen, key=lambda v: (v[1], v[2])) if seen else None

    b, a = state(start), state(end)
    live_b, live_a = b is not None and not b[4], a is not None and not a[4]
    if live_a and not live_b:
        want = [("added", [])]
    elif live_b and not live_a:
        want = [("removed", [])]
    elif live_b and live_a and b[5] != a[5]:
        want = [("changed", ["name"])]
    else:
        want = []
    assert want and [(r["change"], list(r["changed_columns"])) for r in hot] == want
