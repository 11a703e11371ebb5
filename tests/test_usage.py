"""Sessions and reports from telemetry that arrives file by file. All rows are made up for the tests."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from myolake.operators import sizing, usage
from myolake.plans import table_jobs
from myolake.schemas import EMG_READINGS
from myolake.sources.tables import Tables


def signals(spark, times):
    return spark.createDataFrame([(u, "arm", "wrist", 50, 100, Decimal("9.50"), t) for u, t in times], EMG_READINGS)


def expected_sessions(times, gap):
    found = Counter()
    for user in {u for u, _ in times}:
        own = sorted(t for u, t in times if u == user and t)
        cuts = [0, *(i for i, (a, b) in enumerate(pairwise(own), 1) if b - a > gap), len(own)]
        found.update((user, own[a], own[b - 1], b - a) for a, b in pairwise(cuts) if b > a)
    return found


@pytest.mark.parametrize("gap", [timedelta(minutes=30), timedelta(minutes=7), timedelta(hours=5), timedelta(seconds=1)])
def test_sessions_match_plain_cuts(spark, gap):
    rng = random.Random(11)
    start = datetime(2024, 1, 28, 20)
    times = [(rng.choice([0, 1, 1, 1, 2, -3]), start + rng.random() * timedelta(days=9)) for _ in range(1500)]
    times += [(1, start + i * timedelta(minutes=1)) for i in range(0, 6000)]  # four days without a pause
    times += [(5, start + i * gap) for i in range(20)] + [(6, start + i * (gap + timedelta(microseconds=1))) for i in range(20)]
    times += [(7, None), (8, start), (8, start), (9, datetime(1969, 12, 31, 23, 59)), (9, datetime(1970, 1, 1))]
    found = usage.usage_sessions(usage.usage_slots(signals(spark, times), gap), gap).collect()
    assert Counter(tuple(r) for r in found) == expected_sessions(times, gap)


def test_a_very_active_user_is_spread_over_tasks(spark):
    start = datetime(2023, 1, 1)
    times = [(1, start + i * timedelta(hours=1)) for i in range(12_000)]
    within = usage._joined(
        usage.usage_slots(signals(spark, times)).selectExpr(
            "user_id", "window(slot, '30 days') AS stretch", "first_signal AS session_start", "last_signal AS session_end", "signals"
        ),
        ["user_id", "stretch"],
        usage.GAP,
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with_rows = [r["count"] for r in within.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(with_rows) == 12_000 and len(with_rows) > 1 and max(with_rows) < 12_000


def test_session_tasks_stay_small_as_telemetry_grows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    start = datetime(2024, 1, 1)
    times = [(u, start + i * timedelta(hours=u % 7 + 1)) for u in range(300) for i in range(20)]
    signals(spark, times).coalesce(1).write.parquet(str(tmp_path / "emg_readings.parquet"))
    found = table_jobs.usage_sessions(spark, str(tmp_path))
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) > 40 and max(per_task) < 600
    assert Counter(tuple(r) for r in found.collect()) == expected_sessions(times, usage.GAP)


def test_reports_follow_telemetry_file_by_file(spark, tables_odd, tmp_path):
    tables = Tables(spark, tables_odd)
    folder, kept, full = tmp_path / "tables", str(tmp_path / "kept"), None
    tables.crm_cdc_messages.write.parquet(str(folder / "crm_cdc_messages.parquet"))
    documents = tmp_path / "kept" / "reports" / "files"
    for part in tables.emg_readings.randomSplit([1.0, 1.0, 1.0], 5):
        part.coalesce(1).write.mode("append").parquet(str(folder / "emg_readings.parquet"))
        step = sorted(table_jobs.reports_from_telemetry(spark, str(folder), output_dir=kept).collect())
        full = sorted(table_jobs.reports_from_telemetry(spark, str(folder)).collect())
        assert step == full and len(list(documents.glob("report_*.json"))) == len(full)
    written = {p.name: (p.stat().st_mtime_ns, p.read_bytes()) for p in documents.iterdir()}
    batches = sorted((tmp_path / "kept" / "daily").iterdir())
    again = table_jobs.reports_from_telemetry(spark, str(folder), as_of="2024-05-01 00:00:00", output_dir=kept)
    assert sorted(again.collect()) == full and sorted((tmp_path / "kept" / "daily").iterdir()) == batches
    assert {p.name: (p.stat().st_mtime_ns, p.read_bytes()) for p in documents.iterdir()} == written
