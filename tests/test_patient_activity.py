"""Dropout risk, research export and trends. Small tables are made up for the tests."""

from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from myolake.operators import activity, research, sizing
from myolake.operators.research import research_rows
from myolake.plans import table_jobs
from myolake.schemas import EMG_READINGS
from myolake.sources.tables import Tables


def test_dropout_risk_is_better_than_the_average(spark, tables_sf001):
    telemetry = Tables(spark, tables_sf001).emg_readings.where("signal_time is not null and user_id <> 0")
    cutoff = telemetry.agg(F.max("signal_time")).first()[0] - timedelta(days=14)
    rows = table_jobs.dropout_risk(spark, tables_sf001).collect()
    times = defaultdict(list)
    for user, time in telemetry.select("user_id", "signal_time").collect():
        times[user].append(time)
    early = {u: [t for t in own if t < cutoff] for u, own in times.items()}
    assert {(r.user_id, r.signals, r.last_signal_time) for r in rows} == {(u, len(t), max(t)) for u, t in early.items() if t}
    stopped = {u: float(not any(cutoff <= t <= cutoff + timedelta(days=14) for t in own)) for u, own in times.items()}
    mean = sum(stopped[r.user_id] for r in rows) / len(rows)
    error = sum((r.risk - stopped[r.user_id]) ** 2 for r in rows) / len(rows)
    assert len(rows) >= 500 and error <= 0.8 * mean * (1 - mean), (error, mean * (1 - mean))


def test_dropout_risk_ignores_what_comes_later(spark, tables_odd, tmp_path):
    cutoff, telemetry = datetime(2024, 3, 1), Tables(spark, tables_odd).emg_readings
    telemetry.where("signal_time < '2024-03-01'").write.parquet(str(tmp_path / "emg_readings.parquet"))
    risks = [
        {r.user_id: (r.signals, r.last_signal_time, round(r.risk, 6)) for r in table_jobs.dropout_risk(spark, str(t), cutoff).collect()}
        for t in (tables_odd, tmp_path)
    ]
    assert risks[0] == risks[1] and risks[0]


def test_dropout_risk_without_history(spark, tmp_path):
    rows = [(1, "arm", "wrist", 50, 100, Decimal("9.50"), datetime(2024, 1, 1)), (2, "arm", "wrist", 50, 100, Decimal("9.50"), None)]
    spark.createDataFrame(rows, EMG_READINGS).write.parquet(str(tmp_path / "emg_readings.parquet"))
    assert table_jobs.dropout_risk(spark, str(tmp_path)).collect() == []
    found = table_jobs.dropout_risk(spark, str(tmp_path), datetime(2024, 1, 2)).collect()
    assert [(r.user_id, round(r.risk, 2)) for r in found] == [(1, 0.5)]


def test_research_export_hides_small_groups(spark, tables_sf001, tmp_path):
    target = str(tmp_path / "export")
    export = table_jobs.research_export(spark, tables_sf001, output_dir=target, secret=b"made up for this test")
    telemetry = Tables(spark, tables_sf001).emg_readings
    live = table_jobs.dim_live_customers(spark, tables_sf001).select(F.col("id").alias("user_id"))
    assert export.count() == telemetry.join(live, "user_id").count()
    traits = export.groupBy("age_band", "gender", "country").agg(F.count_distinct("pseudonym").alias("n")).collect()
    assert min(r.n for r in traits) >= 10 and len(traits) > 1
    per_user = telemetry.join(live, "user_id").groupBy("user_id").count().select("count").collect()
    per_pseudonym = export.groupBy("pseudonym").count().select("count").collect()
    assert sorted(per_user) == sorted(per_pseudonym)
    assert export.where("seconds_since_first < 0").isEmpty()


def test_research_export_leaves_out_few_masked_customers(spark):
    customers = [(i, Decimal(20 + i % 5), " F ", "Chile") for i in range(1, 5)] + [(9, Decimal("-0.50"), "m", "Peru")]
    live = spark.createDataFrame(customers, "id long, age decimal(5,2), gender string, country string")
    start = datetime(2024, 1, 1)
    signals = [(c[0], "arm", "wrist", 1, 1, Decimal(1), start + timedelta(seconds=s)) for c in customers for s in (0, 1.9)]
    signals.append((1, "arm", "wrist", 1, 1, Decimal(1), None))
    telemetry = spark.createDataFrame(signals, EMG_READINGS)
    found = research_rows(telemetry, live, b"a", 4).collect()
    assert {r[1:4] for r in found} == {(20, "f", "chile")} and len(found) == 9
    assert sorted(str(r.seconds_since_first) for r in found) == ["0"] * 4 + ["1"] * 4 + ["None"]
    assert {r[1:4] for r in research_rows(telemetry, live, b"a", 1).collect()} == {(20, "f", "chile"), (-10, "m", "peru")}
    # The five masked customers hide each other; one fewer than asked for would not.
    assert {r[1:4] for r in research_rows(telemetry, live, b"a", 5).collect()} == {(None, None, None)}
    assert research_rows(telemetry, live, b"a", 6).isEmpty()
    other = {r.pseudonym for r in research_rows(telemetry, live, b"b", 4).collect()}
    assert len(other) == 4 and not other & {r.pseudonym for r in found}


def test_research_export_splits_a_very_active_customer(spark, monkeypatch):
    for module in (research, sizing):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    live = spark.createDataFrame([(i, Decimal(30), "f", "Chile") for i in range(1, 9)], "id long, age decimal(5,2), gender string, country string")
    start = datetime(2024, 1, 1)
    # Made up: customer 1 has nearly all signals, some of them twice.
    signals = [(1, "arm", "wrist", 1, 1, Decimal(1), start + timedelta(seconds=s // 2 * 2)) for s in range(4000)]
    signals += [(i, "arm", "wrist", 1, 1, Decimal(1), start) for i in range(2, 10)]
    found = research_rows(spark.createDataFrame(signals, EMG_READINGS), live, b"a", 4)
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 4007 and max(per_task) < 1000
    counts = sorted(r["count"] for r in found.groupBy("pseudonym").count().collect())
    assert counts == [1] * 7 + [4000]
    assert found.agg(F.sum("seconds_since_first")).first()[0] == sum(s // 2 * 2 for s in range(4000))


def test_trend_does_not_depend_on_the_date(spark):
    def slope(start, *points):
        rows = [(1, "arm", "wrist", 1, 1, Decimal(y), start + timedelta(microseconds=x)) for x, y in points]
        return activity.signal_trends(spark.createDataFrame(rows, EMG_READINGS)).first()

    for start in (datetime(1969, 12, 31, 23, 59, 59, 999_990), datetime(2024, 2, 29, 23, 59, 59), datetime(2100, 1, 1)):
        found = slope(start, (0, "1.00"), (7_000_000, "1.01"), (7_000_000, "1.04"))
        assert found.change_per_day == round(0.025 * 86400 / 7, 6) and found.signals == 3
        assert slope(start, (0, "3.30"), (86_400_000_000 * 4000, "3.30")).change_per_day == 0
    assert slope(datetime(2024, 1, 1), (5, "1.00"), (5, "2.00")) is None
