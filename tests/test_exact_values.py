"""Values that need every digit, every byte or no time zone to come out right."""

import base64
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from myolake.functions.labels import date_label
from myolake.functions.numbers import decimal_5_2, truncated_integer_or_zero
from myolake.functions.text import json_object
from myolake.functions.times import iso_text
from myolake.operators.cdc import _signed_from_hex, classify_changes
from myolake.operators.telemetry import join_live_customers
from myolake.sources.versioned import VersionedTable


def test_integers_of_many_bytes_decode_exactly(spark):
    values = [0, 42, -1, -128, 255, 42 * 10**16, 42 * 10**18, -42 * 10**20, 2**63, -(2**63), 42 * 10**30, -(2**144), 10**60, -(10**60)]
    raw = [(v.to_bytes((v.bit_length() + 8) // 8, "big", signed=True).hex().upper(),) for v in values]
    found = [r[0] for r in spark.createDataFrame(raw, "h string").select(_signed_from_hex(F.col("h"))).collect()]
    assert [int(v) for v in found] == values


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_zoneless_times_render_alike_in_every_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = spark.sql("select explode(array(timestamp_ntz'2024-03-10 02:30:00', timestamp_ntz'2024-03-10 12:05:09.12')) t")
        found = [tuple(r) for r in rows.select(iso_text(F.col("t")), date_label(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert found == [
        ("2024-03-10T02:30:00", "Mar 10, 2024, 02:30 AM"),
        ("2024-03-10T12:05:09.120000", "Mar 10, 2024, 12:05 PM"),
    ]


def test_failed_rerun_leaves_the_committed_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    rows = spark.range(5)
    table.write(rows, 0)
    with pytest.raises(Exception):
        table.write(rows.select(F.raise_error(F.lit("stopped")).alias("id")), 0)
    assert table.read(rows.schema).count() == 5


def test_ages_of_any_scale_decode(spark):
    def message(scale):
        unscaled = 42 * 10**scale
        raw = unscaled.to_bytes((unscaled.bit_length() + 8) // 8, "big", signed=True)
        return json.dumps({"id": 5, "age": {"scale": scale, "value": base64.b64encode(raw).decode()}})

    rows = [(0, n, message(scale), None) for n, scale in enumerate((0, 2, 16, 18, 20, 40))]
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string, msg_ts timestamp_ntz")
    found = classify_changes(messages, F.lit(None).cast("timestamp_ntz")).select("reject_reason", "age").collect()
    assert [tuple(r) for r in found] == [(None, Decimal("42.00"))] * len(rows)


def test_only_one_complete_object_is_json(spark):
    # Made-up texts: whole objects first, then deliberately corrupted ones.
    whole = ['{"id":5}', ' {"id": 5}\n', '{"before":null,"after":{"a":[1]}}', "{}"]
    broken = ['{"id":5} xyz', '{"id":5}{"id":6}', '{"id":5},{"id":6}', "{'id':5}", '{"id":5}] x', '{"id":5', "", "[]", "5", '{"a":NaN}', None]
    rows = spark.createDataFrame([(v,) for v in whole + broken], "v string")
    found = [r[0] for r in rows.select(json_object(F.col("v")).isNotNull()).collect()]
    assert found == [True] * len(whole) + [False] * len(broken)


def test_long_fractions_are_cut_or_rounded_once(spark):
    whole = {"0.99999999999": 0, "-12.99999999999": -12, "1.29999e1": 12, "129e-1": 12, "1e3": 1000, "0.0012e3": 1, "1e99999999999": 0}
    rows = spark.createDataFrame([(v,) for v in whole], "v string")
    assert [r[0] for r in rows.select(truncated_integer_or_zero(F.col("v"))).collect()] == list(whole.values())
    places = {"0.0049999999999999999999": "0.00", "-0.0049999999999999999999": "0.00", "0.005": "0.01", "-0.005": "-0.01"}
    rows = spark.createDataFrame([(v,) for v in places], "v string")
    assert [r[0] for r in rows.select(decimal_5_2(F.col("v"))).collect()] == [Decimal(v) for v in places.values()]


def test_a_hot_user_is_split_in_the_customer_join(spark):
    settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        signals = spark.range(0, 600000, 1, 16).select(
            F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000).alias("user_id"), F.xxhash64("id").alias("signal")
        )
        people = spark.range(5000).groupBy("id").agg(
            *[F.max(F.col("id").cast("string")).alias(c) for c in ("name", "age", "gender", "email", "country")]
        )
        joined = join_live_customers(signals, people)
        assert len(joined.collect()) == 600000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_ages_keep_all_digits_of_a_json_number(spark):
    cases = [
        ("12.34499999999999999999", "12.34"),
        ("-12.34500000000000000000", "-12.35"),
        ("999.99499999999999999999", "999.99"),
        ("999.99500000000000000001", None),
        ("12.345", "12.35"),
        ('"12.34499999999999999999"', "12.34"),
    ]
    bodies = [form % number for number, _ in cases for form in ('{"id":5,"age":%s}', '{"op":"u","before":null,"after":{"id":5,"age": %s,"name":"x"}}')]
    rows = [(0, n, body, None) for n, body in enumerate(bodies)]
    messages = spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, value string, msg_ts timestamp_ntz")
    found = classify_changes(messages, F.lit(None).cast("timestamp_ntz")).orderBy("seq").select("age").collect()
    assert [r["age"] for r in found] == [age and Decimal(age) for _, age in cases for _ in range(2)]
