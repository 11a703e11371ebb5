"""Hand-derived cases for the column rules: times, numbers, ids, labels and change decoding."""

import base64
import datetime as dt
import json
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from myolake.functions import labels
from myolake.functions.numbers import decimal_5_2, header_user_id, truncated_integer_or_zero, unsigned_32
from myolake.functions.times import as_of_literal, iso_text, parse_report_time, parse_signal_time
from myolake.operators import cdc

AS_OF = "2024-04-01 00:00:00"


def _apply(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_signal_times_strict_rule(spark):
    cases = {
        "2024-1-5 1:2:3": dt.datetime(2024, 1, 5, 1, 2, 3),
        " 2024-01-05 01:02:03.5 ": dt.datetime(2024, 1, 5, 1, 2, 3, 500000),
        " 2024-01-05 01:02:03.123456": dt.datetime(2024, 1, 5, 1, 2, 3, 123456),
        "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-15": None,
        "2024-02-30 10:00:00": None,
        "NaT": None,
        "null": None,
        "": None,
        "   ": None,
        "2024-01-05 01:02:03.1234567": None,
        "2024-01-05T01:02:03": None,
        "2024-01-05 01:02:03Z": None,
        "2024-01-05 01:02:03+03:00": None,
        "2024-01-05 24:00:00": None,
        "2024-01-05 10:00:60": None,
        "2024-01-05  01:02:03": None,
        "15/01/2024 10:00": None,
        "2024-001-05 01:02:03": None,
        None: None,
    }
    got = _apply(spark, list(cases), parse_signal_time)
    assert dict(zip(cases, got)) == cases


def test_signal_times_without_fraction(spark):
    got = _apply(spark, ["2024-01-05 01:02:03.987654"], lambda c: parse_signal_time(c, keep_fraction=False))
    assert got == [dt.datetime(2024, 1, 5, 1, 2, 3)]


def test_feed_user_id(spark):
    cases = {
        "7": 7, "1.9": 1, "-1.9": -1, "x": 0, None: 0, "  1 ": 1, "+7": 7, "1e3": 1000,
        "٣٤": 0, "": 0, ".5": 0, "NULL": 0, "1.0": 1, "user7": 0, "-": 0, "n/a": 0,
    }
    got = _apply(spark, list(cases), truncated_integer_or_zero)
    assert dict(zip(cases, got)) == cases


def test_unsigned_counts(spark):
    cases = {
        "4294967295": 4294967295, "4294967296": None, "-1": None, "12O": None, "3.5": None,
        " 101": 101, "+5": 5, "": None, " ": None, "abc": None, None: None, "007": 7,
    }
    got = _apply(spark, list(cases), unsigned_32)
    assert dict(zip(cases, got)) == cases


def test_amplitude(spark):
    cases = {
        "12.5": Decimal("12.50"), "12": Decimal("12.00"), "12,5": None, "NaN": None, "1234.56": None,
        "0.005": Decimal("0.01"), "-0.005": Decimal("-0.01"), "-3.10": Decimal("-3.10"),
        " 7.5": Decimal("7.50"), "999.995": None, "999.994": Decimal("999.99"), "abc": None, "": None,
        "12.": None, ".5": None,
    }
    got = _apply(spark, list(cases), decimal_5_2)
    assert dict(zip(cases, got)) == cases


def test_request_header_ids(spark):
    cases = {
        "42": 42, "00042": 42, " 42\t": 42, "+7": 7, "-7": -7, "1_000": 1000, "1__0": None, "_1": None,
        "1_": None, "٣٤": 34, "0": None, "-0": None, "1.5": None, "0x1F": None, "12abc": None,
        "null": None, "abc": None, "": None, "   ": None, None: None, "9223372036854775807": 9223372036854775807,
        "9223372036854775808": None, "　 5 ": 5, "1e3": None, "१२": 12,
    }
    got = _apply(spark, list(cases), header_user_id)
    assert dict(zip(cases, got)) == cases


def test_report_times_lenient(spark):
    as_of = dt.datetime(2024, 4, 1)
    cases = {
        "2024-01-15T10:00:00.123456789Z": dt.datetime(2024, 1, 15, 10, 0, 0, 123456),
        "2024-01-15": dt.datetime(2024, 1, 15),
        "2024-01-19T00:00:00": dt.datetime(2024, 1, 19),
        "2024-01-19T08:30:00+03:00": dt.datetime(2024, 1, 19, 8, 30),
        "2024-01-19 08:30:00.5": dt.datetime(2024, 1, 19, 8, 30, 0, 500000),
        "junk": as_of,
        "": as_of,
        None: as_of,
        "2024-02-30": as_of,
    }
    got = _apply(spark, list(cases), lambda c: parse_report_time(c, as_of_literal(AS_OF)))
    assert dict(zip(cases, got)) == cases


def test_iso_text(spark):
    cases = {
        dt.datetime(2024, 1, 19): "2024-01-19T00:00:00",
        dt.datetime(2024, 1, 19, 8, 30, 0, 123456): "2024-01-19T08:30:00.123456",
        dt.datetime(2024, 1, 19, 8, 30, 0, 500000): "2024-01-19T08:30:00.500000",
        None: None,
    }
    got = _apply(spark, list(cases), iso_text, "timestamp_ntz")
    assert dict(zip(cases, got)) == cases


def test_duration_labels(spark):
    cases = {
        0.0: "0s", 59.0: "59s", 3600.0: "1h 0m 0s", 3321.67: "55m 21.67s", 90000.0: "25h 0m 0s",
        3300.0: "55m 0s", 36300.0: "10h 5m 0s", 23800.0: "6h 36m 40s", 3400.0: "56m 40s", 21.5: "21.5s",
        59.996: "60s", 0.004: "0s",
    }
    got = _apply(spark, list(cases), labels.duration_label, "double")
    assert dict(zip(cases, got)) == cases


def test_accuracy_and_date_labels(spark):
    acc = _apply(spark, [0.87, 0.89, 1.0, 0.0, 0.8765], labels.accuracy_label, "double")
    assert acc == ["87.0%", "89.0%", "100.0%", "0.0%", "87.7%"]
    dates = _apply(
        spark, [dt.datetime(2024, 1, 19), dt.datetime(2024, 3, 5, 13, 7)], labels.date_label, "timestamp_ntz"
    )
    assert dates == ["Jan 19, 2024, 12:00 AM", "Mar 5, 2024, 01:07 PM"]


def _b64(value: int, length: int) -> str:
    return base64.b64encode(value.to_bytes(length, "big", signed=True)).decode()


def _decode(spark, values):
    rows = [("dbz.public.customers", 0, i, "{}", v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_ts timestamp_ntz")
    classified = cdc.classify_changes(cdc.customer_messages(msgs), as_of_literal(AS_OF))
    return {r["kafka_offset"]: r for r in classified.collect()}


def test_age_forms(spark):
    ages = [
        42, "42", {"scale": 0, "value": "Kg=="}, {"scale": 2, "value": "H70="}, {"scale": 2, "value": _b64(-100, 2)},
        12.345, -12.345, 1000, "n/a", None, True, {"scale": 2, "value": _b64(99999, 3)},
        {"scale": 2, "value": _b64(100000, 3)}, {"scale": 3, "value": _b64(12345, 2)}, {"scale": 2, "value": "!!"},
        {"scale": 2, "value": _b64(4200, 9)}, " 42 ",
    ]
    values = [json.dumps({"id": 5, "age": a}) for a in ages] + ['{"id": 5}']
    got = _decode(spark, values)
    expected = [
        Decimal("42.00"), Decimal("42.00"), Decimal("42.00"), Decimal("81.25"), Decimal("-1.00"),
        Decimal("12.35"), Decimal("-12.35"), None, None, Decimal("0.00"), None, Decimal("999.99"),
        None, Decimal("12.35"), None, Decimal("42.00"), Decimal("42.00"), Decimal("0.00"),
    ]
    for i, want in enumerate(expected):
        row = got[i]
        if want is None:
            assert row["reject_reason"] is not None, (i, values[i])
        else:
            assert row["reject_reason"] is None and row["age"] == want, (i, values[i], row)


def test_change_shapes(spark):
    values = [
        json.dumps({"before": {"id": 7}, "after": None, "op": "d", "source": {"lsn": 1}}),
        json.dumps({"id": 8, "name": "x", "__deleted": "true"}),
        json.dumps({"id": 9, "name": "y", "op": "d"}),
        json.dumps({"before": None, "after": {"id": 10, "name": "Жук", "age": 30}, "op": "c"}),
        json.dumps({"id": "11", "name": "text id"}),
        json.dumps({"id": 0}),
        json.dumps({"id": -3}),
        json.dumps({"id": 12.0}),
        json.dumps({"before": None, "after": None, "op": "c"}),
        "[]",
        "",
        "not json at all",
        '{"id": 17, "name": "Tor',
        None,
        json.dumps({"id": 13, "name": None, "extra": [1, 2], "__deleted": "false"}),
    ]
    got = _decode(spark, values)
    assert got[0]["reject_reason"] is None and got[0]["id"] == 7 and got[0]["is_deleted"] == 1
    assert got[0]["name"] == "" and got[0]["age"] == Decimal("0.00")
    assert got[1]["is_deleted"] == 1 and got[1]["name"] == "x"
    assert got[2]["is_deleted"] == 1
    assert got[3]["id"] == 10 and got[3]["name"] == "Жук" and got[3]["is_deleted"] == 0
    for i in (4, 5, 6, 7, 8, 9, 10, 11, 12):
        assert got[i]["reject_reason"] is not None, (i, values[i])
    assert got[13]["is_tombstone"] and got[13]["reject_reason"] is None
    assert got[14]["reject_reason"] is None and got[14]["name"] == "" and got[14]["is_deleted"] == 0
    assert got[14]["updated_at"] == dt.datetime(2024, 4, 1) and got[14]["seq"] == 14


def test_newest_version_wins_and_deletes_stick(spark):
    schema = "id bigint, name string, email string, age decimal(5,2), gender string, country string, address string, phone string, is_deleted int, updated_at timestamp_ntz, seq bigint, kafka_partition int"
    t = dt.datetime(2024, 4, 1)
    rows = [
        (1, "old", "", Decimal("1"), "", "", "", "", 0, t, 1, 0),
        (1, "", "", Decimal("0"), "", "", "", "", 1, t, 3, 0),
        (1, "late update", "", Decimal("1"), "", "", "", "", 0, t, 2, 0),
    ]
    versions = spark.createDataFrame(rows, schema)
    dim = cdc.latest_versions(versions).collect()
    assert len(dim) == 1 and dim[0]["is_deleted"] == 1 and dim[0]["seq"] == 3
    assert cdc.live_customers(cdc.latest_versions(versions)).count() == 0
    recreate = spark.createDataFrame([(1, "back", "", Decimal("1"), "", "", "", "", 0, t, 4, 0)], schema)
    merged = cdc.merge_snapshot(cdc.latest_versions(versions), recreate).collect()
    assert merged[0]["name"] == "back" and merged[0]["is_deleted"] == 0
    again = cdc.merge_snapshot(cdc.merge_snapshot(cdc.latest_versions(versions), recreate), recreate).collect()
    assert [r.asDict() for r in again] == [r.asDict() for r in merged]


MSG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, msg_key string, value string, msg_ts timestamp_ntz"


def _customer(i, name="n", email="e", deleted=False):
    return json.dumps({"id": i, "name": name, "email": email, "age": 30, "gender": "f", "country": "c",
                       "address": "a", "phone": "p", "__deleted": "true" if deleted else "false"})


def _changes(spark, rows, start, end):
    msgs = spark.createDataFrame(
        [("dbz.public.customers", 0, off, "{}", value, ts) for off, value, ts in rows], MSG_SCHEMA
    )
    versions = cdc.timed_versions(cdc.classify_changes(cdc.customer_messages(msgs), as_of_literal(AS_OF)))
    got = cdc.dimension_changes(
        versions, F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    ).collect()
    return {r["id"]: (r["change"], list(r["changed_columns"]), r["seq_before"], r["seq_after"]) for r in got}


def test_dimension_changes_hand_cases(spark):
    d1, d3, d5 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 3), dt.datetime(2024, 1, 5)
    rows = [
        (0, _customer(1, name="a"), d1), (5, _customer(1, name="b"), d3), (5, _customer(1, name="b"), d3),
        (1, _customer(2), d1), (6, _customer(2, deleted=True), d3), (17, None, d3),
        (7, _customer(3), d3),
        (2, _customer(4), d1), (8, _customer(4), d3),
        (3, _customer(5), d1), (9, _customer(5, deleted=True), d3), (10, _customer(5, email="new"), d3),
        # Arrived out of offset order: the older offset came later and must not win.
        (12, _customer(6, name="y"), d1), (4, _customer(6, name="x"), d3),
        (13, _customer(7), None),
        (14, _customer(8), d5),
        (15, _customer(9), d1), (16, _customer(9, deleted=True), d1),
        (18, '{"id": 10, "name": "cut sh', d3),
    ]
    got = _changes(spark, rows, dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 4))
    assert got == {
        1: ("changed", ["name"], 0, 5),
        2: ("removed", [], 1, 6),
        3: ("added", [], None, 7),
        5: ("changed", ["email"], 3, 10),
    }


def test_dimension_changes_match_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    rows, versions = [], []
    for off in range(400):
        i = rng.randint(1, 40)
        ts = base + dt.timedelta(hours=rng.randint(0, 96)) if rng.random() > 0.03 else None
        deleted = rng.random() < 0.2
        name, email = rng.choice("ab"), rng.choice("xy")
        rows.append((off, _customer(i, name=name, email=email, deleted=deleted), ts))
        versions.append((i, off, ts, deleted, name, email))
    start, end = base + dt.timedelta(hours=40), base + dt.timedelta(hours=80)

    def state(moment):
        out = {}
        for i, off, ts, deleted, name, email in sorted(versions, key=lambda v: v[1]):
            if ts is not None and ts <= moment:
                out[i] = (off, deleted, name, email)
        return out

    before, after = state(start), state(end)
    want = {}
    for i in set(before) | set(after):
        b, a = before.get(i), after.get(i)
        lb, la = b is not None and not b[1], a is not None and not a[1]
        diff = [c for c, k in (("name", 2), ("email", 3)) if b and a and b[k] != a[k]]
        change = "added" if la and not lb else "removed" if lb and not la else "changed" if lb and la and diff else None
        if change:
            want[i] = (change, diff if change == "changed" else [], b[0] if b else None, a[0] if a else None)
    assert want and _changes(spark, rows, start, end) == want


def _duration_text(s: float) -> str:
    h, m = math.floor(s / 3600), math.floor((s % 3600.0) / 60)
    cents = math.floor((s % 60.0) * 100 + 0.5)
    whole, frac = cents // 100, cents % 100
    sec = f"{whole}" if frac == 0 else f"{whole}.{frac // 10}" if frac % 10 == 0 else f"{whole}.{frac:02d}"
    return f"{h}h {m}m {sec}s" if h > 0 else f"{m}m {sec}s" if m > 0 else f"{sec}s"


def test_labels_match_a_plain_rendering_of_random_values(spark):
    rng = random.Random(5)
    seconds = [round(rng.uniform(0, 200000), rng.randint(0, 4)) for _ in range(400)]
    seconds += [0.0, 0.005, 59.995, 59.999, 60.0, 3599.995, 3600.0, 90000.0, 3321.67]
    assert _apply(spark, seconds, labels.duration_label, "double") == [_duration_text(s) for s in seconds]

    shares = [rng.random() for _ in range(400)] + [0.0, 1.0, 0.0005, 0.9995, 0.8765]

    def percent(x):
        tenths = math.floor(x * 1000 + 0.5)
        return f"{tenths // 10}.{tenths % 10}%"

    assert _apply(spark, shares, labels.accuracy_label, "double") == [percent(x) for x in shares]
