"""Row-multiset comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in row) for row in con.execute(sql).fetchall()]


def diff(left, right, limit=5):
    """Rows only in ``left`` and rows only in ``right`` (as multisets)."""
    a, b = Counter(left), Counter(right)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def assert_same_rows(spark_df, con, sql):
    left = spark_rows(spark_df)
    right = duck_rows(con, sql)
    only_spark, only_duck = diff(left, right)
    assert len(left) == len(right) and not only_spark and not only_duck, (
        f"spark {len(left)} rows, duckdb {len(right)} rows\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
