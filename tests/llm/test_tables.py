"""Stored intermediates of the text jobs."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from myolake.llm.tables import settled, written


def folders(df):
    return {Path(urlparse(f).path).parent for f in df.inputFiles()}


def test_tables_on_the_way_are_removed_once_the_result_is_stored(spark):
    made = []

    def inner():
        made.append(written(spark.range(5), "inner"))
        return made[-1].where("id > 1")

    def build():
        made.append(settled(inner, "inner-result"))
        return made[-1].withColumn("double", F.col("id") * 2)

    before = written(spark.range(1), "before")
    kept = [folders(before)]
    result = settled(build, "result")
    assert sorted(map(tuple, result.collect())) == [(2, 4), (3, 6), (4, 8)]
    assert all(f.exists() for f in (*kept[0], *folders(result)))
    assert not any(f.exists() for df in made for f in folders(df))
