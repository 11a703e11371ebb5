"""Connected components of a link table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from myolake.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of (a, b) links; a component is named by its least node.

    Each round points a node's larger neighbours at its least neighbour, then its smaller ones, so
    distances shrink by a constant factor and a few rounds settle long chains.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
        larger = written(larger.where("u <> v").distinct(), "links")
        least = larger.groupBy("u").agg(F.min("v").alias("least"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).union(least)
        edges = written(smaller.where("u <> v").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        state = now
