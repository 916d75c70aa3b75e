"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcube.llm.storage import staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable from it, for every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``. Large and small stars are formed in turn: each node
    links its larger neighbours, then its smaller ones, to its smallest neighbour, until every
    component is one star. The number of edges never grows, and of each pass the driver sees a count
    and a checksum only.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.min("b").alias("hub")).select("a", F.least("a", "hub").alias("hub"))
        large = both.where("b > a").join(hubs, "a").select(F.col("b").alias("a"), F.col("hub").alias("b")).distinct()
        lows = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = large.join(lows, "a").where("b != hub").select(F.col("b").alias("a"), F.col("hub").alias("b"))
        edges = staged(small.unionByName(lows.withColumnRenamed("hub", "b")).distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
