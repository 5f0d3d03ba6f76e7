"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import stage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``: long); a component is named by one of its nodes.

    In each round every node joins the neighbour (or itself) that comes first in a
    fresh random order, and the graph shrinks to the nodes joined.  That takes about
    a logarithm of the nodes in rounds, for long chains as for stars.
    """
    edges = stage(links.where("a <> b").select("a", "b").distinct(), "links")
    known = stage(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node")), "components")
    turn = 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.select("b", "a"))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("at"), F.col(c).alias("id"))
        joined = stage(
            both.groupBy("a").agg(F.min(order("b")).alias("near"))
            .select(F.col("a").alias("old"), F.least("near", order("a"))["id"].alias("new")),
            "joined",
        )
        known = stage(
            known.join(joined, known["component"] == joined["old"], "left")
            .select("node", F.coalesce("new", "component").alias("component")),
            "components",
        )
        edges = stage(
            edges.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b")
            .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "links",
        )
    return known
