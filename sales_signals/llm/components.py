"""Connected components of a link table, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_signals.llm.common import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest
    node that can be reached.

    Large-star and small-star steps alternate until the links no longer
    change. Each step hangs neighbours on the smallest node seen so far, so
    chains shrink by about half a round and no step holds more rows than
    there are links. Self-links and nulls are ignored; an empty table gives
    an empty result.
    """
    edges = saved(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, larger=True)
        edges = saved(_hang(edges, larger=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours to the smallest of them and the node.

    ``larger``: only neighbours above the node move. Otherwise the node's
    smaller neighbours and the node itself do.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = edges.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
    return moved.where("a <> b").distinct()
