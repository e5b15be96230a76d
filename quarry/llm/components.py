"""Connected components of a link table, found by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import discard, stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``(a, b)`` links; the root is the
    smallest node that can be reached.

    Each round links every node to its smallest neighbour: first the larger neighbours, then the
    smaller ones. This keeps the components, never adds links, and ends in one star around each
    root after a number of rounds that grows with the logarithm of the longest path. Links stay in
    stored tables; the driver sees only two numbers a round.
    """

    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        if larger:
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
            out = both.filter("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        else:  # every link points from its smaller end ``a`` to its larger end ``b``
            least = edges.groupBy("b").agg(F.min("a").alias("m"))
            linked = edges.join(least, "b")
            out = linked.filter("a != m").select(F.col("m").alias("a"), F.col("a").alias("b"))
            out = out.union(least.select(F.col("m").alias("a"), "b"))
        return out.filter("a != b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    ordered = links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    edges = stored(ordered.distinct(), "links")
    before = state(edges)
    while before[0]:
        edges, old = stored(relink(relink(edges, True), False), "links"), edges
        discard(old)
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("root")).union(
        edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )
