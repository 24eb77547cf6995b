"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pleito.llm.shared import forget, save


def connect(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of ``edges`` (a, b) can reach, as (node, root).

    Every round hangs a node's larger neighbours, then its smaller ones, on its
    lowest neighbour.  This ends in stars after about log n rounds, and no step
    gathers a node's neighbours in one place.  Nodes without an edge to another
    node do not appear.
    """
    down = lambda e: e.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = lambda e: tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
    edges = save(down(edges), "edges")
    seen = state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = down(both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        larger = save(larger, "larger-edges")
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select("b", "low").toDF("a", "b").union(low.toDF("a", "b"))
        before, edges = edges, save(down(smaller), "edges")
        forget(before)
        forget(larger)
        now = state(edges)
        if now == seen:
            return edges.toDF("node", "root").union(edges.select("b", "b").distinct())
        seen = now
