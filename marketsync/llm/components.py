"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsync.llm.stored import StoredTables


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the least id connected with it, for every id in ``edges`` (a, b).

    Each round every node joins the neighbour that a fresh random order puts first, and joined
    nodes become one. The number of nodes falls by a constant factor a round, whatever the shape of
    the graph, and partial aggregation handles nodes with very many neighbours.
    """
    tables = StoredTables(edges.sparkSession)
    left = tables.write(edges.select("a", "b").where("a <> b").distinct(), "edges-0")
    ids = tables.write(left.select(F.col("a").alias("id")).union(left.select("b")).distinct().select("id", F.col("id").alias("node")), "nodes-0")
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.union(left.select("b", "a"))
        first = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("to"))
        joins = both.groupBy("a").agg(F.min(first("b")).alias("best")).select("a", F.least("best", first("a"))["to"].alias("to"))
        joins = tables.write(joins, f"joins-{turn}")
        ends = lambda rows, c: rows.join(joins.select(F.col("a").alias(c), F.col("to").alias(f"new_{c}")), c)
        moved = ends(ends(left, "a"), "b").select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        left = tables.write(moved.where("a <> b").distinct(), f"edges-{turn}")
        ids = tables.write(ids.join(joins, ids["node"] == joins["a"], "left").select("id", F.coalesce("to", "node").alias("node")), f"nodes-{turn}")
        for name in ("edges", "nodes"):
            tables.drop(f"{name}-{turn - 1}")
    least = ids.groupBy("node").agg(F.min("id").alias("component"))
    return ids.join(least, "node").select("id", "component")
