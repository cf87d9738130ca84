"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from adlake.llm.workers import discard, store


def connected_components(links: DataFrame) -> DataFrame:
    """(id, root) for every node of ``links(a, b)``; root is the smallest id that links reach.

    Alternating star contraction: each node first hands its larger neighbours
    to its smallest one, then its smaller neighbours.  Both steps are a grouped
    minimum, merged before the shuffle, and a key join that adaptive execution
    splits, so one component may hold most nodes.  Every pass is stored in the
    shared checkpoint folder; the passes end when every link leads to a root.
    Rows with a null end or a node linked to itself add no link.
    """
    def contract(pairs: DataFrame, larger: bool) -> DataFrame:
        near = pairs.union(pairs.select("b", "a")) if larger else pairs
        near = near.toDF("node", "other")
        least = near.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        joined = near.join(least, "node")
        if larger:
            out = joined.filter("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
            # the node itself keeps its link to its smallest neighbour
        else:
            out = joined.select(F.col("other").alias("a"), F.col("least").alias("b"))
        out = out.union(least.select("node", "least"))
        return out.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def finished(pairs: DataFrame) -> bool:
        """Whether each node has one link at most to a smaller one, and that one has none."""
        ends = pairs.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
            pairs.select("b", F.lit(0), F.lit(1)))
        return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").count() == 0

    links = links.select("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = store(links.distinct(), "links")
    while not finished(links):
        last = links
        links = store(contract(contract(last, True), False), "links")
        discard(last)
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    return roots.union(roots.select("root", "root").distinct())
