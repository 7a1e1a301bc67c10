"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotjoin.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (src, dst; never null) can reach, as (node, root).

    Every round hangs each node on its smallest neighbour and goes on with the graph of what is left, so
    the number of nodes at least halves. Only nodes with a link to another node are returned.
    """
    rounds: list[DataFrame] = []
    edges = stored(edges.filter("src != dst").select("src", "dst"), "links")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hung = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
        hung = stored(hung.select("node", F.least("node", "least").alias("root")), "hung")
        rounds.append(hung)
        for end in ("src", "dst"):
            edges = edges.join(hung.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        edges = stored(edges.filter("src != dst").distinct(), "links")
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    roots = rounds.pop()
    while rounds:
        last = roots.select(F.col("node").alias("root"), F.col("root").alias("end"))
        roots = rounds.pop().join(last, "root", "left").select("node", F.coalesce("end", "root").alias("root"))
    return roots
