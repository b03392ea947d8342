"""Connected components of a graph that is too large for one machine.

Every round hangs each node on the neighbour of least rank and draws the edges anew between what
the nodes hang on. Ranks are hashes, so long chains shrink by a share each round rather than by one
node; a hub with any number of neighbours is settled in the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oblivio.plans.workspace import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``, a component being named by its
    least node. An edge from a node to itself makes it a component of its own."""
    shared_dir(edges.sparkSession)
    rank = lambda c: F.struct(F.xxhash64(c).alias("rank"), F.col(c).alias("node"))
    edges = edges.select("a", "b").distinct().checkpoint()
    roots = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "root", F.col("node")).checkpoint()
    edges = edges.where("a != b")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hung = both.groupBy(F.col("a").alias("from")).agg(F.least(
            F.min(rank("b")), F.first(rank("a")))["node"].alias("to")).checkpoint()
        roots = roots.join(hung, F.col("root") == F.col("from"), "left").select(
            "node", F.coalesce("to", "root").alias("root")).checkpoint()
        left, right = hung.toDF("a", "a2"), hung.toDF("b", "b2")
        edges = edges.join(left, "a").join(right, "b").where("a2 != b2").select(
            F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b")).distinct().checkpoint()
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")
