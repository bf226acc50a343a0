"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.llm.storage import stored, stored_table


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the smallest node reachable.

    Each pass gives a node the smallest root among its neighbours and then the
    root of that root, so the number of passes grows with the logarithm of the
    longest chain. It ends when no root changes. Passes are written as tables, whose
    size Spark knows, since estimates would multiply from pass to pass. Nodes with very many
    neighbours are safe: their minimum is taken partly before the shuffle.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    own = edges.select("a", F.col("a").alias("b")).unionByName(
        edges.select(F.col("b").alias("a"), "b"))
    near = stored(edges.select("a", "b").unionByName(back).unionByName(own).distinct())
    roots = near.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = stored(roots)
    while True:
        seen = F.when(F.col("a") == F.col("b"), F.col("root"))
        lower = (near.join(roots, F.col("b") == F.col("node")).groupBy("a")
                 .agg(F.max(seen).alias("old"), F.min("root").alias("next")))
        beyond = roots.select(F.col("node").alias("next"), F.col("root").alias("beyond"))
        new = stored_table(lower.join(beyond, "next").select(F.col("a").alias("node"), "old",
                                                       F.col("beyond").alias("root")), "roots")
        roots = new.select("node", "root")
        if new.where("root <> old").isEmpty():
            return roots
