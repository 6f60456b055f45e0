"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from epiboard.session import shared_dir


def _roots(parents: DataFrame) -> DataFrame:
    """Follow ``parent`` to the top by pointer jumping: (node, parent) of each node.

    Jumps are persisted, so the test for the last one also computes it; the
    roots are checkpointed. Lost blocks are worked out anew from ``parents``.
    """
    jumps = []
    while True:
        above = parents.select(F.col("node").alias("parent"), F.col("parent").alias("_above"))
        jumped = parents.join(above, "parent", "left").select(
            "node", F.coalesce("_above", "parent").alias("parent"),
            (F.col("_above") < F.col("parent")).alias("_moved")).persist(StorageLevel.DISK_ONLY)
        jumps.append(jumped)
        parents = jumped.drop("_moved")
        if jumped.filter("_moved").isEmpty():
            roots = parents.checkpoint()
            for jumped in jumps:
                jumped.unpersist()
            return roots


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every linked node; component is the smallest node reached.

    ``links`` holds two columns of one type that has an order. In each round every node points to
    its smallest neighbour, the trees that arise collapse to their roots, and
    the links between different roots go on to the next round. At least half of
    the nodes go each time. Repeated links and links of a node to itself are
    harmless; a null end makes no link.
    """
    shared_dir(links.sparkSession)
    a, b = F.col(left), F.col(right)
    links = (links.filter(a != b)
             .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
             .distinct().checkpoint())
    result = None
    while not links.isEmpty():
        ends = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("a").alias("parent")),
                                 F.struct(F.col("b").alias("node"), F.col("a").alias("parent"))))
        roots = _roots(links.select(ends.alias("_end")).select("_end.*")
                       .groupBy("node").agg(F.min("parent").alias("parent")).checkpoint())
        if result is None:
            result = roots
        else:
            result = result.join(roots.toDF("parent", "_root"), "parent", "left").select(
                "node", F.coalesce("_root", "parent").alias("parent"))
        links = (links.join(roots.toDF("a", "_a"), "a").join(roots.toDF("b", "_b"), "b")
                 .filter("_a != _b")
                 .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
                 .distinct().checkpoint())
    if result is None:
        result = links.select(F.col("a").alias("node"), F.col("a").alias("parent"))
    return result.withColumnRenamed("parent", "component")
