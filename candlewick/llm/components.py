"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.common import saved


def _fold(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def _to_least(pairs: DataFrame) -> DataFrame:
    """Each (node, other) pair with ``least``, the smallest of the node and its others."""
    least = pairs.groupBy(F.col("node").alias("node_")).agg(F.min("other").alias("least"))
    return pairs.join(least, F.col("node") == F.col("node_")).withColumn(
        "least", F.least("node", "least")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``root`` for every linked node but the roots; ``links`` has ``node``, ``other``.

    The root is the smallest node reachable. Each pass first links the larger
    neighbours of every node to its smallest one, then the smaller neighbours too,
    until each component is a star around its root. Only minima are gathered by
    node, so a node may have any number of links.
    """
    edges = saved(
        links.where("node <> other")
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("root"))
        .distinct(),
        "components",
    )
    before, now = None, _fold(edges)
    while now != before:
        down = edges.withColumnRenamed("root", "other")
        both = down.union(down.select(F.col("other").alias("node"), F.col("node").alias("other")))
        down = (
            _to_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        ).distinct()
        near = _to_least(down)
        edges = saved(
            near.select("node", F.col("least").alias("root"))
            .union(near.where("other <> least").select("other", "least"))
            .distinct(),
            "components",
        )
        before, now = now, _fold(edges)
    return edges
