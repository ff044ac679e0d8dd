"""Connected components by alternating large-star and small-star steps.

Every node is linked to the smallest node it can see: first from its larger
neighbours (large-star), then from its smaller ones (small-star). Chains halve
with each pair of steps, so the number of rounds grows with the logarithm of
the longest chain, and the loop ends only when nothing changes. No step gathers
a node's neighbours: minima are aggregated map-side and joined back, where
adaptive execution splits popular nodes. The links are checkpointed to the
session's checkpoint folder after every round, so the plan never grows and a
lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillroll.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select(F.col("v"), F.col("u")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that is not its component's smallest.

    ``links`` has columns ``u`` and ``v`` of one orderable type. Rows with a NULL
    and links of a node to itself are ignored; repeated links are harmless.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("u <> v")
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .distinct().checkpoint())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = seen
        links = _small_star(_large_star(links)).checkpoint()


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node: ``(node, component)`` with the smallest node id.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``link``, where
    nodes with the same link value belong together. Each is linked to the
    smallest node of the value, so edges grow with the rows, not with pairs.
    """
    first = edges.groupBy("link").agg(F.min("node").alias("v"))
    found = connected(edges.join(first, "link").select(F.col("node").alias("u"), "v"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
