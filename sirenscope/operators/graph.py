"""Connected components by alternating star contractions.

Each round re-hangs every vertex's neighbours below the smallest vertex it
knows, first those above the vertex, then those below it.  Long chains halve
with every round, so the number of rounds grows with the logarithm of the
longest path, and rounds go on until nothing changes.  A round is two keyed
aggregations and joins; its result is checkpointed, so plans stay short and
lost executors cost one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenscope.session import cut_lineage


def _hang(neighbours: DataFrame) -> DataFrame:
    """Add to each pair (``u``, ``v``) the least vertex ``m`` among ``u`` and its neighbours."""
    least = neighbours.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return neighbours.join(least, "u")


def component_roots(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every vertex of ``edges`` (``src``, ``dst``) that is not
    the smallest of its component."""
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    pairs = cut_lineage(pairs.where("u <> v").distinct())
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = _hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        hung = _hang(pairs)
        below = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = cut_lineage(below.union(hung.select("u", F.col("m").alias("v"))).distinct())


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex (``id``) with the smallest id in its component.

    ``edges`` has ``src`` and ``dst``; direction is ignored.  Output columns:
    ``id``, ``component``.
    """
    found = vertices.select("id").distinct().join(component_roots(edges), "id", "left")
    return found.select("id", F.coalesce("component", "id").alias("component"))
