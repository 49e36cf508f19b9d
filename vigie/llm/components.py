"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigie.sources.tables import stored


def _pointed_at_least(edges: DataFrame) -> DataFrame:
    """One round: every node's neighbours are linked to its least neighbour instead (large star, then small star)."""
    both = edges.unionByName(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    large = both.join(least, "node").where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    large = stored(large.distinct(), "components/large")
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    small = large.join(least, "node").where("low > least").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return stored(small.unionByName(least.withColumnRenamed("least", "low")).distinct(), "components/small")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``) but those that name their component.

    A component is named by its least node.  Rounds go on until each node is linked to
    that one alone; their number grows with the logarithm of the longest path.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges = stored(edges.distinct(), "components/edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == before or state[0] == 0:
            return edges.withColumnRenamed("low", "component")
        before, edges = state, _pointed_at_least(edges)
