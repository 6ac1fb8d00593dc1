"""Connected components of a graph whose edges lie in a Spark table.

Alternating star contraction: each round points every node at the smallest node
it knows, first among its larger neighbours, then among its smaller ones. It
ends when a round changes nothing, after a number of rounds that grows with the
logarithm of the graph, not with the length of its chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved


def _smallest(pairs: DataFrame) -> DataFrame:
    """(node, neighbour) rows with ``low``, the node's smallest neighbour or itself.

    The aggregate combines a hub's rows before the shuffle. It is written first, as
    adaptive execution splits a hub's rows over tasks only in a join of two plain shuffles.
    """
    low = saved(pairs.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low")))
    return pairs.join(low, "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of an ordered type); component is its smallest node.

    Loops and repeated edges change nothing, edges with a null end are ignored,
    and an empty table gives an empty result.
    """
    now = saved(edges.where("a IS NOT NULL AND b IS NOT NULL").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                .where("u <> v").distinct())
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = saved(_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u <> v").distinct())
        lowered = _smallest(large)
        small = (lowered.select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .union(lowered.select("u", F.col("low").alias("v"))).where("u <> v").distinct())
        now = saved(small)
        found = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
