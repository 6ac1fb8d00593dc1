"""Connected components of a graph whose links lie in a table.

Each round points every node at the smallest node it knows, first among its
larger neighbours, then among its smaller ones (star contraction). The number of
rounds grows with the logarithm of the graph, not with the length of its chains.
Smallest neighbours are written before they are joined, so a node with very many
neighbours is split over tasks: by a broadcast, or by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.physical import broadcast_if_small, materialize


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (u, v) with ``low``, the smallest of u and its neighbours."""
    low = materialize(pairs.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low")))
    return pairs.join(broadcast_if_small(low), "u")


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of the undirected ``links``; a component is named after its smallest node.

    Repeated links change nothing. A node linked only to itself is its own component.
    """
    now = materialize(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    state = None
    while True:
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = F.col("low").alias("v")
        large = materialize(_with_smallest(both).where("v >= u").select(F.col("v").alias("u"), down).distinct())
        small = _with_smallest(large)
        now = materialize(small.select(F.col("v").alias("u"), down).union(small.select("u", down)).where("u >= v").distinct())
        found = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if found == state:
            return now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
        state = found
