"""One global order over a table that lies in many partitions.

Rows are split by ranges of the sort keys, sorted within each partition, and
written once. Only one count per partition is summed up to turn a row's place in
its partition into its place in the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def split_in_order(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` in order of ``keys``, with its partition ``_part`` and its place ``_row`` in that. Save it before further use."""
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    place = F.monotonically_increasing_id()
    return ordered.withColumns({"_part": F.shiftright(place, 33).cast("int"), "_row": place.bitwiseAND((1 << 33) - 1)})


def running_totals(rows: DataFrame, amount: Column) -> DataFrame:
    """(_part, _before): ``amount`` summed over all earlier partitions; one row per partition."""
    per_part = rows.groupBy("_part").agg(F.sum(amount).cast("long").alias("n"))
    earlier = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    return per_part.select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
