"""Shards along a Hilbert curve over several metadata columns.

Each column is quantised at quantiles of its own distribution, rows are ordered
by their cell's place on the curve, and the order is cut into runs whose row
counts differ by one at most. Neighbours on the curve are neighbours in every
column, so each shard covers a small box and a reader that filters on any of the
columns can skip most shards by their Parquet statistics.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.ordering import running_totals, split_in_order
from starmart.llm.tables import saved


def curve_index(cells: list[np.ndarray], bits: int) -> np.ndarray:
    """Places on the Hilbert curve through a grid of 2**bits cells a side, by Skilling's transform of the coordinates."""
    x = [c.astype(np.int64) for c in cells]
    q = 1 << (bits - 1)
    while q > 1:
        low = q - 1
        for i in range(len(x)):
            inverted = (x[i] & q) != 0
            swap = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] = x[0] ^ np.where(inverted, low, swap)
            x[i] = x[i] ^ swap if i else x[0]
        q >>= 1
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn, q = np.zeros_like(x[0]), 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | ((c ^ turn) >> b & 1)
    return index


def _as_number(df: DataFrame, column: str):
    """A number in the order of the column: itself, or six bytes of a string after the prefix that all its values share."""
    kind = df.schema[column].dataType
    if not isinstance(kind, T.StringType):
        return F.col(column).cast("double")
    low, high = df.agg(F.min(column), F.max(column)).first()
    low, high = (x.encode() if x else b"" for x in (low, high))
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    part = F.substring(F.encode(F.col(column), "UTF-8"), same + 1, 6)
    return F.conv(F.rpad(F.hex(part), 12, "0"), 16, 10).cast("double")


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, ties: list[str], bits: int = 5) -> DataFrame:
    """``df`` with ``curve`` (place on the curve), ``shard`` from 0 to shards - 1, and ``slot``, gapless from 0 in each shard.

    Shards' row counts differ by at most one. Rows in one cell follow each other
    by the columns ``ties``; repeated rows take neighbouring slots. Nulls lie in
    a dimension's lowest cell. Existing columns of those names are replaced. An
    empty table gives an empty result.
    """
    numbers = {f"_d{i}": _as_number(df, c) for i, c in enumerate(dimensions)}
    held = [F.col(c).alias(f"_t{i}") for i, c in enumerate(ties)]
    placed = df.select(F.struct("*").alias("_all"), *held, *(n.alias(c) for c, n in numbers.items()))
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = placed.agg(*(F.percentile_approx(c, steps, 10_000) for c in numbers)).first()
    cuts = [np.unique(np.asarray(c if c is not None else [], float)) for c in cuts]

    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(np.isnan(v := c.to_numpy(float, na_value=np.nan)), 0, np.searchsorted(cut, v, side="right"))
                 for c, cut in zip(columns, cuts)]
        return pd.Series(curve_index(cells, bits))

    placed = placed.withColumn("curve", F.pandas_udf(place, "long")(*numbers)).drop(*numbers)
    rows = saved(split_in_order(placed, "curve", *(f"_t{i}" for i in range(len(ties)))))
    total = rows.count()
    at = F.col("_before") + F.col("_row")
    shard = F.expr(f"(_before + _row) * {shards} div {max(total, 1)}")
    return (rows.join(F.broadcast(running_totals(rows, F.lit(1))), "_part")
            .withColumn("shard", shard.cast("int"))
            .withColumn("slot", at - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}"))
            .select(*(F.col("_all")[c].alias(c) for c in df.columns if c not in ("curve", "shard", "slot")), "curve", "shard", "slot"))


def write_shards(df: DataFrame, path: str) -> None:
    """Writes the result of ``hilbert_shards`` as one folder of files per shard, in order of the slots; ``path`` must be new."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
