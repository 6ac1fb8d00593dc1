"""Global orderings without a single-partition window.

``ntile`` and a running sum over a whole table plan in Spark as a window with no
partition key, which sends every row to one task. Here the order is split into
contiguous ranges:

1. ``repartitionByRange`` on all sort keys cuts the rows into ranges; each row
   keeps its partition's number, and the result is written once, so every later
   step sees the same ranges;
2. each range is counted (or summed), and that small table is prefix-summed on
   the Spark driver, one row per range;
3. rows are numbered (or running-summed) inside each range, and the range's
   offset is added, joined from a broadcast table with one row per range.

The keys end with those that break every tie, so heavily tied metrics still
spread across ranges. Where the ranges are cut affects only balance, never the
result. Small inputs use one range, which is the plain window.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.config import DEFAULTS
from starmart.operators.physical import materialize


@dataclass(frozen=True)
class SortKey:
    """One column of a total order: direction and where nulls go."""

    column: str
    descending: bool = False
    nulls_first: bool = True

    def order(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def _assign_ranges(df: DataFrame, keys: list[SortKey], n: int, rows_per_range: int, max_ranges: int) -> tuple[DataFrame, int]:
    """Add ``_range``; returns the frame and the number of ranges."""
    ranges = max(1, min(max_ranges, -(-n // max(1, rows_per_range))))
    if ranges == 1:
        return df.withColumn("_range", F.lit(0)), 1
    return materialize(df.repartitionByRange(ranges, *[k.order() for k in keys]).withColumn("_range", F.spark_partition_id())), ranges


def _offsets(df: DataFrame, agg: Column, ranges: int) -> list:
    """Prefix sums of ``agg`` over ranges 0..ranges-1 (one small row per range on the Spark driver)."""
    rows = df.groupBy("_range").agg(agg.alias("v")).collect()
    per = {r["_range"]: r["v"] for r in rows}
    out, acc = [], 0
    for i in range(ranges):
        out.append(acc)
        v = per.get(i)
        if v is not None:
            acc = acc + v
    return out


def _with_offsets(df: DataFrame, columns: dict[str, tuple[list, str]]) -> DataFrame:
    """Join per-range offsets as columns; the broadcast side has one row per range."""
    def typed(v, dtype: str):
        if dtype.startswith("decimal"):
            return Decimal(v)
        return float(v) if dtype in ("double", "float") else int(v)

    ranges = len(next(iter(columns.values()))[0])
    rows = [(i, *[typed(values[i], dtype) for values, dtype in columns.values()]) for i in range(ranges)]
    schema = "_range int, " + ", ".join(f"{name} {dtype}" for name, (_, dtype) in columns.items())
    table = df.sparkSession.createDataFrame(rows, schema)
    return df.join(F.broadcast(table), "_range")


def global_position(df: DataFrame, keys: list[SortKey], out: str, n: int | None = None,
                    rows_per_range: int | None = None, max_ranges: int | None = None) -> tuple[DataFrame, int]:
    """Add ``out``, the 1-based position of each row in the total order ``keys``.

    ``keys`` must be a total order (the last keys break every tie). Returns the frame and the row count.
    """
    rows_per_range = rows_per_range or DEFAULTS.rows_per_range
    max_ranges = max_ranges or DEFAULTS.max_ranges
    n = df.count() if n is None else n
    ranged, ranges = _assign_ranges(df, keys, n, rows_per_range, max_ranges)
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*[k.order() for k in keys]))
    if ranges == 1:
        return ranged.withColumn(out, within.cast("long")).drop("_range"), n
    counts = _offsets(ranged, F.count(F.lit(1)), ranges)
    joined = _with_offsets(ranged, {"_offset": (counts, "bigint")})
    return joined.withColumn(out, (within + F.col("_offset")).cast("long")).drop("_range", "_offset"), n


def ntile_from_position(position: Column | str, n: int, buckets: int) -> Column:
    """Bucket of a 1-based position among ``n`` rows, as ``ntile(buckets)`` numbers them.

    The first ``n mod buckets`` buckets hold one row more than the others.
    """
    i = F.col(position) if isinstance(position, str) else position
    q, r = divmod(n, buckets)
    big = r * (q + 1)
    head = F.floor((i - 1) / (q + 1)) + 1
    if q == 0:
        return head.cast("int")
    tail = F.floor((i - 1 - big) / q) + 1 + r
    return F.when(i <= big, head).otherwise(tail).cast("int")


def add_ntile(df: DataFrame, keys: list[SortKey], out: str, buckets: int = 5, **kw) -> DataFrame:
    """Add ``out``, the equal-count bucket (1..buckets) of each row in the order ``keys``."""
    pos_col = f"_pos_{out}"
    positioned, n = global_position(df, keys, pos_col, **kw)
    return positioned.withColumn(out, ntile_from_position(pos_col, n, buckets)).drop(pos_col)


def add_running_sum(df: DataFrame, keys: list[SortKey], value: str, out: str,
                    n: int | None = None, rows_per_range: int | None = None,
                    max_ranges: int | None = None) -> DataFrame:
    """Add ``out``, the sum of ``value`` over all rows up to and including this one in ``keys`` order.

    Nulls are skipped; the sum is null until the first non-null value.
    """
    rows_per_range = rows_per_range or DEFAULTS.rows_per_range
    max_ranges = max_ranges or DEFAULTS.max_ranges
    n = df.count() if n is None else n
    ranged, ranges = _assign_ranges(df, keys, n, rows_per_range, max_ranges)
    frame = (Window.partitionBy("_range").orderBy(*[k.order() for k in keys])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = F.sum(value).over(frame)
    dtype = ranged.schema[value].dataType
    if ranges == 1:
        return ranged.withColumn(out, within.cast(dtype)).drop("_range")
    sums = _offsets(ranged, F.sum(value), ranges)
    seen = _offsets(ranged, F.count(value), ranges)
    joined = _with_offsets(ranged, {"_sum_before": (sums, dtype.simpleString()), "_seen_before": (seen, "bigint")})
    running = (F.when(within.isNull() & (F.col("_seen_before") == 0), F.lit(None))
               .otherwise(F.coalesce(within, F.lit(0)) + F.col("_sum_before")))
    return joined.withColumn(out, running.cast(dtype)).drop("_range", "_sum_before", "_seen_before")
