"""Months in which a product's orders moved to a lastingly higher or lower level.

A product's orders per month are cut into runs of neighbouring months so that the
orders of each run are as likely as possible at a constant rate, less a penalty
for each cut. Spark counts the orders; a product is then one row with a number per
month of the calendar, and many products are cut at a time in array arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import month_start, ratio

#: Scores closer than this share of their size differ by rounding only.
ROUNDING = 1e-9


def best_cuts(orders: np.ndarray) -> list[list[int]]:
    """For each row of ``orders``, a number per month, the months before which the best split cuts.

    Works backwards: the best split from a month on takes the run that starts
    there and the best split after it. Of equal scores the one with fewer cuts
    wins, then the one whose first differing cut is earlier.
    """
    rows, months = orders.shape
    totals = np.concatenate([np.zeros((rows, 1)), np.cumsum(orders, axis=1)], axis=1)
    score, cuts, until = np.zeros((rows, months + 1)), np.zeros((rows, months + 1), int), np.full((rows, months + 1), months)
    for start in range(months - 1, -1, -1):
        ends = np.arange(start + 1, months + 1)
        inside = totals[:, ends] - totals[:, [start]]
        run = inside * np.log(np.where(inside > 0, inside, 1) / (ends - start))
        cut = (ends < months).astype(int)
        scores, number = run + score[:, ends] - log(months) * cut, cuts[:, ends] + cut
        top = scores.max(axis=1, keepdims=True)
        equal = scores >= top - ROUNDING * np.maximum(np.abs(top), 1)
        choice = np.where(equal, number, months + 1).argmin(axis=1)
        every = np.arange(rows)
        score[:, start], cuts[:, start], until[:, start] = scores[every, choice], number[every, choice], ends[choice]
    found = []
    for row in range(rows):
        places, at = [], int(until[row, 0]) if months else 0
        while at < months:
            places.append(at)
            at = int(until[row, at])
        found.append(places)
    return found


def product_sales_level_changes(sales: DataFrame) -> DataFrame:
    """Per product and month in which its level changed: mean monthly orders in the run of months before and after.

    Months without any order line are no months here. A product without a change has no row.
    """
    lines = sales.where("order_date IS NOT NULL").select("product_key", month_start("order_date").alias("month"), "order_number").distinct()
    monthly = lines.groupBy("product_key", "month").agg(F.count(F.lit(1)).alias("orders"))
    calendar = sorted(row[0] for row in sales.where("order_date IS NOT NULL").select(month_start("order_date")).distinct().collect())
    place = {month: k for k, month in enumerate(calendar)}
    series = monthly.groupBy("product_key").agg(F.collect_list("month").alias("months"), F.collect_list("orders").alias("orders"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.to_pydict()
            orders = np.zeros((batch.num_rows, len(calendar)), np.int64)
            for row, (months, counts) in enumerate(zip(columns["months"], columns["orders"])):
                orders[row, [place[month] for month in months]] = counts
            found = []
            for product, counts, places in zip(columns["product_key"], orders, best_cuts(orders)):
                edges = [0, *places, len(calendar)]
                runs = [(int(counts[a:b].sum()), b - a) for a, b in zip(edges, edges[1:])]
                found += [(product, calendar[at], *before, *after) for at, before, after in zip(places, runs, runs[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found) if found else [()] * 6, kinds)], names)
    names = ["product_key", "change_month", "sum_before", "months_before", "sum_after", "months_after"]
    kinds = [pa.int64(), pa.date32(), *[pa.int64()] * 4]
    changed = series.mapInArrow(cut, "product_key long, change_month date, sum_before long, months_before long, sum_after long, months_after long")
    return changed.select("product_key", "change_month", ratio("sum_before", "months_before", 6).alias("orders_before"),
                          ratio("sum_after", "months_after", 6).alias("orders_after"))
