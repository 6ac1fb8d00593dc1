"""Scalar expressions: exact ratios, calendar arithmetic and ordered labels."""

from __future__ import annotations

import datetime as dt
import itertools
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from starmart.functions import (
    age_group, completed_age, customer_persona, month_boundaries, pareto_tier, product_status, ratio,
)


def _half_away(fr: Fraction, places: int) -> float:
    """A fraction rounded half away from zero to ``places``, as the nearest double."""
    scaled = fr * 10 ** places
    mag = (2 * abs(scaled.numerator) + scaled.denominator) // (2 * scaled.denominator)
    return float(Decimal(mag if scaled >= 0 else -mag).scaleb(-places))


def _ratio_rows(spark, pairs, places, multiplier):
    schema = StructType([StructField("n", DecimalType(18, 2)), StructField("d", DecimalType(18, 2))])
    df = spark.createDataFrame(pairs, schema)
    return [r[0] for r in df.select(ratio("n", "d", places, multiplier)).collect()]


def test_ratio_rounds_ties_away_from_zero_once(spark):
    pairs = [(Decimal("1.25"), Decimal("100")), (Decimal("-1.25"), Decimal("100")),
             (Decimal("0.49"), Decimal("9999")), (Decimal("2.34"), Decimal("1")),
             (Decimal("1"), Decimal("8")), (Decimal("-1"), Decimal("8")), (Decimal("5"), Decimal("-3")),
             (Decimal("1"), Decimal("0")), (None, Decimal("1")), (Decimal("1"), None)]
    got = _ratio_rows(spark, pairs, 2, 100)
    want = []
    for n, d in pairs:
        if n is None or d is None or d == 0:
            want.append(None)
        else:
            want.append(_half_away(Fraction(n) * 100 / Fraction(d), 2))
    assert got == want
    assert got[0] == 1.25 and got[1] == -1.25 and got[4] == 12.5 and got[5] == -12.5


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)), min_size=1, max_size=40),
       st.sampled_from([(2, 100), (4, 100), (6, 1)]))
def test_ratio_matches_exact_fractions(spark, pairs, spec):
    places, multiplier = spec
    rows = [(Decimal(n).scaleb(-2), Decimal(d).scaleb(-2)) for n, d in pairs]
    got = _ratio_rows(spark, rows, places, multiplier)
    for (n, d), g in zip(rows, got):
        if d == 0:
            assert g is None
        else:
            assert g == _half_away(Fraction(n) * multiplier / Fraction(d), places)


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2022, 1, 31), dt.date(2022, 2, 1)),
                                (dt.date(2022, 2, 1), dt.date(2022, 1, 31)),
                                (dt.date(2020, 12, 31), dt.date(2022, 1, 1)),
                                (dt.date(2022, 3, 5), dt.date(2022, 3, 30))], "a date, b date")
    assert [r[0] for r in df.select(month_boundaries("a", "b")).collect()] == [1, -1, 13, 0]


def test_completed_age_leap_day_and_future(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2003, 3, 1),), (None,),
                                (dt.date(1953, 2, 28),), (dt.date(2030, 6, 1),)], "b date")
    ages = [r[0] for r in df.select(completed_age("b", "2023-02-28")).collect()]
    assert ages == [23, 19, None, 70, -8]


def test_age_groups_edges(spark):
    df = spark.createDataFrame([(a,) for a in (-3, 19, 20, 29, 30, 69, 70, None)], "a int")
    got = [r[0] for r in df.select(age_group("a")).collect()]
    assert got == ["Under 20", "Under 20", "20-29", "20-29", "30-39", "60-69", "70 and above", "70 and above"]


def test_personas_cover_the_documented_code_counts(spark):
    codes = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(codes, "r int, f int, m int")
    counts = {r[0]: r[1] for r in df.groupBy(customer_persona("r", "f", "m")).count().collect()}
    assert counts == {"Champions": 8, "New Customers": 20, "At Risk (Can't Lose)": 20,
                      "Big Spenders at Risk": 12, "Potential Loyalists": 15, "Needs Attention": 50}


def test_status_and_tier_use_exact_ratios(spark):
    rows = [(Decimal("240"), Decimal("300")), (Decimal("239.99"), Decimal("300")),
            (Decimal("45"), Decimal("0")), (Decimal("-5"), Decimal("16")), (Decimal("10"), Decimal("-20")),
            (None, Decimal("1"))]
    df = spark.createDataFrame(rows, "p decimal(38,2), c decimal(38,2)")
    got = [r[0] for r in df.select(product_status("p", "c")).collect()]
    assert got == ["Excellent Efficiency", "High Efficiency", "Low Efficiency", "LOSS LEADER",
                   "Low Efficiency", "Low Efficiency"]
    tiers = spark.createDataFrame(
        [(Decimal("1"), Decimal("80"), Decimal("100")), (Decimal("1"), Decimal("80.01"), Decimal("100")),
         (Decimal("1"), Decimal("95"), Decimal("100")), (Decimal("1"), Decimal("96"), Decimal("100")),
         (Decimal("1"), Decimal("5"), Decimal("0")), (Decimal("1"), Decimal("5"), Decimal("-10")),
         (Decimal("-1"), Decimal("5"), Decimal("10"))],
        "p decimal(38,2), run decimal(38,2), total decimal(38,2)")
    got = [r[0] for r in tiers.select(pareto_tier("p", "run", "total")).collect()]
    assert got == ["Top Tier", "Mid Tier", "Mid Tier", "Long Tail", "Long Tail", "Top Tier", "Loss Leader"]


def test_ratio_of_integer_columns(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (7, 0)], "a long, b long")
    got = [r[0] for r in df.select(ratio(F.col("a"), F.col("b"), 6)).collect()]
    assert got == [0.333333, 0.666667, None]
