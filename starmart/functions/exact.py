"""Exact ratios and threshold tests on decimal money.

Money stays in decimals end to end; only a finished ratio becomes a double.
Spark's decimal division rounds its quotient to a fixed scale before any later
``round`` runs, so ``round(a / b, 2)`` can round twice (0.0049996 -> 0.005000 ->
0.01). ``ratio`` instead scales both operands to integers and computes the
half-away-from-zero quotient with integer arithmetic, rounding exactly once.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 2)
_INT = DecimalType(38, 0)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unscaled(c: Column) -> Column:
    """A number with at most two decimal places as an exact integer count of hundredths."""
    return (c.cast(_WIDE) * F.lit(100)).cast(_INT)


def ratio(numerator: Column | str, denominator: Column | str, places: int,
          multiplier: int = 1) -> Column:
    """``numerator * multiplier / denominator`` rounded once, half away from zero.

    Operands are integers or decimals with at most two places. The result is a
    double holding the correctly rounded decimal; it is null when either operand
    is null or the denominator is zero. The divisor keeps its sign.
    """
    n = _unscaled(_as_col(numerator))
    d = _unscaled(_as_col(denominator))
    k = F.lit(multiplier * 10 ** places).cast(_INT)
    top = F.lit(2).cast(_INT) * F.abs(n) * k + F.abs(d)
    bottom = F.lit(2).cast(_INT) * F.abs(d)
    # top - top % bottom is an exact multiple of bottom, so the division is exact.
    magnitude = ((top - top % bottom) / bottom).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    scaled = (signed * F.lit(Decimal(1).scaleb(-places))).cast(DecimalType(38, places))
    return F.when(d == 0, F.lit(None)).otherwise(scaled.cast("double"))


def ratio_at_least(numerator: Column | str, denominator: Column | str, cut: str) -> Column:
    """Whether ``numerator / denominator >= cut`` exactly; false for a zero or null divisor.

    Cross-multiplies instead of dividing, and flips the test for a negative divisor.
    """
    n, d, c = _as_col(numerator), _as_col(denominator), F.lit(Decimal(cut))
    return (F.when(d > 0, n >= c * d)
            .when(d < 0, n <= c * d)
            .otherwise(F.lit(False)))


def ratio_at_most(numerator: Column | str, denominator: Column | str, cut: str) -> Column:
    """Whether ``numerator / denominator <= cut`` exactly; false for a zero or null divisor."""
    n, d, c = _as_col(numerator), _as_col(denominator), F.lit(Decimal(cut))
    return (F.when(d > 0, n <= c * d)
            .when(d < 0, n >= c * d)
            .otherwise(F.lit(False)))


def exact_double(value: Column | str) -> Column:
    """Unrounded double of a quotient, for statistics such as a correlation."""
    return _as_col(value).cast("double")
