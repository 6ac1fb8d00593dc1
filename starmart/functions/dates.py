"""Calendar arithmetic with the reporting semantics the marts need.

Month differences count month boundaries crossed (31 January to 1 February is
one month), which neither ``months_between`` nor ``timestampdiff`` gives. Ages
are completed years, with a 29 February birthday falling on 28 February in
common years.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: _dt.date | str | Column) -> Column:
    """A literal date, or a date column passed through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``; negative when ``end`` is earlier."""
    s, e = _as_col(start), _as_col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def completed_age(birthdate: Column | str, as_of: _dt.date | str | Column) -> Column:
    """Whole years from ``birthdate`` to ``as_of``; negative for a future birthdate.

    The birthday in ``as_of``'s year is ``add_months(birthdate, 12 * years)``,
    which moves 29 February to 28 February in a common year.
    """
    b, a = _as_col(birthdate), as_date(as_of)
    years = F.year(a) - F.year(b)
    passed_birthday = F.add_months(b, years * 12) > a
    return (years - F.when(passed_birthday, 1).otherwise(0)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(_as_col(day).cast("date"), "month")


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _as_col(day).cast("date")).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed calendar days from ``start`` to ``end``."""
    return F.datediff(_as_col(end), _as_col(start))
