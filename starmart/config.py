"""Defaults shared by the operators.

``as_of`` replaces a wall clock so that reports are repeatable; ``sla_days`` is
the shipping target. The two size bounds decide physical strategy only, never a
result: a dimension is broadcast only when a count proves it holds at most
``max_broadcast_rows`` rows, and a global ordering is split into ranges of about
``rows_per_range`` rows so that no single task sorts the whole table.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Defaults:
    as_of: _dt.date = _dt.date(2025, 1, 1)
    sla_days: int = 7
    max_broadcast_rows: int = 2_000_000
    rows_per_range: int = 250_000
    max_ranges: int = 4096


DEFAULTS = Defaults()
