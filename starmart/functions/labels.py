"""Ordered label rules: age bands, RFM personas, efficiency status and Pareto tiers.

Each rule list is evaluated top to bottom and the first match wins, which is
what a chain of ``when`` clauses compiles to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.exact import ratio_at_least, ratio_at_most

# Age bands: (label, lowest age, highest age), both ends inclusive.
AGE_BANDS = (
    ("20-29", 20, 29),
    ("30-39", 30, 39),
    ("40-49", 40, 49),
    ("50-59", 50, 59),
    ("60-69", 60, 69),
)
AGE_UNDER = "Under 20"
AGE_TOP = "70 and above"

# RFM personas in rule order; the last label takes everything else.
CHAMPIONS = "Champions"
NEW_CUSTOMERS = "New Customers"
AT_RISK = "At Risk (Can't Lose)"
BIG_SPENDERS_AT_RISK = "Big Spenders at Risk"
POTENTIAL_LOYALISTS = "Potential Loyalists"
NEEDS_ATTENTION = "Needs Attention"

# Product efficiency labels, by return on cost (profit / cost), and the loss label.
STATUS_LOSS = "LOSS LEADER"
STATUS_CUTS = (
    ("Excellent Efficiency", "0.8"),
    ("High Efficiency", "0.5"),
    ("Moderate Efficiency", "0.2"),
)
STATUS_LOW = "Low Efficiency"

# Pareto tiers, by running share of company profit, and the loss label.
TIER_LOSS = "Loss Leader"
TIER_CUTS = (
    ("Top Tier", "0.80"),
    ("Mid Tier", "0.95"),
)
TIER_TAIL = "Long Tail"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """Seven age bands; a null age falls through to the top band."""
    a = _as_col(age)
    rule = F.when(a < 20, AGE_UNDER)
    for label, low, high in AGE_BANDS:
        rule = rule.when(a.between(low, high), label)
    return rule.otherwise(AGE_TOP)


def rfm_code(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """The three score digits as text, such as ``'544'``."""
    return F.concat(*[_as_col(c).cast("string") for c in (r, f, m)])


def customer_persona(r: Column | str, f: Column | str, m: Column | str) -> Column:
    """One of six personas from the R, F and M scores; the first matching rule wins."""
    r, f, m = _as_col(r), _as_col(f), _as_col(m)
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), CHAMPIONS)
            .when((r >= 4) & (f <= 2), NEW_CUSTOMERS)
            .when((r <= 2) & (f >= 4), AT_RISK)
            .when((r <= 2) & (m >= 4), BIG_SPENDERS_AT_RISK)
            .when((r == 3) & (f >= 3), POTENTIAL_LOYALISTS)
            .otherwise(NEEDS_ATTENTION))


def product_status(profit: Column | str, cost: Column | str) -> Column:
    """Loss label for negative profit, else a band of the exact return on cost."""
    p, c = _as_col(profit), _as_col(cost)
    rule = F.when(p < 0, STATUS_LOSS)
    for label, cut in STATUS_CUTS:
        rule = rule.when(ratio_at_least(p, c, cut), label)
    return rule.otherwise(STATUS_LOW)


def pareto_tier(profit: Column | str, running: Column | str, company: Column | str) -> Column:
    """Loss label for negative profit, else a band of the exact running share of company profit."""
    p, run, total = _as_col(profit), _as_col(running), _as_col(company)
    rule = F.when(p < 0, TIER_LOSS)
    for label, cut in TIER_CUTS:
        rule = rule.when(ratio_at_most(run, total, cut), label)
    return rule.otherwise(TIER_TAIL)
