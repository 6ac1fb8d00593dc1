"""Column expressions used by every operator; all of them run in the JVM."""

from starmart.functions.dates import (
    as_date, completed_age, days_between, month_boundaries, month_start, week_start,
)
from starmart.functions.exact import exact_double, ratio, ratio_at_least, ratio_at_most
from starmart.functions.labels import (
    age_group, customer_persona, pareto_tier, product_status, rfm_code,
)

__all__ = [
    "age_group", "as_date", "completed_age", "customer_persona", "days_between",
    "exact_double", "month_boundaries", "month_start", "pareto_tier", "product_status",
    "ratio", "ratio_at_least", "ratio_at_most", "rfm_code", "week_start",
]
