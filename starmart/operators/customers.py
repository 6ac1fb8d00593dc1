"""Customer 360: value, recency, RFM scores, personas and country profit share.

Plan, per buying customer group (key, name, country, birthdate):

1. order lines join the collapsed product dimension (broadcast when proven
   small) and are aggregated per (customer_key, order_number), then per
   customer_key: distinct orders without a distinct-count expansion, and
   partial aggregation absorbs a hot customer before the shuffle;
2. the per-key totals join the customer groups; a group's sums are its
   record count times the key's sums;
3. the result is materialized once, because the three quintiles and the
   country totals each read it;
4. quintiles use the range-split ordering of ``ranking`` (no single-task
   window); country totals are an aggregate joined back null-safely, so a
   country holding a third of all customers is never one window partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starmart.config import DEFAULTS
from starmart.functions import (
    age_group, as_date, completed_age, customer_persona, month_boundaries, ratio, rfm_code,
)
from starmart.operators.dimensions import trim_space
from starmart.operators.physical import broadcast_if_small, join_small, materialize
from starmart.operators.ranking import SortKey, add_ntile
from starmart.operators.star_joins import customer_groups, lines_with_products

MONEY_TOTAL = DecimalType(38, 2)
GROUP_KEY = ("customer_key", "customer_name", "country", "birthdate")
TIE_BREAK = [SortKey(c) for c in GROUP_KEY]

CUSTOMER_360_COLUMNS = (
    "customer_key", "customer_name", "country", "birthdate", "age", "total_orders",
    "total_items_bought", "recency_months", "lifespan_months", "total_revenue", "total_profit",
    "avg_order_value", "avg_monthly_spend", "age_group", "r_score", "f_score", "m_score",
    "rfm_code", "customer_persona", "country_grand_total_profit", "profit_contribution_pct",
)


def customer_ages(customers: DataFrame, as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """Completed age and age band for every customer record, repeats kept."""
    return (customers
            .select("customer_key", "birthdate")
            .withColumn("age", completed_age("birthdate", as_of))
            .withColumn("age_group", age_group("age")))


def customer_key_totals(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer key: distinct orders, units, revenue, profit, first and last order date."""
    per_order = (lines_with_products(sales, products)
                 .groupBy("customer_key", "order_number")
                 .agg(F.sum("units_x").alias("units"),
                      F.sum("revenue_x").alias("revenue"),
                      F.sum("profit_x").alias("profit"),
                      F.min("order_date").alias("first_order"),
                      F.max("order_date").alias("last_order")))
    return (per_order.groupBy("customer_key")
            .agg(F.count("order_number").alias("total_orders"),
                 F.sum("units").alias("units"),
                 F.sum("revenue").alias("revenue"),
                 F.sum("profit").alias("profit"),
                 F.min("first_order").alias("first_order"),
                 F.max("last_order").alias("last_order")))


def customer_metrics(sales: DataFrame, customers: DataFrame, products: DataFrame,
                     as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """The customer 360 measures before scoring, one row per buying customer group."""
    return metrics_of_totals(customer_key_totals(sales, products), customers, as_of)


def metrics_of_totals(totals: DataFrame, customers: DataFrame, as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """``customer_metrics`` from the totals per customer key."""
    groups = customer_groups(customers)
    copies = F.col("_customer_rows")
    joined = join_small(totals, groups, "customer_key", source=customers)
    revenue = (F.col("revenue") * copies).cast(MONEY_TOTAL)
    lifespan = month_boundaries("first_order", "last_order")
    return (joined.select(
        "customer_key", "customer_name", "country", "birthdate",
        completed_age("birthdate", as_of).alias("age"),
        F.col("total_orders").cast("long").alias("total_orders"),
        (F.col("units") * copies).cast("long").alias("total_items_bought"),
        month_boundaries("last_order", as_date(as_of)).alias("recency_months"),
        lifespan.alias("lifespan_months"),
        revenue.alias("total_revenue"),
        (F.col("profit") * copies).cast(MONEY_TOTAL).alias("total_profit"),
    )
        .withColumn("avg_order_value", ratio("total_revenue", "total_orders", 6))
        .withColumn("avg_monthly_spend",
                    F.when(F.col("lifespan_months") == 0, F.col("total_revenue").cast("double"))
                    .otherwise(ratio("total_revenue", "lifespan_months", 6)))
        .withColumn("age_group", age_group("age")))


def rfm_scores(metrics: DataFrame, buckets: int = 5, **ranking) -> DataFrame:
    """Add r_score, f_score and m_score: equal-count quintiles, 5 being best.

    Recency is ordered descending with nulls last (no dated order scores best),
    orders ascending, profit ascending with nulls first; ties break on the
    group key. ``ranking`` passes range-split settings through.
    """
    ranking.setdefault("n", metrics.count())
    scored = add_ntile(metrics, [SortKey("recency_months", descending=True, nulls_first=False)]
                       + TIE_BREAK, "r_score", buckets, **ranking)
    scored = add_ntile(scored, [SortKey("total_orders")] + TIE_BREAK, "f_score", buckets, **ranking)
    return add_ntile(scored, [SortKey("total_profit")] + TIE_BREAK, "m_score", buckets, **ranking)


def customer_personas(scored: DataFrame) -> DataFrame:
    """Add the three-digit RFM code and the persona."""
    return (scored.withColumn("rfm_code", rfm_code("r_score", "f_score", "m_score"))
            .withColumn("customer_persona", customer_persona("r_score", "f_score", "m_score")))


def country_profit_share(df: DataFrame) -> DataFrame:
    """Add the country's total profit and the row's percentage share of it (2 places).

    Null countries form one group; totals are aggregated and joined back on a
    null-safe key instead of a window partitioned by country.
    """
    totals = (df.groupBy("country")
              .agg(F.sum("total_profit").cast(MONEY_TOTAL).alias("country_grand_total_profit"))
              .withColumnRenamed("country", "_country"))
    joined = df.join(broadcast_if_small(totals), df["country"].eqNullSafe(F.col("_country")), "inner")
    return (joined.drop("_country")
            .withColumn("profit_contribution_pct",
                        ratio("total_profit", "country_grand_total_profit", 2, multiplier=100)))


def scored_customers(sales: DataFrame, customers: DataFrame, products: DataFrame,
                     as_of: _dt.date | str = DEFAULTS.as_of, **ranking) -> DataFrame:
    """Customer metrics, materialized, with RFM scores, code and persona."""
    return score(customer_metrics(sales, customers, products, as_of), **ranking)


def score(metrics: DataFrame, **ranking) -> DataFrame:
    """``metrics``, materialized, with RFM scores, code and persona."""
    return customer_personas(rfm_scores(materialize(metrics), **ranking))


def customer_360(sales: DataFrame, customers: DataFrame, products: DataFrame,
                 as_of: _dt.date | str = DEFAULTS.as_of, **ranking) -> DataFrame:
    """One row per buying customer group with value, recency, RFM persona and country share."""
    return customer_360_of_totals(customer_key_totals(sales, products), customers, as_of, **ranking)


def customer_360_of_totals(totals: DataFrame, customers: DataFrame, as_of: _dt.date | str = DEFAULTS.as_of, **ranking) -> DataFrame:
    """``customer_360`` from the totals per customer key."""
    return country_profit_share(score(metrics_of_totals(totals, customers, as_of), **ranking)).select(*CUSTOMER_360_COLUMNS)


def persona_moves(sales: DataFrame, customers: DataFrame, products: DataFrame,
                  before: _dt.date | str = _dt.date(2024, 1, 1),
                  after: _dt.date | str = _dt.date(2025, 1, 1), **ranking) -> DataFrame:
    """Per customer group of the later of two snapshots: its country, and its persona in both.

    Each snapshot is the customer mart over lines ordered before its date, scored
    as of that date. Groups are matched null-safely on the group key; a group
    that only the later snapshot has gets a null earlier persona.
    """
    def snapshot(day, label):
        dated = sales.where(F.col("order_date") < as_date(day))
        scored = scored_customers(dated, customers, products, day, **ranking)
        return scored.select(*GROUP_KEY, F.col("customer_persona").alias(label))

    earlier = snapshot(before, "persona_before")
    later = snapshot(after, "persona_after")
    e = earlier.select(*[F.col(c).alias(f"_e_{c}") for c in GROUP_KEY], "persona_before")
    match = [later[c].eqNullSafe(e[f"_e_{c}"]) for c in GROUP_KEY]
    cond = match[0]
    for m in match[1:]:
        cond = cond & m
    return later.join(e, cond, "left").select("country", "persona_before", "persona_after")


def persona_transitions(moves: DataFrame) -> DataFrame:
    """Customers per (earlier persona, later persona)."""
    return moves.groupBy("persona_before", "persona_after").agg(F.count(F.lit(1)).alias("customers"))


def persona_transitions_by_country(moves: DataFrame, aliases: DataFrame) -> DataFrame:
    """``persona_transitions`` within each country, with countries under their usual names.

    Moves are counted per stored spelling first, so only those few rows look up
    a name. Aliases match without regard to case and surrounding white space; of
    several usual names the first counts.
    """
    counted = moves.groupBy("country", "persona_before", "persona_after").agg(F.count(F.lit(1)).alias("customers"))
    usual = (aliases.where("alias IS NOT NULL AND country IS NOT NULL").groupBy(F.lower(trim_space(F.col("alias"))).alias("_alias"))
             .agg(F.min("country").alias("_usual")))
    named = counted.withColumn("_alias", F.lower(trim_space(F.col("country"))))
    return (join_small(named, usual, "_alias", "left", source=aliases)
            .groupBy(F.coalesce("_usual", "country").alias("country"), "persona_before", "persona_after")
            .agg(F.sum("customers").alias("customers")))
