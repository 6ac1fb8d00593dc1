"""Load-time data quality: rule violations, null profiles, duplicates and orphans.

These reports never drop or alter input rows. Checks against a dimension first
reduce the fact table to one row per key (partial aggregation), so an orphan
count joins two key-sized tables instead of anti-joining every order line. The
cross joins here combine one-row aggregates into one report row.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.config import DEFAULTS
from starmart.functions import as_date, month_start, ratio
from starmart.operators.physical import broadcast_if_small, join_small, materialize
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS

VALIDATION_RULES = (
    "product_key_duplicate", "customer_key_duplicate", "product_key_null", "customer_key_null",
    "fact_product_orphan", "fact_customer_orphan", "ship_before_order", "quantity_not_positive",
)


def _key_profile(dim: DataFrame, key: str) -> DataFrame:
    """Rows with a null key, and rows whose key occurs more than once."""
    per_key = dim.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0))
        .alias("duplicates"))


def _orphans(per_key: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Fact rows (counted per key) whose key is null or matches no dimension row."""
    dim_keys = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_known", F.lit(True))
    joined = join_small(per_key, dim_keys, key, "left", source=dim)
    return joined.agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0))
                      .alias("orphans"))


def validate_star(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per rule with its violation count; every rule is present, 0 when clean.

    The order lines are read once: a grouping-sets aggregation yields line
    counts per product key, per customer key and overall (with the date and
    quantity rule counts), partially aggregated before any shuffle. That small
    result is materialized and compared with the dimensions' key sets.
    """
    rolled = materialize(
        sales.groupingSets([["product_key"], ["customer_key"], []], "product_key", "customer_key")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count_if(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order"),
             F.count_if(F.col("quantity") <= 0).alias("quantity_not_positive"),
             F.grouping_id().alias("_set")))
    by_product = rolled.where(F.col("_set") == 1).select("product_key", "n")
    by_customer = rolled.where(F.col("_set") == 2).select("customer_key", "n")
    overall = rolled.where(F.col("_set") == 3).select("ship_before_order", "quantity_not_positive")
    p = _key_profile(products, "product_key")
    c = _key_profile(customers, "customer_key")
    fp = _orphans(by_product, products, "product_key")
    fc = _orphans(by_customer, customers, "customer_key")
    fv = overall.agg(F.coalesce(F.sum("ship_before_order"), F.lit(0)).alias("ship_before_order"),
                     F.coalesce(F.sum("quantity_not_positive"), F.lit(0)).alias("quantity_not_positive"))
    one = (p.select(F.col("duplicates").alias("pd"), F.col("nulls").alias("pn"))
           .crossJoin(c.select(F.col("duplicates").alias("cd"), F.col("nulls").alias("cn")))
           .crossJoin(fp.select(F.col("orphans").alias("fpo")))
           .crossJoin(fc.select(F.col("orphans").alias("fco")))
           .crossJoin(fv))
    values = ["pd", "cd", "pn", "cn", "fpo", "fco", "ship_before_order", "quantity_not_positive"]
    pairs = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(v).cast("long").alias("violations"))
                      for rule, v in zip(VALIDATION_RULES, values)])
    return one.select(F.inline(pairs))


def star_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share for every column of every table, in one scan per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        cells = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col("_rows").cast("long").alias("rows"),
                                   F.col(f"_n{i}").cast("long").alias("null_count"))
                          for i, c in enumerate(df.columns)])
        parts.append(agg.select(F.inline(cells)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("null_pct", ratio("null_count", "rows", 4, 100))


def fact_duplicate_report(sales: DataFrame) -> DataFrame:
    """Exact double writes and lines re-sent with only a new load time, over the whole table.

    One shuffle: lines are hash-partitioned on the nine business columns, so
    both the ten-column and the nine-column grouping run inside partitions.
    """
    business = list(FACT_BUSINESS_COLUMNS)
    rows = (sales.repartition(*business)
            .groupBy(*business, "loaded_at").agg(F.count(F.lit(1)).alias("copies")))
    groups = rows.groupBy(*business).agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("copies").alias("copies"),
        F.count_if(F.col("copies") > 1).alias("duplicated"))
    return groups.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("loads"), F.lit(0)).cast("long").alias("distinct_rows"),
        F.coalesce(F.sum("duplicated"), F.lit(0)).cast("long").alias("duplicated_groups"),
        F.count(F.lit(1)).cast("long").alias("business_groups"),
        F.count_if(F.col("loads") >= 2).cast("long").alias("resent_groups"),
    ).select("total_rows", "distinct_rows",
             (F.col("total_rows") - F.col("distinct_rows")).alias("exact_duplicate_rows"),
             "duplicated_groups", "business_groups", "resent_groups",
             (F.col("distinct_rows") - F.col("business_groups")).alias("resent_extra_rows"))


def orphan_fact_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines whose product or customer key resolves to no dimension row, with flags."""
    pk = products.where(F.col("product_key").isNotNull()).select("product_key").distinct() \
        .withColumn("_has_product", F.lit(True))
    ck = customers.where(F.col("customer_key").isNotNull()).select("customer_key").distinct() \
        .withColumn("_has_customer", F.lit(True))
    flagged = join_small(join_small(sales, pk, "product_key", "left", source=products),
                         ck, "customer_key", "left", source=customers)
    out = flagged.select(*sales.columns,
                         F.col("_has_product").isNull().alias("missing_product"),
                         F.col("_has_customer").isNull().alias("missing_customer"))
    return out.where(F.col("missing_product") | F.col("missing_customer"))


@F.pandas_udf(StringType())
def case_folded(values: pd.Series) -> pd.Series:
    """Full Unicode case folding, in which "Straße" and "STRASSE" are equal; Spark's ``lower`` keeps them apart."""
    return values.str.casefold()


def country_spelling_variants(customers: DataFrame) -> DataFrame:
    """Raw country values that share a trimmed, case-folded form with another raw value.

    Folding and window run over distinct raw values, not customer rows.
    """
    raw = (customers.where(F.col("country").isNotNull())
           .groupBy("country").agg(F.count(F.lit(1)).alias("customers"))
           .withColumn("normalized_country", case_folded(F.regexp_replace("country", r"^\s+|\s+$", ""))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_country"))
    return (raw.withColumn("spellings", spellings)
            .where(F.col("spellings") >= 2)
            .select("country", "normalized_country", F.col("customers").cast("long"),
                    F.col("spellings").cast("long")))


def quantity_anomalies_by_month(sales: DataFrame) -> DataFrame:
    """Per order month (null for undated lines): returns, zero, missing and bulk quantities."""
    q = F.col("quantity")
    return (sales.groupBy(month_start("order_date").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(q < 0).alias("negative_lines"),
                 F.count_if(q == 0).alias("zero_lines"),
                 F.count_if(q.isNull()).alias("null_lines"),
                 F.count_if(q >= 50).alias("bulk_lines"),
                 F.coalesce(-F.sum(F.when(q < 0, q)), F.lit(0)).cast("long").alias("returned_units")))


def late_arriving_lines(sales: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per load month: dated lines, lines landing over ``threshold_days`` after the order, worst lateness.

    Whole days from order-date midnight to the load time, rounded down, equal
    the calendar-day difference between the load date and the order date.
    """
    lateness = F.datediff(F.col("loaded_at").cast("date"), F.col("order_date"))
    return (sales.where(F.col("order_date").isNotNull())
            .groupBy(month_start("loaded_at").alias("load_month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(lateness > threshold_days).alias("late_lines"),
                 F.max(lateness).cast("int").alias("max_lateness_days"))
            .withColumn("late_pct", ratio("late_lines", "lines", 4, 100)))


def invalid_customer_dates(customers: DataFrame, as_of: _dt.date | str = DEFAULTS.as_of) -> DataFrame:
    """Customer records born after ``as_of`` or after their account was created."""
    b = F.col("birthdate")
    after_as_of = b > as_date(as_of)
    after_create = F.coalesce(b > F.col("create_date"), F.lit(False))
    return (customers.where(b.isNotNull())
            .select("customer_key", "birthdate", "create_date",
                    after_as_of.alias("birth_after_as_of"), after_create.alias("birth_after_create"))
            .where(F.col("birth_after_as_of") | F.col("birth_after_create")))


def unsold_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Catalog product keys that no order line carries, with versions and latest start date."""
    catalog = (products.where(F.col("product_key").isNotNull())
               .groupBy("product_key")
               .agg(F.count(F.lit(1)).alias("versions"), F.max("start_date").alias("latest_start_date")))
    sold = materialize(sales.select("product_key").distinct())
    return catalog.join(broadcast_if_small(sold), "product_key", "left_anti")


def product_first_sale_lag(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog product key: introduction date, first dated sale, and the days between."""
    catalog = (products.where(F.col("product_key").isNotNull())
               .groupBy("product_key").agg(F.min("start_date").alias("start_date")))
    first = materialize(sales.where(F.col("order_date").isNotNull())
                        .groupBy("product_key").agg(F.min("order_date").alias("first_sale_date")))
    return (catalog.join(broadcast_if_small(first), "product_key", "left")
            .withColumn("days_to_first_sale", F.datediff("first_sale_date", "start_date")))
