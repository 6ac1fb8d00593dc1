"""Joining order lines to dimensions without multiplying the fact table.

The marts inner-join each order line to *every* dimension row carrying its
key, so a key stored twice counts its lines twice. Joining the raw tables would
replicate fact rows. Instead each dimension is first collapsed to one row per
key (or per key and reported attributes) with the number of copies and the sum
of the cost, and the line measures are scaled by those counts:

* units and revenue of a line joined to ``k`` product rows are ``k`` times its own;
* its profit over the rows that have a cost is ``sum(amount - cost_i * qty)``
  ``= cost_rows * amount - cost_sum * qty``.

The join is then many-to-one, so a hot product or a duplicated key never
replicates fact rows, and the collapsed dimension is broadcast when a count
proves it small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.physical import join_small


def product_cost_lookup(products: DataFrame, attributes: tuple[str, ...] = ()) -> DataFrame:
    """One row per product key (and ``attributes``): copies, copies with a cost, and their cost sum."""
    return (products.where(F.col("product_key").isNotNull())
            .groupBy("product_key", *attributes)
            .agg(F.count(F.lit(1)).alias("_product_rows"),
                 F.count("cost").alias("_cost_rows"),
                 F.sum("cost").alias("_cost_sum")))


def line_profit(amount: str = "sales_amount", quantity: str = "quantity"):
    """Profit of a line summed over its joined product rows that carry a cost; null if none."""
    a, q = F.col(amount), F.col(quantity)
    return (F.when(a.isNotNull() & q.isNotNull() & (F.col("_cost_rows") > 0),
                   a * F.col("_cost_rows") - q * F.col("_cost_sum")))


def lines_with_products(sales: DataFrame, products: DataFrame,
                        attributes: tuple[str, ...] = ()) -> DataFrame:
    """Order lines that join at least one product row, with copy-scaled units, revenue and profit.

    Adds ``lines_x``, ``units_x``, ``revenue_x`` and ``profit_x``: the number of
    joined product rows and the line's quantity, amount and profit summed over
    them. With ``attributes`` (such as ``category``) a line yields one row per
    distinct attribute value among its product rows.
    """
    lookup = product_cost_lookup(products, attributes)
    joined = join_small(sales, lookup, "product_key", source=products)
    return (joined
            .withColumn("lines_x", F.col("_product_rows"))
            .withColumn("units_x", F.col("quantity").cast("long") * F.col("_product_rows"))
            .withColumn("revenue_x", F.col("sales_amount") * F.col("_product_rows"))
            .withColumn("profit_x", line_profit())
            .drop("_product_rows", "_cost_rows", "_cost_sum"))


def customer_name(first: str = "first_name", last: str = "last_name"):
    """First name, one space, last name; a null part counts as empty text."""
    return F.concat(F.coalesce(F.col(first), F.lit("")), F.lit(" "), F.coalesce(F.col(last), F.lit("")))


def customer_groups(customers: DataFrame) -> DataFrame:
    """One row per (customer_key, customer_name, country, birthdate) with its number of records."""
    return (customers.where(F.col("customer_key").isNotNull())
            .select("customer_key", customer_name().alias("customer_name"), "country", "birthdate")
            .groupBy("customer_key", "customer_name", "country", "birthdate")
            .agg(F.count(F.lit(1)).alias("_customer_rows")))


def customer_countries(customers: DataFrame, keep_null_country: bool = False) -> DataFrame:
    """One row per (customer_key, country) with its number of records; null countries optional."""
    keep = F.col("customer_key").isNotNull()
    if not keep_null_country:
        keep = keep & F.col("country").isNotNull()
    return (customers.where(keep)
            .groupBy("customer_key", "country")
            .agg(F.count(F.lit(1)).alias("_customer_rows")))
