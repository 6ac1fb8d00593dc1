"""What customers buy next: sequences of products that many customers follow.

Sequences grow by one product per round. A customer is held as the days on which
they bought each product, and, for each sequence they follow, the first day on
which it can be complete; the next product must be bought after that day. Only
sequences with enough followers grow further, so a round's rows are bounded by
those, and a customer with very many purchases is spread over its products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ratio
from starmart.operators.baskets import min_count
from starmart.operators.physical import broadcast_if_small, materialize


def next_product_sequences(sales: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more products, each bought on a later day than the one before, by at least ``min_share`` of all customers.

    ``next_share`` is the share of those who followed the sequence before its last
    product that went on to it.
    """
    bought = sales.where("order_date IS NOT NULL").select("customer_key", "product_key", "order_date").distinct()
    days = materialize(bought.groupBy("customer_key", "product_key").agg(F.collect_list("order_date").alias("days")))
    needed = min_count(min_share, days.select("customer_key").distinct().count(), floor=1)

    def followed(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Sequences with enough followers, and who follows them; ``steps`` has a row per customer and sequence."""
        steps = materialize(steps)
        often = materialize(steps.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= needed))
        return often, steps.join(broadcast_if_small(often.select("sequence")), "sequence", "left_semi")

    often, followers = followed(days.select("customer_key", F.array("product_key").alias("sequence"), F.array_min("days").alias("done")))
    popular = often.select(F.col("sequence")[0].alias("product_key"))
    days = materialize(days.join(broadcast_if_small(popular), "product_key", "left_semi"))
    found = None
    while not often.isEmpty():
        after = F.array_min(F.filter("days", lambda day: day > F.col("done")))
        longer, followers = followed(followers.join(days, "customer_key").select(
            "customer_key", F.concat("sequence", F.array("product_key")).alias("sequence"), after.alias("done")).where("done IS NOT NULL"))
        before = often.select(F.col("sequence").alias("bought_before"), F.col("customers").alias("came"))
        rows = (longer.select(F.slice("sequence", F.lit(1), F.size("sequence") - 1).alias("bought_before"),
                              F.element_at("sequence", -1).alias("next_product"), "customers")
                .join(broadcast_if_small(before), "bought_before")
                .select("bought_before", "next_product", "customers", ratio("customers", "came", 6).alias("next_share")))
        found = rows if found is None else found.unionByName(rows)
        often = longer
    return found if found is not None else sales.sparkSession.createDataFrame(
        [], "bought_before array<bigint>, next_product bigint, customers bigint, next_share double")
