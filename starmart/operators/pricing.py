"""How order lines respond to the price that was paid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import ratio


def price_sensitivity(sales: DataFrame) -> DataFrame:
    """Per product: the percentage by which a line's units change when the price paid rises by one percent, and its standard error.

    That is the slope of a least-squares line through the logarithms of price and
    quantity. All products' lines are fitted in one pass, from means and squared
    deviations that tasks merge, so a product with very many lines is no bottleneck.
    """
    paid = (sales.where("sales_amount > 0 AND quantity > 0").select("product_key", "quantity", ratio("sales_amount", "quantity", 2).alias("price"))
            .where("price > 0"))
    x, y = F.ln("price"), F.ln("quantity")
    fitted = paid.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("price").alias("prices"), F.regr_slope(y, x).alias("slope"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))
    residuals = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    varied = F.col("prices") > 1
    return fitted.select(
        "product_key", "lines", "prices", F.when(varied, F.round("slope", 4)).alias("elasticity"),
        F.when(varied & (F.col("lines") > 2), F.round(F.sqrt(residuals / (F.col("lines") - 2) / F.col("sxx")), 4)).alias("std_error"))
