"""Publishing reporting tables and the curated order-line table.

A published table is a catalog view over one immutable version folder:

1. the rows are written to a new folder ``<root>/<table>/version_<run id>``; Spark's
   commit protocol makes the folder visible only when every task succeeded;
2. ``CREATE OR REPLACE VIEW`` repoints the table name at that folder, a single
   catalog operation, so a reader sees the old version or the new one, never a
   mix.

A run stopped at any point leaves the previous version in place, and rerunning
writes a fresh folder with the same rows. Old version folders are left for the
operator's retention policy; this code removes nothing it did not just write.

The curated order-line table is partitioned by order month, so monthly reports
prune to their months, and a backfill rewrites one month with Spark's dynamic
partition overwrite, leaving every other month's files untouched.
"""

from __future__ import annotations

import base64
import datetime as _dt
import json
import os
import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from starmart.config import DEFAULTS
from starmart.functions import as_date, month_start
from starmart.operators import customers as cu
from starmart.operators import logistics as lo
from starmart.operators import products as pr
from starmart.operators import trends as tr
from starmart.sources import read_star, read_table
from starmart.sources.schemas import FACT_BUSINESS_COLUMNS, FACT_SALES

DATABASE = "starmart"

# Dashboard display names of the four reporting tables, in column order; None hides a column.
DISPLAY_NAMES = {
    "customer_360": {
        "customer_key": "customer_key", "customer_name": "Customer Name", "country": "Country",
        "birthdate": "Birthdate", "age": "Age", "total_orders": "Total Orders",
        "total_items_bought": "Total Items Bought", "recency_months": "Recency (Months)",
        "lifespan_months": "Lifespan (Months)", "total_revenue": "Total Revenue",
        "total_profit": "Total Profit", "avg_order_value": "Avg Order Value",
        "avg_monthly_spend": "Avg Monthly Spend", "age_group": "Age Group", "r_score": "R_Score",
        "f_score": "F_Score", "m_score": "M_Score", "rfm_code": "RFM Code",
        "customer_persona": "Customer Persona", "country_grand_total_profit": "Country Grand Total Profit",
        "profit_contribution_pct": "Profit Contribution %",
    },
    "product_360": {
        "product_key": None, "category": "Category", "product_name": "Product Name",
        "requires_maintenance": "Requires Maintenance", "order_count": "Order Count",
        "total_units_sold": "Total Units Sold", "total_revenue": "Total Revenue", "total_cost": "Total Cost",
        "total_profit": "Total Profit", "average_selling_price": "Average Selling Price",
        "average_unit_cost": "Average Unit Cost", "profit_margin_pct": "Profit Margin %", "roi_pct": "ROI %",
        "profit_contribution_pct": "Profit Contribution %", "cumulative_profit_pct": "Cumulative Profit %",
        "product_status": "Product Status", "pareto_tier": "Pareto Tier",
    },
    "monthly_trends": {
        "month_start": "Month Start", "sales_year": "Sales Year", "sales_month": "Sales Month",
        "monthly_profit": "Monthly Profit", "previous_month_profit": "Previous Month Profit",
        "mom_growth_pct": "MoM Growth %", "same_month_last_year_profit": "Same Month Last Year Profit",
        "yoy_growth_pct": "YoY Growth %",
    },
    "logistics_by_country": {
        "country": "Country", "avg_days_to_ship": "Avg Days to Ship", "total_late_orders": "Total Late Orders",
        "late_shipment_rate": "Late Shipment Rate", "total_orders": "Total Orders",
        "total_units_sold": "Total Units Sold", "avg_units_per_order": "Avg Units per Order",
    },
}

CURATED_FACT = StructType(FACT_SALES.fields + [StructField("order_month", DateType())])


def default_root(spark: SparkSession) -> str:
    """Where published tables live unless a root is given: under the session's warehouse folder."""
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), DATABASE)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def publish_table(df: DataFrame, name: str, root: str, database: str = DATABASE,
                  display_names: dict[str, str | None] | None = None) -> tuple[str, int]:
    """Write ``df`` to a new version folder and repoint view ``database.name`` at it.

    Returns the version folder and the number of rows written. With
    ``display_names`` a second view ``<name>_display`` exposes dashboard headers.
    """
    spark = df.sparkSession
    path = version_folder(root, name)
    df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}")
    source = f"parquet.{_quote(path)}"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(database)}.{_quote(name)} AS SELECT * FROM {source}")
    if display_names:
        cols = ", ".join(f"{_quote(c)} AS {_quote(display_names.get(c, c))}" for c in df.columns if display_names.get(c, c))
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(database)}.{_quote(name + '_display')} "
                  f"AS SELECT {cols} FROM {source}")
    return path, spark.read.parquet(path).count()


def published(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """``df`` written as table ``name`` and read back, so a report and its table hold the same rows."""
    path, _ = publish_table(df, name, root or default_root(df.sparkSession))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def older_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The complete version folders of table ``name`` (column ``folder``) that a later version has replaced.

    A run that was stopped while writing leaves a folder that isn't among them.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(os.path.join(root, name))
    folder = F.regexp_extract("path", r"^(.*/version_[^/]+)/", 1)
    folders = files.groupBy(folder.alias("folder")).agg(F.max("modificationTime").alias("written"))
    latest = folders.agg(F.max_by("folder", "written").alias("latest"))
    return folders.join(F.broadcast(latest), F.col("folder") != F.col("latest")).select("folder")


def reporting_tables(sales: DataFrame, customers: DataFrame, products: DataFrame,
                     as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days) -> dict[str, DataFrame]:
    """The four reporting tables over one star, each from its own joins."""
    return {
        "customer_360": cu.customer_360(sales, customers, products, as_of),
        "product_360": pr.product_360(sales, products),
        "monthly_trends": tr.monthly_trends(sales, products),
        "logistics_by_country": lo.logistics_by_country(sales, customers, sla_days),
    }


def publish_bi_marts(spark: SparkSession, folder: str, root: str | None = None,
                     as_of=DEFAULTS.as_of, sla_days: int = DEFAULTS.sla_days,
                     display_names: bool = False) -> DataFrame:
    """Rebuild the four reporting tables from the star, each from its own joins, and publish them.

    Returns one row per published table with the number of rows written.
    """
    root = root or default_root(spark)
    s = read_star(spark, folder)
    written = []
    for name, df in reporting_tables(s.sales, s.customers, s.products, as_of, sla_days).items():
        _, rows = publish_table(df, name, root, display_names=DISPLAY_NAMES[name] if display_names else None)
        written.append((name, rows))
    return spark.createDataFrame(written, "table_name string, row_count bigint")


def with_order_month(sales: DataFrame) -> DataFrame:
    """Order lines with ``order_month``, the first day of the order month (null when undated)."""
    return sales.withColumn("order_month", month_start("order_date"))


def version_folder(root: str, name: str) -> str:
    return os.path.join(root, name, f"version_{_dt.datetime.now(_dt.UTC):%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}")


def write_curated_fact(sales: DataFrame, root: str, name: str = "fact_sales_by_month", source: str = "") -> str:
    """Write order lines partitioned by order month to a new version folder and repoint the view.

    The view remembers ``source``, the folder that the lines come from, beside
    its own folder. Returns the version folder.
    """
    spark = sales.sparkSession
    path = version_folder(root, name)
    with_order_month(sales).hint("rebalance", F.col("order_month")).write.mode("errorifexists").partitionBy("order_month").parquet(path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(DATABASE)}")
    place = base64.b64encode(json.dumps([root, source, path]).encode()).decode()
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(DATABASE)}.{_quote(name)} TBLPROPERTIES ('starmart.place' = '{place}') "
              f"AS SELECT * FROM parquet.{_quote(path)}")
    return path


def curated_folder(spark: SparkSession, root: str, source: str, name: str = "fact_sales_by_month") -> str | None:
    """Where the published curated table of ``source`` under ``root`` lives; None if another or none is published."""
    try:
        rows = spark.sql(f"SHOW TBLPROPERTIES {_quote(DATABASE)}.{_quote(name)}").collect()
    except AnalysisException:
        return None
    for key, value in rows:
        if key == "starmart.place":
            of_root, of_source, path = json.loads(base64.b64decode(value))
            return path if (of_root, of_source) == (root, source) else None
    return None


def write_fact_by_order_month(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every order line, unchanged, as a curated table partitioned by order month.

    The source is read with its declared schema and rejected on any mismatch.
    Returns the written table, read back with its declared schema.
    """
    path = write_curated_fact(read_table(spark, folder, "fact_sales"), root or default_root(spark), source=folder)
    return read_curated(spark, path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """The curated order-line table at ``path`` with its declared schema."""
    return spark.read.schema(CURATED_FACT).parquet(path)


def collapse_copies(sales: DataFrame) -> DataFrame:
    """One row per distinct combination of the nine business columns, with the earliest load time."""
    return (sales.groupBy(*FACT_BUSINESS_COLUMNS)
            .agg(F.min("loaded_at").alias("loaded_at"))
            .select(*[f.name for f in FACT_SALES.fields]))


def lines_not_in(batch: DataFrame, curated: DataFrame) -> DataFrame:
    """The lines of ``batch``, copies collapsed and with their order month, that the curated table lacks.

    Its lines are looked up only in the order months that the batch touches
    (partition pruning), with nulls matching nulls.
    """
    months = [r[0] for r in with_order_month(batch).select("order_month").distinct().collect()]
    dated = [m for m in months if m is not None]
    touched = F.col("order_month").isin(dated) if dated else F.lit(False)
    if len(dated) < len(months):
        touched = touched | F.col("order_month").isNull()
    known = curated.where(touched).select(*FACT_BUSINESS_COLUMNS).alias("k")
    match = reduce(and_, [F.col(f"n.{c}").eqNullSafe(F.col(f"k.{c}")) for c in FACT_BUSINESS_COLUMNS])
    return with_order_month(collapse_copies(batch)).alias("n").join(known, match, "left_anti")


def backfill_order_month(spark: SparkSession, sales: DataFrame, curated_path: str,
                         month: _dt.date | str = _dt.date(2024, 6, 1)) -> DataFrame:
    """Replace one month of the curated table with the collapsed raw lines of that month.

    Only the chosen month's partition is rewritten (dynamic partition overwrite);
    a month without raw lines becomes empty. Running it twice gives the same
    table. Returns the month's rows afterwards.
    """
    first = as_date(month)
    in_month = (F.col("order_date") >= first) & (F.col("order_date") < F.add_months(first, 1))
    raw = sales.where(in_month)
    if raw.isEmpty():  # a dynamic overwrite replaces only partitions that it has rows for
        day = spark.range(1).select(first.cast("string")).first()[0]
        raw.write.mode("overwrite").parquet(os.path.join(curated_path, f"order_month={day}"))
    else:
        (with_order_month(collapse_copies(raw)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("order_month").parquet(curated_path))
    spark.catalog.refreshByPath(curated_path)
    return (read_curated(spark, curated_path).where(F.col("order_month") == first)
            .select(*[f.name for f in FACT_SALES.fields]))


def backfill_order_month_job(spark: SparkSession, folder: str, month=_dt.date(2024, 6, 1),
                             curated_path: str | None = None, root: str | None = None) -> DataFrame:
    """Backfill one month of the folder's curated table, which is built first where none is published yet."""
    sales, root = read_table(spark, folder, "fact_sales"), root or default_root(spark)
    path = curated_path or curated_folder(spark, root, folder) or write_curated_fact(sales, root, source=folder)
    return backfill_order_month(spark, sales, path, month)
