"""Readers for the star tables, one Parquet dataset per table under a folder.

``read_table`` checks the stored schema against the declared one and fails on
any difference in column names or types. Reading with the declared schema keeps
scans lazy: Catalyst still prunes columns and pushes filters into the Parquet
reader, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declared schema."""


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``: ``name.parquet``, a file or a directory."""
    return os.path.join(folder, f"{name}.parquet")


# Stored types that read losslessly as the declared type: 32-bit integers as 64-bit keys, and
# timestamps without a zone that a session reports as TIMESTAMP instead of TIMESTAMP_NTZ.
COMPATIBLE = {("int", "bigint"), ("timestamp", "timestamp_ntz")}


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    same = len(got) == len(want) and all(
        g[0] == w[0] and (g[1] == w[1] or (g[1], w[1]) in COMPATIBLE) for g, w in zip(got, want))
    if not same:
        raise SchemaMismatch(f"{what}: stored schema {got} differs from declared {want}")


def read_table(spark: SparkSession, folder: str, name: str, declared: StructType | None = None) -> DataFrame:
    """Read one table with its declared schema, rejecting files that do not match it."""
    declared = declared or TABLES[name]
    path = table_path(folder, name)
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, path)
    if stored.schema.simpleString() == declared.simpleString():
        return stored
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Star:
    """The three tables of the sales star."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(
        sales=read_table(spark, folder, "fact_sales"),
        products=read_table(spark, folder, "dim_products"),
        customers=read_table(spark, folder, "dim_customers"),
    )


def read_csv_table(spark: SparkSession, path: str, name: str, declared: StructType | None = None) -> DataFrame:
    """Read a CSV export of table ``name`` (files with a header line) with its declared schema.

    The header must name the declared columns in the declared order
    (``enforceSchema`` off makes Spark check it); a quoted value may follow
    spaces. Exports without a load time get a null ``loaded_at``. Values that do not parse fail the read instead of becoming null.
    """
    declared = declared or TABLES[name]
    header = {c.strip() for c in spark.read.option("header", True).csv(path).columns}
    if "loaded_at" in declared.fieldNames() and "loaded_at" not in header:
        present = StructType([f for f in declared if f.name != "loaded_at"])
        rows = read_csv_table(spark, path, name, present)
        return rows.withColumn("loaded_at", F.lit(None).cast("timestamp")).select(*declared.fieldNames())
    return (spark.read.schema(declared)
            .option("header", True)
            .option("enforceSchema", False)
            .option("ignoreLeadingWhiteSpace", True)
            .option("mode", "FAILFAST")
            .option("dateFormat", "yyyy-MM-dd")
            .csv(path))


def register_views(star: Star, prefix: str = "") -> None:
    """Expose the star tables as session views (``fact_sales``, ``dim_products``, ``dim_customers``)."""
    star.sales.createOrReplaceTempView(f"{prefix}fact_sales")
    star.products.createOrReplaceTempView(f"{prefix}dim_products")
    star.customers.createOrReplaceTempView(f"{prefix}dim_customers")
