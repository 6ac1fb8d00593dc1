"""Declared schemas of the star tables and the feeds that load them.

Readers apply these schemas instead of inferring types, and reject a file whose
columns or types differ, so a mismatched export fails loudly instead of being
coerced.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType, DecimalType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

MONEY = DecimalType(18, 2)

FACT_SALES = StructType([
    StructField("order_number", StringType()),
    StructField("product_key", LongType()),
    StructField("customer_key", LongType()),
    StructField("order_date", DateType()),
    StructField("shipping_date", DateType()),
    StructField("due_date", DateType()),
    StructField("sales_amount", MONEY),
    StructField("quantity", IntegerType()),
    StructField("price", MONEY),
    StructField("loaded_at", TimestampNTZType()),
])

# The nine business columns of an order line: everything but the load time.
FACT_BUSINESS_COLUMNS = tuple(f.name for f in FACT_SALES.fields if f.name != "loaded_at")

DIM_PRODUCTS = StructType([
    StructField("product_key", LongType()),
    StructField("product_id", LongType()),
    StructField("product_number", StringType()),
    StructField("product_name", StringType()),
    StructField("category_id", StringType()),
    StructField("category", StringType()),
    StructField("subcategory", StringType()),
    StructField("maintenance", StringType()),
    StructField("cost", MONEY),
    StructField("product_line", StringType()),
    StructField("start_date", DateType()),
])

DIM_CUSTOMERS = StructType([
    StructField("customer_key", LongType()),
    StructField("customer_id", LongType()),
    StructField("customer_number", StringType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("country", StringType()),
    StructField("marital_status", StringType()),
    StructField("gender", StringType()),
    StructField("birthdate", DateType()),
    StructField("create_date", DateType()),
])

CUSTOMER_UPDATES = StructType([
    StructField("change_id", LongType()),
    StructField("customer_key", LongType()),
    StructField("op", StringType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("ingested_at", TimestampNTZType()),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("country", StringType()),
    StructField("marital_status", StringType()),
    StructField("gender", StringType()),
    StructField("birthdate", DateType()),
])

LANDED_SALES_CSV = StructType([
    StructField("file_name", StringType()),
    StructField("line_number", IntegerType()),
    StructField("line", StringType()),
])

COUNTRY_ALIASES = StructType([
    StructField("alias", StringType()),
    StructField("country", StringType()),
])

# Header of a CSV export in its standard column order.
CSV_STANDARD_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date",
    "due_date", "sales_amount", "quantity", "price",
)

TABLES = {
    "fact_sales": FACT_SALES,
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
    "customer_updates": CUSTOMER_UPDATES,
    "landed_sales_csv": LANDED_SALES_CSV,
    "country_aliases": COUNTRY_ALIASES,
}

CUSTOMER_ATTRIBUTES = ("first_name", "last_name", "country", "marital_status", "gender", "birthdate")

__all__ = [
    "COUNTRY_ALIASES", "CSV_STANDARD_COLUMNS", "CUSTOMER_ATTRIBUTES", "CUSTOMER_UPDATES",
    "DIM_CUSTOMERS", "DIM_PRODUCTS", "FACT_BUSINESS_COLUMNS", "FACT_SALES", "LANDED_SALES_CSV",
    "MONEY", "TABLES",
]
