"""Conformed dimensions and the CRM change feed.

Choosing one record per key is an aggregation, not a window: ``min_by`` over
a struct that encodes the preference order keeps a single candidate per key
and task, so partial aggregation absorbs a key that holds a third of all rows
and no task ever sorts a whole key group.

Preference structs put a null flag before each value so that nulls rank as
"oldest" or "lowest" where the rule says so; negating the value turns
"latest" or "largest" into a minimum. Remaining ties compare the other columns
in table order with nulls first, which is Spark's ascending struct order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.physical import join_small
from starmart.sources.schemas import CUSTOMER_ATTRIBUTES

EPOCH = "1970-01-01"
PERSONAL = ("first_name", "last_name", "marital_status", "gender", "birthdate")
CUSTOMER_TEXT = ("first_name", "last_name", "country", "marital_status", "gender")
HISTORY_COLUMNS = (
    "change_id", "customer_key", "valid_from", "valid_to", "is_current", "is_deleted",
    *CUSTOMER_ATTRIBUTES,
)


def _date_latest_first(c: Column) -> list[Column]:
    """Preference fields ranking the latest date first and a null date last."""
    return [c.isNull(), -F.datediff(c, F.lit(EPOCH).cast("date"))]


def _number_largest_first(c: Column) -> list[Column]:
    """Preference fields ranking the largest number first and a null last."""
    return [c.isNull(), -c]


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _pick_one(df: DataFrame, key: str, preference: list[Column], count_as: str) -> DataFrame:
    cols = df.columns
    record = F.struct(*[F.col(c) for c in cols])
    rank = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(preference)],
                    *[F.col(c).alias(f"_t{i}") for i, c in enumerate(cols)])
    picked = (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.min_by(record, rank).alias("_r"), F.count(F.lit(1)).alias(count_as)))
    return picked.select(*[F.col("_r")[c].alias(c) for c in cols], count_as)


def conform_product_dimension(products: DataFrame) -> DataFrame:
    """One row per product key: latest version, trimmed name, maintenance as 'Yes', 'No' or null."""
    preference = (_date_latest_first(F.col("start_date")) + _number_largest_first(F.col("cost"))
                  + _number_largest_first(F.col("product_id")))
    one = _pick_one(products, "product_key", preference, "versions")
    flag = F.lower(trim_space(F.col("maintenance")))
    maintenance = (F.when(flag.isin("yes", "y"), F.lit("Yes"))
                   .when(flag.isin("no", "n"), F.lit("No")))
    return (one.withColumn("product_name", trim_space(F.col("product_name")))
            .withColumn("maintenance", maintenance))


def conform_customer_dimension(customers: DataFrame) -> DataFrame:
    """One row per customer key: most recently created record, text fields trimmed, empty as null."""
    preference = _date_latest_first(F.col("create_date")) + _number_largest_first(F.col("customer_id"))
    one = _pick_one(customers, "customer_key", preference, "records")
    for c in CUSTOMER_TEXT:
        trimmed = trim_space(F.col(c))
        one = one.withColumn(c, F.when(trimmed == "", F.lit(None)).otherwise(trimmed))
    return one


def change_events(updates: DataFrame) -> DataFrame:
    """Distinct change events with ``op`` lower-cased; copies share a change_id."""
    return updates.dropDuplicates(["change_id"]).withColumn("op", F.lower(F.col("op")))


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per customer key: the winning event (latest changed_at, then larger change_id),
    the first upsert time, and the number of distinct events."""
    events = change_events(updates)
    record = F.struct(*[F.col(c) for c in events.columns])
    return (events.groupBy("customer_key")
            .agg(F.max_by(record, F.struct("changed_at", "change_id")).alias("_w"),
                 F.min(F.when(F.col("op") == "upsert", F.col("changed_at"))).alias("first_upsert_at"),
                 F.count(F.lit(1)).alias("events"))
            .select(*[F.col("_w")[c].alias(c) for c in events.columns], "first_upsert_at", "events"))


def customer_dimension_upsert(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge the change feed: latest event per key wins; upserts replace attributes, deletes remove.

    Keys without events keep every record unchanged with a null last_change_id.
    """
    winners = latest_changes(updates)
    ids = (customers.where(F.col("customer_key").isNotNull())
           .groupBy("customer_key")
           .agg(F.min_by(F.struct("customer_id", "customer_number", "create_date"),
                         F.struct(*_date_latest_first(F.col("create_date")), F.col("customer_id")))
                .alias("_ids")))
    untouched = (customers.join(winners.select("customer_key"), "customer_key", "left_anti")
                 .withColumn("last_change_id", F.lit(None).cast("long")))
    upserts = (winners.where(F.col("op") == "upsert")
               .join(ids, "customer_key", "left")
               .select("customer_key",
                       F.col("_ids.customer_id").alias("customer_id"),
                       F.col("_ids.customer_number").alias("customer_number"),
                       *CUSTOMER_ATTRIBUTES,
                       F.when(F.col("_ids").isNull(), F.col("first_upsert_at").cast("date"))
                       .otherwise(F.col("_ids.create_date")).alias("create_date"),
                       F.col("change_id").alias("last_change_id")))
    return untouched.unionByName(upserts.select(*untouched.columns))


def without_personal_data(records: DataFrame, updates: DataFrame, personal: tuple[str, ...] = PERSONAL) -> DataFrame:
    """``records`` with ``erased``, whether the customer's latest change in ``updates`` is a delete, and then without the ``personal`` values.

    Every row stays, also repeated ones, and so do key and country, so that
    sales still count for their country. A customer deleted and then entered
    again isn't erased. Applied to its own result it changes nothing.
    """
    gone = latest_changes(updates).where(F.col("op") == "delete").select("customer_key", F.lit(True).alias("_gone"))
    marked = join_small(records.drop("erased"), gone, "customer_key", "left", source=updates).withColumn("erased", F.col("_gone").isNotNull())
    kept = {c: F.when(~F.col("erased"), F.col(c)) for c in personal}
    return marked.withColumns(kept).select(*[c for c in records.columns if c != "erased"], "erased")


def customer_dimension_history(updates: DataFrame) -> DataFrame:
    """One row per distinct change with its validity interval and current and deleted flags.

    The next change of a customer is found in two bounded steps instead of one
    window over all of a customer's changes: a ``lead`` inside each (customer,
    day), then, for the last change of a day, the first change of the
    customer's next day with changes, from a window over one row per (customer,
    day). No window partition is larger than one customer's changes in one day.
    """
    events = change_events(updates).withColumn("_day", F.to_date("changed_at"))
    order = F.struct("changed_at", "change_id")
    within = Window.partitionBy("customer_key", "_day").orderBy("changed_at", "change_id")
    days = (events.groupBy("customer_key", "_day")
            .agg(F.min_by("changed_at", order).alias("_first_at"))
            .withColumn("_next_day_first_at",
                        F.lead("_first_at").over(Window.partitionBy("customer_key").orderBy("_day")))
            .select("customer_key", "_day", "_next_day_first_at"))
    return (events
            .withColumn("_next_in_day", F.lead("changed_at").over(within))
            .withColumn("_last_in_day", F.lead("change_id").over(within).isNull())
            .join(days, ["customer_key", "_day"])
            .withColumn("valid_to", F.when(F.col("_last_in_day"), F.col("_next_day_first_at"))
                        .otherwise(F.col("_next_in_day")))
            .withColumn("is_deleted", F.col("op") == "delete")
            .withColumn("is_current", F.col("valid_to").isNull() & (F.col("op") != "delete"))
            .withColumnRenamed("changed_at", "valid_from")
            .select(*HISTORY_COLUMNS))
