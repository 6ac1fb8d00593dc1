"""People who probably registered more than once, despite typing errors.

Two texts are at most two edits apart only if deleting up to two characters from
each can make them equal. So texts are looked up by what remains of them, and only
those that share a remainder are compared. That costs a fixed number of rows per
customer, however many share a name or a birthdate. Long texts would leave too
many remainders; two of them are compared if one has a third of the other in it,
as two edits leave at least one third untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.graphs import connected_components
from starmart.operators.physical import materialize

EDITS = 2
#: Characters above which texts are compared by thirds; the result doesn't depend on it.
LONG = 80


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), place - 1), F.substring(text, place + 1, F.length(text)))


def remainders(text: Column) -> Column:
    """Hashes of ``text`` and of all that deleting one or two of its characters leaves."""
    size = F.length(text)
    one = F.transform(F.sequence(F.lit(1), size), lambda i: _without(text, i))
    two = F.flatten(F.transform(one, lambda left, i: F.transform(F.filter(F.sequence(F.lit(1), size - 1), lambda j: j > i), lambda j: _without(left, j))))
    return F.array_distinct(F.transform(F.concat(F.array(text), one, two), lambda t: F.xxhash64(t)))


def _third(text: Column, size: Column, part: Column, shift: Column) -> Column:
    """A hash of what ``text`` holds at the place of a text's ``part`` of three, ``shift`` characters on; ``size`` is that text's length."""
    start = F.floor(size * part / 3).cast("int")
    end = F.floor(size * (part + 1) / 3).cast("int")
    return F.xxhash64(size, part, F.substring(text, start + shift + 1, end - start))


def _thirds(text: Column, sizes: Column, shifts: Column) -> Column:
    parts = F.array(*map(F.lit, range(3)))
    return F.flatten(F.transform(sizes, lambda size: F.flatten(F.transform(parts, lambda part: F.transform(shifts, lambda shift: _third(text, size, part, shift))))))


def alike_texts(texts: DataFrame) -> DataFrame:
    """(a, b) for each two ``texts`` (id, text) at most two edits apart, a < b; texts are distinct and have three or more characters."""
    spread = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # each text becomes hundreds of rows
    short = texts.where(F.length("text") <= LONG + EDITS).repartition(spread).select("id", F.explode(remainders(F.col("text"))).alias("key"))
    crowded = short.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(short.join(crowded, "key", "left_semi"))
    near = met.select("key", F.col("id").alias("a")).join(met.select("key", F.col("id").alias("b")), "key")

    long = texts.where(F.length("text") > LONG)
    size, around = F.length("text"), F.array(*map(F.lit, range(-EDITS, EDITS + 1)))
    own = long.select(F.col("id").alias("a"), F.explode(_thirds(F.col("text"), F.array(size), F.array(F.lit(0)))).alias("key"))
    others = long.select(F.col("id").alias("b"), F.explode(_thirds(F.col("text"), F.transform(around, lambda d: size + d), around)).alias("key"))
    far = own.join(others, "key")

    pairs = near.select("a", "b").union(far.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).where("a < b").distinct()
    named = lambda name: texts.select(F.col("id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(named("a"), "a").join(named("b"), "b")
            .where(F.levenshtein("text_a", "text_b", EDITS) >= 0).select("a", "b"))


def likely_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers whose name and birthdate are at most two edits from another's, with the group that such links form.

    ``customers`` has one row per key. Those without a first name, last name or
    birthdate are left out. The group is named after its smallest customer key.
    """
    text = F.lower(F.concat_ws(" ", "first_name", "last_name", F.date_format("birthdate", "yyyy-MM-dd")))
    known = materialize(customers.dropna(subset=["first_name", "last_name", "birthdate"]).select("customer_key", text.alias("text")))
    texts = materialize(known.groupBy("text").agg(F.min("customer_key").alias("id")))
    groups = connected_components(alike_texts(texts), "a", "b")
    member = (known.join(texts, "text").join(groups, F.col("id") == F.col("node"), "left")
              .select("customer_key", F.coalesce("component", "id").alias("group_key")))
    member = materialize(member)
    sizes = member.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size")).where("group_size > 1")
    return member.join(sizes, "group_key").select("customer_key", "group_key", "group_size")
