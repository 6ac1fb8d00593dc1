"""URL filter rules by a sort-merge range join.

A host is written with its labels reversed, each closed by a low character, so
the hosts under a rule's host are one interval of keys, and intervals nest or
are disjoint. URLs and interval boundaries are sorted together. At each boundary
the stack of rules that are active from there on is known; a URL takes the stack
of the last boundary before it, and of those rules the longest whose path fits.

URLs of one host may be any share of the table: equal keys are spread over
partitions, each of which starts with the stack that the one before it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.ordering import split_in_order
from starmart.llm.tables import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; empty for null or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(of: Column, close: str) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(of, "\\.")), "\x01"), F.lit(close))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, stack): the rules that are active from each key on, for both ends of every rule's interval."""
    by_host = rules.groupBy("host").agg(F.collect_set(F.struct("host", "path", "verdict")).alias("rules"))
    labels = F.split("host", "\\.")
    above = by_host.select("host", F.posexplode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(
        F.slice(labels, i, F.size(labels)), "."))).alias("depth", "suffix"))
    found = above.join(by_host.select(F.col("host").alias("suffix"), "rules"), "suffix")
    stacks = found.groupBy("host").agg(
        F.flatten(F.collect_list("rules")).alias("inside"),
        F.flatten(F.collect_list(F.when(F.col("depth") > 0, F.col("rules")))).alias("after"))
    return (stacks.select(_key(F.col("host"), "\x01").alias("key"), F.col("inside").alias("stack"))
            .union(stacks.select(_key(F.col("host"), "\x02"), "after")))


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for each row of ``urls``.

    ``rules`` has host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. The rule with the
    longest host and path together wins, then the longer host; of equal rules
    with different verdicts, ``block`` wins. Without a fitting rule, ``rule`` is
    null and the verdict is ``default``. Null and malformed URLs have an empty
    host and path; repeated rows stay repeated.
    """
    marks = _boundaries(rules.where("host IS NOT NULL").select("host", F.coalesce("path", F.lit("")).alias("path"), "verdict"))
    asked = urls.select(F.col(key).alias("id"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    both = asked.select(_key(F.col("host"), "\x01").alias("key"), F.lit(1).alias("is_url"), F.xxhash64("id", "path").alias("spread"), "id", "host", "path") \
        .unionByName(marks.withColumns({"is_url": F.lit(0), "spread": F.lit(0).cast("long")}), allowMissingColumns=True)
    rows = saved(split_in_order(both, "key", "is_url", "spread"))
    last = rows.where("is_url = 0").groupBy("_part").agg(F.max_by("stack", "_row").alias("left"))
    parts = rows.groupBy("_part").agg(F.count("*").alias("n")).join(last, "_part", "left")
    carried = parts.select("_part", F.last("left", ignorenulls=True).over(W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)).alias("carried"))
    sweep = W.partitionBy("_part").orderBy("_row").rowsBetween(W.unboundedPreceding, W.currentRow)
    swept = rows.withColumn("active", F.last("stack", ignorenulls=True).over(sweep)).where("is_url = 1")
    fits = F.filter(F.coalesce("active", "carried"), lambda r: F.col("path").startswith(r["path"]) & (
        (F.col("host") == r["host"]) | F.col("host").endswith(F.concat(F.lit("."), r["host"]))))
    best = F.array_max(F.transform(fits, lambda r: F.struct(
        (F.length(r["host"]) + F.length(r["path"])).alias("long"), F.length(r["host"]).alias("host_long"),
        r["verdict"].alias("verdict"), F.concat(r["host"], r["path"]).alias("rule"))))
    return (swept.join(F.broadcast(carried), "_part").withColumn("best", best)
            .select(F.col("id").alias(key), "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
