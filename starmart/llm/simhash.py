"""Near-duplicate groups by SimHash fingerprints, linked through BK-trees.

Equal fingerprints are one node, so a group of copies costs one row. Two
fingerprints that differ in at most r bits agree on at least ``BLOCKS - r`` of
``BLOCKS`` blocks of bits, so each fingerprint goes to one shard per choice of
blocks that may agree, and every linked pair meets in a shard. Each shard has a
BK-tree, in which a search follows only the children whose distance to their
parent lies within the radius. Trees of crowded shards are cut into slices, and
each slice is sent to the tasks that search it.

A shard returns the edges of a spanning forest, at most one per fingerprint,
never its pairs.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.tables import saved

BLOCKS = 6
#: Fingerprints in one slice of a shard's tree.
SLICE = 20_000
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def fingerprint(text: str | None, width: int = 3) -> int:
    """The 64-bit SimHash of a text: each bit as in most of the hashes of its ``width``-word shingles, as a signed integer.

    Letters A to Z count as lower case. A text with fewer words is one shingle;
    one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 3) -> DataFrame:
    """``docs`` with the long column ``fingerprint``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")
    return docs.withColumn("fingerprint", of(F.col(text)))


class BKTree:
    """A tree over unsigned 64-bit integers in which each child hangs under its parent by their Hamming distance."""

    def __init__(self, values: np.ndarray):
        self.root = values[0]
        apart = np.bitwise_count(values[1:] ^ self.root)
        self.children = {int(d): BKTree(values[1:][apart == d]) for d in np.unique(apart[apart > 0])} if len(values) > 1 else {}

    def search(self, queries: np.ndarray, radius: int, at: np.ndarray | None = None):
        """Yields (node, places in ``queries`` of those within ``radius`` of it), for many queries at once."""
        stack = [(self, np.arange(len(queries)) if at is None else at)]
        while stack:
            node, at = stack.pop()
            apart = np.bitwise_count(queries[at] ^ node.root).astype(np.int16)
            if len(near := at[apart <= radius]):
                yield node.root, near
            for d, child in node.children.items():
                if len(on := at[np.abs(apart - d) <= radius]):
                    stack.append((child, on))


def _forest(tree: np.ndarray, queries: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Edges that connect whatever the links between tree and queries connect."""
    tree, queries = tree.view(np.uint64), queries.view(np.uint64)
    everything = np.unique(np.concatenate([tree, queries]))
    parent = np.arange(len(everything))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    places = np.searchsorted(everything, queries)
    for value, near in BKTree(tree).search(queries, radius):
        a = top(int(np.searchsorted(everything, value)))
        for i in np.unique(parent[places[near]]):
            if (b := top(int(i))) != a:
                a, b = min(a, b), max(a, b)
                parent[b] = a
    tops = [top(i) for i in range(len(everything))]
    signed = everything.view(np.int64).tolist()
    return [(signed[t], signed[i]) for i, t in enumerate(tops) if t != i]


def links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Edges (a, b) between the distinct longs in column ``fingerprint``.

    They connect exactly the fingerprints that chains of steps of at most
    ``radius`` bits connect.
    """
    if not 0 <= radius < BLOCKS:
        raise ValueError(f"radius must be from 0 to {BLOCKS - 1}")
    edges = [round(i * 64 / BLOCKS) for i in range(BLOCKS + 1)]
    blocks = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(BLOCKS)]
    masks = [sum(c) for c in combinations(blocks, BLOCKS - radius)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    x = F.col("fingerprint")
    shards = prints.select(x, F.posexplode(F.array(*(x.bitwiseAND(F.lit(m)) for m in signed))).alias("band", "key"))
    sizes = shards.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    crowded = shards.join(sizes, ["band", "key"]).withColumn("slices", F.ceil(F.col("n") / SLICE).cast("int"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    sent = crowded.select("band", "key", x, own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), "slices")
    # a search task takes one slice of the tree and one slice of the queries
    cells = (sent.select("band", "key", F.col("slice").alias("q"), F.col("own").alias("t"), x, F.lit(True).alias("in_tree"))
             .union(sent.where("slices > 1").select("band", "key", F.col("own").alias("q"), F.col("slice").alias("t"), x, F.lit(False))))
    grouped = cells.where("q >= t").groupBy("band", "key", "q", "t").agg(
        F.collect_list(F.when(F.col("in_tree"), x)).alias("tree"), F.collect_list(F.when(~F.col("in_tree"), x)).alias("queries"))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def search(trees: pd.Series, queries: pd.Series) -> pd.Series:
        def one(tree, asked):
            tree = np.asarray(tree, np.int64)
            return [{"a": a, "b": b} for a, b in _forest(tree, np.asarray(asked, np.int64) if len(asked) else tree, radius)]
        return pd.Series([one(t, q) if len(t) else [] for t, q in zip(trees, queries)])
    return grouped.select(F.inline(search("tree", "queries"))).distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 3, radius: int = 3) -> DataFrame:
    """(key, fingerprint long, component_id) for each row; component_id is the smallest key that links reach.

    Null and empty texts have fingerprint 0 and link like any other. Rows with
    a null key get a component but never name one, unless no other row is in
    it. Repeated rows stay repeated; an empty table gives an empty result.
    """
    prints = saved(with_fingerprint(docs.select(key, text), text, width).select(F.col(key).alias("id"), "fingerprint"))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = components(links(nodes.select("fingerprint"), radius))
    grouped = saved(nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                    .withColumn("component", F.coalesce("component", "fingerprint")))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(firsts, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")
