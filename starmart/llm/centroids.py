"""Clusters of vectors around centroids, found through a tree of vantage points.

Vectors are turned into whole numbers first, so every distance, tie and mean is
exact and doesn't depend on how rows are spread over tasks. In each round the
centroids, which are few, go into a tree that all tasks receive: a node's vantage
point is one of its centroids, and the nearer and the farther half of the others
lie below it. A vector opens the most promising node first and leaves out every
node that the triangle inequality puts farther away than its nearest centroid so
far. Only sums and counts per cluster come back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

#: Centroids below which a node isn't divided further, and vectors that search the tree together; results don't depend on these.
LEAF, TOGETHER = 8, 8192


@dataclass
class Node:
    """Centroids ``numbers``, all between ``near`` and ``far`` from the parent's vantage point; a divided node holds only its own vantage point."""
    numbers: np.ndarray
    near: float = 0.0
    far: float = float("inf")
    below: tuple[int, ...] = ()


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of each vector (row) to each centroid (column)."""
    return np.stack([np.einsum("ij,ij->i", off, off) for off in (vectors - centroid for centroid in centroids)], axis=1)


class VantageTree:
    """The nearest of a few centroids for many vectors, all of whole numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.nodes = centroids, []
        if len(centroids):
            self._grow(np.arange(len(centroids)), 0.0, float("inf"))

    def _grow(self, numbers: np.ndarray, near: float, far: float) -> int:
        place = len(self.nodes)
        self.nodes.append(Node(numbers, near, far))
        if len(numbers) > LEAF:
            point, others = numbers[:1], numbers[1:]
            away = np.sqrt(squared(self.centroids[others], self.centroids[point])[:, 0].astype(float))
            order = np.argsort(away, kind="stable")
            halves = np.array_split(order, 2)
            below = tuple(self._grow(np.sort(others[half]), away[half].min(), away[half].max()) for half in halves)
            self.nodes[place] = Node(point, near, far, below)
        return place

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, of equally near ones that with the smallest number, and its squared distance."""
        every = np.arange(len(vectors))
        best, number = np.full(len(vectors), np.iinfo(np.int64).max), np.full(len(vectors), len(self.centroids))
        reach = np.full((len(vectors), len(self.nodes)), np.inf)  # the least distance that an open node may hold
        reach[:, 0] = 0.0
        while True:
            choice = reach.argmin(axis=1)
            # a node exactly as far as the best may hold a smaller number; the margin covers rounding of square roots
            open_ = reach[every, choice] <= np.sqrt(best.astype(float)) * (1 + 1e-9) + 1e-9
            open_ &= np.isfinite(reach[every, choice])
            if not open_.any():
                return number, best
            for place in np.unique(choice[open_]):
                node, rows = self.nodes[place], np.flatnonzero(open_ & (choice == place))
                away = squared(vectors[rows], self.centroids[node.numbers])
                first = away.argmin(axis=1)
                found, who = away[np.arange(len(rows)), first], node.numbers[first]
                better = (found < best[rows]) | ((found == best[rows]) & (who < number[rows]))
                best[rows[better]], number[rows[better]] = found[better], who[better]
                root = np.sqrt(away[:, 0].astype(float))
                for child in node.below:
                    bounds = self.nodes[child]
                    least = np.maximum(np.maximum(root - bounds.far, bounds.near - root), reach[rows, place])
                    reach[rows, child] = np.maximum(least - 1e-9 * (root + bounds.far), 0.0)
                reach[rows, place] = np.inf


def whole_numbers(vector: Column, dims: int, scale: int) -> Column:
    """floor(scale * x) for each component x; null for vectors that can't be used.

    Those are vectors without exactly ``dims`` components, with a null or
    non-finite one, or with one so large that a squared distance could pass 64 bits.
    """
    limit = isqrt((2**63 - 1) // dims) // 2
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    usable = (F.size(vector) == dims) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < limit, F.lit(False)))
    return F.when(usable, scaled)


def _matrix(column: pa.ListArray, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _assigned(rows: DataFrame, tree: VantageTree, dims: int) -> DataFrame:
    """(key, cluster, distance) for each row; the tree is broadcast."""
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = sent.value.nearest(_matrix(batch.column(1), dims))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], ["key", "cluster", "distance"])
    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "vector").mapInArrow(run, f"key {kind}, cluster int, distance long")


def _moved(rows: DataFrame, tree: VantageTree, dims: int) -> np.ndarray:
    """Each centroid moved to the mean of its vectors, rounded down; those without vectors stay."""
    sent = rows.sparkSession.sparkContext.broadcast(tree)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(sent.value.centroids), dims + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), dims)
            number, _ = sent.value.nearest(vectors)
            np.add.at(total, number, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used].tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    partial = rows.select("vector").mapInArrow(sums, "cluster int, sums array<long>")
    wide = lambda k: F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}")
    moved = [[int(x) for x in centroid] for centroid in tree.centroids]
    for cluster, *total, n in partial.groupBy("cluster").agg(*map(wide, range(dims + 1))).collect():  # one row per centroid
        moved[cluster] = [int(x) // int(n) for x in total]
    return np.array(moved, np.int64)


def cluster(vectors: DataFrame, count: int, rounds: int, seed: str, dims: int = 64, scale: int = 256,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable vector.

    The first centroids are the ``count`` vectors whose key, after ``seed`` and a
    colon, has the smallest SHA-256. ``rounds`` times, every vector goes to its
    nearest centroid, of equally near ones to that with the smallest number, and
    every centroid to the mean of its vectors. Distances are squared; inertia is
    their sum over a cluster and over all.

    Vectors that ``whole_numbers`` can't use are left out. Repeated rows count
    each time; of rows with the same key, the smaller vector comes first among
    the first centroids, and rows without a key come last. With fewer vectors than
    ``count`` each starts a cluster; a table without any gives an empty result.
    Other columns are left out.
    """
    spark = vectors.sparkSession
    rows = saved(vectors.select(F.col(key).alias("key"), whole_numbers(F.col(vector), dims, scale).alias("vector")).where("vector IS NOT NULL"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    first = rows.select(rank.alias("rank"), "vector").orderBy(F.col("rank").asc_nulls_last(), "vector").limit(count).collect()
    tree = VantageTree(np.array([row["vector"] for row in first], np.int64).reshape(-1, dims))
    for _ in range(rounds if first else 0):
        tree = VantageTree(_moved(rows, tree, dims))
    found = saved(_assigned(rows, tree, dims))
    within = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    clusters = spark.createDataFrame([(k, within[k], sum(within.values()), digest(tree.centroids[k])) for k in sorted(within)],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
