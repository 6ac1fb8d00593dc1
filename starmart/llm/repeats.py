"""Removes every byte of a corpus that lies in a long string which also occurs elsewhere.

The starts of all strings of ``width`` bytes are cut into runs that share the
smallest hash of a shorter gram within their string. That cut depends on content
alone, so equal passages are cut alike wherever they stand. A run whose bytes
occur twice settles all its strings at once, as does a gram that occurs once.
Only runs that share a gram but not all their bytes, at the edges of a passage,
go down to the next level, which cuts them by a longer gram. On the last level
the gram is the string itself.

Strings are compared by 64-bit hashes. Per level, Spark counts grams and runs
with a partial aggregate, so a passage that is in every document is one row per
task. Texts are told apart by a hash and their length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, _U)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0xBF58476D1CE4E5B9)
    return x ^ (x >> _U(29))


def _slide(x: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = best(x[:-done], x[done:]), 2 * done
    return best(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def runs(text: bytes, width: int, gram: int) -> tuple[np.ndarray, ...]:
    """(start, number of strings, gram's hash, hash of the run's bytes, whether the gram occurs again nearby) of each run."""
    data = np.frombuffer(text, np.uint8)
    size = 1 << max(12, len(data).bit_length())
    up, down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((data + _U(1)) * up[:len(data)], out=sums[1:])
    grams = _mix((sums[gram:] - sums[:-gram]) * down[:len(sums) - gram])
    reach = width - gram + 1
    least = _slide(grams, reach, np.minimum)
    if gram == width:
        first = np.arange(len(least))
    else:
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.concatenate([first[1:], [len(least)]]) - 1
    again = np.zeros(len(first), bool)
    if gram < width:
        edge = np.zeros(reach - 1, _U)
        chosen = grams[_slide(np.concatenate([edge, least, edge]), reach, np.maximum) == grams]
        values, counts = np.unique(chosen, return_counts=True)
        again = np.isin(least[first], values[counts > 1])
    whole = _mix((sums[last + width] - sums[first]) * down[first] + (last - first).astype(_U) * _U(0x94D049BB133111EB))
    return first, last - first + 1, least[first], whole, again


def _level(texts: DataFrame, width: int, gram: int) -> DataFrame:
    """The runs of (id, size, text, regions); regions of null mean the whole text."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "size", "start", "n", "gram", "whole", "again"]
        for batch in batches:
            ids, sizes, regions = batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(3).to_pylist()
            parts = []
            for i, text in enumerate(batch.column(2)):
                raw = text.as_buffer().to_pybytes()
                for at, n in regions[i] and [(r["start"], r["n"]) for r in regions[i]] or [(0, len(raw) - width + 1)]:
                    first, count, least, whole, again = runs(raw[at:at + n + width - 1], width, gram)
                    parts.append((np.full(len(first), ids[i]), np.full(len(first), sizes[i], np.int32), (first + at).astype(np.int32),
                                  count.astype(np.int32), least.view(np.int64), whole.view(np.int64), again))
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)
    return texts.mapInArrow(cut, "id long, size int, start int, n int, gram long, whole long, again boolean")


def repeated(texts: DataFrame, width: int, grams: tuple[int, ...]) -> DataFrame:
    """(id, size, start, end) of byte ranges, not merged, that cover all strings of ``width`` bytes with a second occurrence."""
    found, open_regions = [], None
    for gram in (*grams, width):
        if open_regions is None:
            some = texts.withColumn("regions", F.lit(None).cast("array<struct<start:int,n:int>>"))
        else:
            some = texts.dropDuplicates(["id", "size"]).join(open_regions, ["id", "size"]).select("id", "size", "text", "regions")
        cut = saved(_level(some, width, gram))
        here = F.struct("id", "size", "start")
        by_bytes = cut.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(here).alias("first"), F.bool_or("again").alias("again"))
        by_gram = by_bytes.groupBy("gram").agg(F.sum("copies").alias("all"), F.bool_or("again").alias("any"), F.bool_or(F.col("copies") == 1).alias("open"))
        told = by_bytes.drop("again").join(by_gram.where("all > 1 OR any").select("gram", "open"), "gram")
        marked = saved(cut.join(told, ["gram", "whole"]).select(
            "id", "size", "start", "n", "copies", ((F.col("copies") == 1) | F.col("open") & (F.col("first") == here)).alias("look")))
        found.append(marked.where("copies > 1").select("id", "size", "start", (F.col("start") + F.col("n") + (width - 1)).alias("end")))
        open_regions = marked.where("look").groupBy("id", "size").agg(F.collect_set(F.struct("start", "n")).alias("regions"))
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    return every.distinct()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 400, grams: tuple[int, ...] = (200, 380)) -> DataFrame:
    """(key, n_bytes, n_removed, n_spans, kept, kept_sha256) for each row.

    Each byte is removed that a string of ``width`` bytes covers which also
    starts anywhere else in the table, the same text included; overlaps count,
    and all strings are judged on the input. Strings never cross texts. A null
    text counts as empty. Copies of a row remove each other's strings. ``kept``
    holds the remaining bytes.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), F.xxhash64(whole).alias("id"), F.octet_length(whole).alias("size"))
    ranges = repeated(rows.where(F.col("size") >= width).select("id", "size", "text"), width, grams)
    # written first, so that adaptive execution can spread the copies of one text over tasks in the join
    ranges = saved(ranges.groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges")))
    kind = rows.schema[0].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t, covered in zip(batch.column(1), batch.column(2)):
                raw, kept, at, spans = t.as_buffer().to_pybytes(), [], 0, 0
                if covered.is_valid:
                    pairs = covered.values
                    for a, b in zip(pairs.field(0).to_pylist(), pairs.field(1).to_pylist()):
                        if a > at or not spans:
                            kept.append(raw[at:a])
                            spans += 1
                        at = max(at, b)
                rest = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(rest), spans, rest, hashlib.sha256(rest).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = rows.join(ranges, ["id", "size"], "left").select("key", "text", "ranges")
    return joined.mapInArrow(cut, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string").withColumnRenamed("key", key)
