"""Token ids as Parquet list columns that can be read selectively.

Rows are split by ranges of the key and lie in its order. Each row holds the
document's ids with their number and their place in the file's stream of ids.
Ids are dictionary-encoded, row groups and pages are small, and the writer adds
page indexes, so a reader that asks for a few keys, or for the counts alone,
reads only their pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.ordering import running_totals

LAYOUT = {"parquet.enable.dictionary": "true", "parquet.writer.version": "v2", "parquet.block.size": str(32 << 20),
          "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "2000", "compression": "zstd"}
#: Words in each of the two generations that a task remembers; the ids don't depend on it.
REMEMBERED = 500_000


class WordIds(dict):
    """The ids of each word, as little-endian bytes, encoded on first use.

    The tokenizer never joins characters across white space, nor a letter with
    a full stop or comma, so the ids of a text are those of its words.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.older = self.tokenizer.model, {}

    def age(self) -> None:
        """Forgets the words that weren't used since the last call, once there are many."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()

    def __missing__(self, word: bytes) -> bytes:
        if (ids := self.older.get(word)) is not None:
            pass
        elif word.isalpha() and not word.islower():
            ids = self[word.lower()]
        elif len(word) > 1 and word[-1] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():  # normalizing and splitting change nothing in lower-case ASCII letters
            ids = np.array([t.id for t in self.model.tokenize(word.decode())], "<i4").tobytes()
        elif (text := word.decode()).isalpha() and max(text) < "Ā":  # nor does normalizing change Latin-1 letters in lower case
            spelt = self.tokenizer.pre_tokenizer.pre_tokenize_str(text.lower())
            ids = np.array([t.id for part, _ in spelt for t in self.model.tokenize(part)], "<i4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<i4").tobytes()
        self[word] = ids
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Writes (key, n_tokens, part, start_in_part, tokens) to the new folder ``path`` in ascending order of the key.

    ``tokenizer`` is the path of a tokenizers file that drops white space. Every
    document ends with ``end_id``, which is all that a null or empty text has.
    Null keys come first; repeated rows are written as often as they occur. Rows
    that share a key, or have none, are spread over tasks by their texts.
    """
    kind = docs.select(key).schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, end, start, part = WordIds(tokenizer), np.array([end_id], "<i4").tobytes(), 0, TaskContext.get().partitionId()
        for batch in batches:
            ids = []
            for t in batch.column(1):
                words = t.as_buffer().to_pybytes().split() if t.is_valid else []
                known.age()
                ids.append(b"".join(map(known.__getitem__, words)) + end)
            sizes = np.array([len(x) // 4 for x in ids], np.int64)
            ends = np.cumsum(sizes)
            tokens = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes), pa.array(np.full(len(ids), part, np.int32)), pa.array(start + ends - sizes), tokens],
                ["key", "n_tokens", "part", "start_in_part", "tokens"])
            start += int(ends[-1]) if len(ends) else 0

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = rows.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key")
    encoded = rows.mapInArrow(encode, f"key {kind}, n_tokens long, part int, start_in_part long, tokens array<int>")
    encoded.withColumnRenamed("key", key).write.options(**LAYOUT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``, the number of ids before the document in the whole table."""
    rows = spark.read.parquet(path)
    starts = running_totals(rows.select(F.col("part").alias("_part"), "n_tokens"), F.col("n_tokens"))
    return (rows.join(F.broadcast(starts), rows["part"] == starts["_part"])
            .withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_part", "_before", "part", "start_in_part"))


def ids_crc32(rows: DataFrame, column: str = "tokens") -> DataFrame:
    """``rows`` with ``ids_crc32`` in place of the ids: the CRC-32 of them as little-endian unsigned 32-bit integers."""
    others = [c for c in rows.columns if c != column]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(others))
            ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*others, "ids_crc32"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*others).schema)
    return rows.select(*others, column).mapInArrow(check, f"{kinds}, ids_crc32 long")
