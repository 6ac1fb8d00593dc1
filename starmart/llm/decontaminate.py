"""Finds benchmark items in a corpus, reworded ones included, by latent semantic retrieval.

Document frequencies of the benchmark's words are counted over the whole corpus.
A distributed randomised SVD of the items' TF-IDF rows gives a latent space, into
which passages of the documents are projected. Passages close to an item by
cosine are checked: the longest common subsequence of words must cover most of
the item, and half of the words that carry its answer, its rarest quarter, must be there.
An item whose clauses stand in another order passes if each of its parts is covered
and most of its answer is there. Short items consist mostly of words that any text
has, so they count only where they stand word for word.

Items that the leading vectors barely represent are far from their own copies in
that space. So an index from the answers' words to the items also names every
place where an item has half of them, and these places go through the same checks.
The index misses nothing that can pass, so passages with few such words are never
projected. The benchmark is worked through in blocks of bounded size; documents
stay where they are, so copies and hot sources need no shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
#: Items per block; their vectors and words go to every task.
BLOCK = 5_000
PASSAGE, STEP = 48, 16
LATENT = 128
#: Items of fewer words must stand word for word.
SHORT = 8
#: Words of an item that keep their order when its clauses change places, and the share of the answer that is then needed.
CLAUSE, REORDERED = 8, 0.75
#: (word, item) pairs that are looked at together; results don't depend on it.
TOGETHER = 2_000_000


def common_subsequence(item: list[str], words: list[str]) -> int:
    """The length of the longest common subsequence, with one machine-integer row per word."""
    places: dict[str, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words:
        if at := places.get(w):
            both = row & at
            row = ((row + both) | (row - both)) & full
    return len(item) - row.bit_count()


class AnswerIndex:
    """The items by the words of their answers, each word a number below ``terms``; ``lengths`` are the items' words."""

    def __init__(self, answers: list[list[int]], lengths: list[int], terms: int):
        sizes = np.array([len(a) for a in answers])
        words = np.array([word for answer in answers for word in answer], np.int64)
        self.items = np.repeat(np.arange(len(answers)), sizes)[np.argsort(words, kind="stable")]
        self.counts = np.append(np.bincount(words, minlength=terms), 0)  # the last one is for words of no item
        self.firsts = np.cumsum(self.counts) - self.counts
        self.least = np.maximum((sizes + 1) // 2, 1)
        #: The words before and after a passage's start among which an item is looked for.
        self.before = np.maximum(STEP, np.array(lengths) - PASSAGE // 2)
        self.after = np.maximum(PASSAGE + STEP, np.array(lengths) + PASSAGE // 2)

    def parts(self, codes: np.ndarray, passages: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``places``, for stretches of a text with at most about ``TOGETHER`` pairs of a word and an item."""
        reach = int(self.before.max() + self.after.max()) + STEP
        pairs = np.concatenate([[0], np.cumsum(self.counts[codes])])
        start = 0
        while start < len(codes):
            end = max(int(np.searchsorted(pairs, pairs[start] + TOGETHER)), start + reach)
            end = min(end // STEP * STEP, len(codes)) if end < len(codes) else len(codes)
            low = max(start - reach, 0) // STEP * STEP
            passage, item = self.places(codes[low:end], passages - low // STEP)
            yield passage + low // STEP, item
            start = end

    def _entries(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``codes``, item) for every item of every word."""
        n = self.counts[codes]
        places = np.repeat(np.arange(len(codes)), n)
        return places, self.items[np.arange(len(places)) + np.repeat(self.firsts[codes] - np.cumsum(n) + n, n)]

    def places(self, codes: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray]:
        """(passage, item) wherever at least half of an item's answer may lie around the passage; a repeated word counts each time."""
        at = np.flatnonzero(self.counts[codes])
        _, items = self._entries(np.unique(codes[at]))
        possible = np.bincount(items, minlength=len(self.least)) >= self.least
        if not possible.any():
            return at[:0], at[:0]
        places, items = self._entries(codes[at])
        kept = np.flatnonzero(possible[items])
        kept = kept[np.argsort(items[kept], kind="stable")]
        places, items = at[places[kept]], items[kept]
        last = np.arange(len(items)) + self.least[items] - 1
        first = np.flatnonzero(last < len(items))
        first = first[items[last[first]] == items[first]]
        item, start, end = items[first], places[first], places[last[first]]
        low = np.maximum(-((self.after[item] - 1 - end) // STEP), 0)
        n = np.maximum(np.minimum((start + self.before[item]) // STEP, passages - 1) - low + 1, 0)
        passage = np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)
        return np.divmod(np.unique(passage * len(self.least) + np.repeat(item, n)), len(self.least))


class ExactIndex:
    """Short items, found where all their words (numbers) stand side by side."""

    def __init__(self, items: dict[int, list[int]], rarity: np.ndarray):
        self.items: dict[tuple[int, ...], list[int]] = {}
        self.shapes: dict[int, set[tuple[int, int]]] = {}  # by an item's rarest word: its place there, and the item's words
        for item, codes in items.items():
            self.items.setdefault(tuple(codes), []).append(item)
            place = max(range(len(codes)), key=lambda k: rarity[codes[k]])
            self.shapes.setdefault(codes[place], set()).add((place, len(codes)))
        self.marks = np.zeros(len(rarity) + 1, bool)
        self.marks[list(self.shapes)] = True

    def places(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """(first word, item) of each occurrence."""
        for at in np.flatnonzero(self.marks[codes]).tolist():
            for place, size in self.shapes[int(codes[at])]:
                if at >= place:
                    for item in self.items.get(tuple(codes[at - place:at - place + size].tolist()), ()):
                        yield at - place, item


def _frequencies(docs: DataFrame, vocabulary: frozenset[str], text: str) -> dict[str, int]:
    """In how many documents each word of the benchmark occurs."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                if t:
                    found.update(vocabulary.intersection(WORD.findall(t.lower())))
        yield pd.DataFrame({"word": pd.Series(list(found), dtype=object), "n": list(found.values())})
    rows = docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
    return {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def latent_space(items: DataFrame, terms: int, size: int, rounds: int = 2) -> np.ndarray:
    """The leading right singular vectors (terms x size) of the rows (at array<int>, weight array<double>).

    A random start is multiplied by the matrix and its transpose on the
    executors, which return sums per term, and made orthogonal in between.
    """
    space = np.random.default_rng(7).standard_normal((terms, size))
    for _ in range(rounds):
        start = space

        def multiply(batches: Iterator[pd.DataFrame], start=start) -> Iterator[pd.DataFrame]:
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for at, weight in zip(batch["at"], batch["weight"]):
                    row = weight @ start[at]
                    for t, w in zip(at, weight):
                        total[t] = total.get(t, 0) + w * row
            if total:  # there may be fewer items than tasks
                yield pd.DataFrame({"term": list(total), "part": [part.tolist() for part in total.values()]})
        parts = items.mapInPandas(multiply, "term int, part array<double>")
        space = np.zeros((terms, size))
        for r in parts.toLocalIterator():
            space[r["term"]] += r["part"]
        space = np.linalg.qr(space)[0]
    return space


def _block(docs: DataFrame, items: list, text: str, near: float, covered: float) -> DataFrame:
    spark = docs.sparkSession
    words = [WORD.findall(r["text"].lower()) for r in items]
    vocabulary = {w: i for i, w in enumerate(sorted({w for ws in words for w in ws}))}
    seen = _frequencies(docs, frozenset(vocabulary), text)
    n_docs = max(docs.count(), 1)
    idf = np.array([log((1 + n_docs) / (1 + seen.get(w, 0))) + 0.01 for w in vocabulary])
    counts = [Counter(vocabulary[w] for w in ws) for ws in words]
    weights = [np.array([c * idf[t] for t, c in cs.items()]) for cs in counts]
    rows = spark.createDataFrame([([*cs], w.tolist()) for cs, w in zip(counts, weights)], "at array<int>, weight array<double>")
    space = latent_space(rows, len(vocabulary), min(LATENT, len(items), len(vocabulary)))
    latent = np.array([w @ space[[*cs]] for cs, w in zip(counts, weights)])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-12
    short = {i: [vocabulary[w] for w in ws] for i, ws in enumerate(words) if len(ws) < SHORT}
    absent = np.array([w not in seen for w in vocabulary])  # words of no document can't tell a copy
    answers = [[] if i in short else sorted(cs, key=lambda t: (absent[t], -idf[t], t))[:max(4, len(cs) // 4)] for i, cs in enumerate(counts)]
    telling = np.zeros(len(vocabulary) + 1, bool)
    telling[[t for a in answers for t in a]] = True
    least = min(((len(a) + 1) // 2 for a in answers if a), default=1)
    passage = (space * idf[:, None]).astype(np.float32)
    passage = np.vstack([passage, np.zeros((1, passage.shape[1]), np.float32)])
    ids = [r["item_id"] for r in items]
    index = AnswerIndex(answers, [len(ws) for ws in words], len(vocabulary))
    exact = ExactIndex(short, idf)
    shared = spark.sparkContext.broadcast((vocabulary, telling, passage, latent.astype(np.float32).T, words, answers, ids, index, exact))

    def search(t: str | None) -> list[dict]:
        vocabulary, telling, passage, latent, words, answers, ids, index, exact = shared.value
        found = WORD.findall(t.lower()) if t else []
        codes = np.fromiter(map(vocabulary.get, found, repeat(-1)), np.int32, len(found))
        best: dict[int, dict] = {}

        def cosines(s: int) -> np.ndarray:
            vector = passage[codes[s:s + PASSAGE]].sum(axis=0)
            return vector @ latent / (np.linalg.norm(vector) + 1e-12)

        for s, i in exact.places(codes):
            if i not in best:
                best[i] = {"item_id": ids[i], "cosine": float(cosines(s)[i]), "covered": 1.0, "word": s}
        hits = np.concatenate([[0], np.cumsum(telling[codes])])
        if hits[-1] < least:
            return list(best.values())
        starts = np.arange(0, max(len(found) - PASSAGE, 0) + STEP, STEP)
        ends = np.minimum(starts + PASSAGE, len(found))

        def check(i: int, s: int, cosine: np.ndarray | None = None) -> None:
            around = max(0, s - int(index.before[i]))
            part = slice(around, s + int(index.after[i]))
            inside = set(codes[part].tolist())
            told = sum(a in inside for a in answers[i])
            if not told or 2 * told < len(answers[i]):
                return
            share = common_subsequence(words[i], found[part]) / len(words[i])
            if share < covered and told >= REORDERED * len(answers[i]):
                clauses = (words[i][k:k + CLAUSE] for k in range(0, len(words[i]), CLAUSE))
                here = Counter(words[i]) & Counter(found[part])  # clauses may not share a word of the text
                share = min(here.total(), sum(common_subsequence(clause, found[part]) for clause in clauses)) / len(words[i])
            if share >= covered and share > best.get(i, {"covered": 0})["covered"]:
                cosine = cosines(s) if cosine is None else cosine
                best[i] = {"item_id": ids[i], "cosine": float(cosine[i]), "covered": share, "word": s}

        for s in starts[hits[ends] - hits[np.minimum(starts, len(found))] >= least].tolist():
            cosine = cosines(s)
            for i in np.flatnonzero(cosine >= near).tolist():
                check(i, s, cosine)
        for passages, items in index.parts(codes, len(starts)):
            for p, i in zip(passages.tolist(), items.tolist()):
                if best.get(i, {"covered": 0})["covered"] < 1:
                    check(i, p * STEP)
        return list(best.values())

    kind = "array<struct<item_id:long,cosine:double,covered:double,word:int>>"
    @F.pandas_udf(kind)
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([search(t) for t in texts])
    return docs.withColumn("leaks", F.concat("leaks", run(F.col(text))))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", near: float = 0.2, covered: float = 0.7) -> DataFrame:
    """``docs`` with ``leaks``, an array of (item_id, cosine, covered share of the item's words, first word of the passage).

    It is empty for documents without a leak, also for null and empty texts and
    with an empty benchmark. Items without a word are ignored. A column of that
    name is replaced.
    """
    items = benchmark.where(F.col("text").rlike(r"\w")).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    blocks = -(-items.count() // BLOCK)
    found = docs.withColumn("leaks", F.expr("cast(array() as array<struct<item_id:long,cosine:double,covered:double,word:int>>)"))
    for b in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").collect()
        some = [r for r in some if WORD.search(r["text"])]
        if some:
            found = _block(found, some, text, near, covered)
    return found
