"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

The pieces that fit a text form a lattice. A forward Viterbi pass gives the best
score up to each place; a backward A* search from the end, for which those
scores are an exact estimate of what is still to come, then returns
segmentations from the best downwards.

No piece reaches from a word into the white space after it, so a text's lattice
falls apart into units of one word with the spaces before it. Units new to a task
go through the forward pass together, as columns of one array, which also gives
the score of each unit's second choice. A text's n best segmentations differ from
its best only in the n - 1 units whose second choice costs least; only these are
searched backwards.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, count
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Units that a task remembers before it forgets the rarer half; results don't depend on it.
REMEMBERED = 300_000
#: Bytes of text whose units share a forward pass, units that share its arrays, and the longest of them;
#: longer ones go one by one. Results don't depend on these.
TOGETHER, COLUMNS, LONGEST = 2_000_000, 16_384, 32


#: Ids that are spelt at a time.
SPELT_TOGETHER = 200_000


def runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``starts`` and have these ``sizes``, one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


@lru_cache(1)
def piece_bytes(model: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a model's pieces in order of their ids, where each begins, and its size; all that decoding needs."""
    from sentencepiece import SentencePieceProcessor
    sp = SentencePieceProcessor(model_file=model)
    pieces = [b"" if sp.is_control(i) or sp.is_unknown(i) else bytes([int(sp.id_to_piece(i)[3:5], 16)]) if sp.is_byte(i)
              else sp.id_to_piece(i).replace("▁", " ").encode() for i in range(sp.vocab_size())]
    sizes = np.array([len(p) for p in pieces])
    return np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes


def spell(ids: np.ndarray, known: tuple[np.ndarray, np.ndarray, np.ndarray]) -> str:
    """The text of ``ids``, without the space that encoding puts before it."""
    values, starts, sizes = known
    parts = (ids[k:k + SPELT_TOGETHER] for k in range(0, len(ids), SPELT_TOGETHER))
    return b"".join(runs(values, starts[part], sizes[part]).tobytes() for part in parts).decode("utf-8", "surrogatepass")[1:]


class Pieces(dict):
    """Segmentations under one model; as a dict, from the units known so far to their rows in these arrays.

    ``best_ids`` holds the best ids of all units; a unit's begin at ``starts``
    and number ``counts``. ``totals`` is their score, ``gaps`` what the second
    choice costs, and ``uses`` the number of texts' groups that held the unit.

    ``ranked`` models (BPE) order pieces by frequency instead of scoring them;
    their score is then the negative logarithm of the rank. Characters without a
    piece are spelt in bytes.
    """

    def __init__(self, model: str, ranked: bool = True):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=model)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        text = {i: sp.id_to_piece(i).replace("▁", " ") for i in plain}
        self.pieces = {text[i]: (i, -log(rank) if ranked else sp.get_score(i)) for rank, i in enumerate(plain, 2)}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.spelt = min(s for _, s in self.pieces.values()) - 1
        self.known = {t[:k]: None for t in self.pieces for k in range(1, len(t))} | {t: ((i,), x) for t, (i, x) in self.pieces.items()}
        if any(re.search(r"[^ ] |\n.|.\n", t) for t in self.pieces):
            raise ValueError("pieces reach across white space")
        letter = "[A-Za-zÀ-ȿ]"  # marks that no piece joins to a letter before them begin a new unit
        self.marks = np.zeros(256, bool)
        self.marks[[ord(c) for c in ".,;:!?" if not any(re.search(letter + re.escape(c), t) for t in self.pieces)]] = True
        self.choices = lru_cache(20_000)(self.nbest)
        self.best_ids, self.starts, self.counts, self.uses = np.zeros(0, np.int32), *np.zeros((3, 0), np.int64)
        self.totals, self.gaps = np.zeros((2, 0))
        self._index()

    def _index(self) -> None:
        """The pieces as a trie in arrays: (node, letter) in ``steps`` leads to the node in ``leads``."""
        self.letters = np.zeros(0x110000, np.int64)
        single = [ord(t) for t in self.pieces if len(t) == 1]
        self.letters[single] = np.arange(1, len(single) + 1)
        self.width = len(single) + 1
        nodes = {t: k for k, t in enumerate(sorted({""} | {t for t in self.known if all(c in self.pieces for c in t)}))}
        steps = sorted((nodes[t[:-1]] * self.width + int(self.letters[ord(t[-1])]), k) for t, k in nodes.items() if t)
        self.steps, self.leads = np.array(steps, np.int64).reshape(-1, 2).T.copy()
        self.scores = np.array([self.pieces.get(t, (0, float("-inf")))[1] for t in nodes])
        self.ids = np.array([self.pieces.get(t, (0, 0))[0] for t in nodes], np.int32)
        self.sizes = np.array([len(t) for t in nodes])

    def learn(self, units: list[str]) -> None:
        """Adds ``units`` to those known, many in one forward pass."""
        new = [unit for unit in units if unit not in self]
        alone = [unit for unit in new if len(unit) > LONGEST]
        new = sorted((unit for unit in new if len(unit) <= LONGEST), key=len)
        for k in range(0, len(new), COLUMNS):
            alone += self._learn(new[k:k + COLUMNS])
        if alone:
            ids, totals, gaps = zip(*map(self._search, alone))
            self._add(alone, np.fromiter(chain.from_iterable(ids), np.int32), np.array([len(i) for i in ids]), np.array(totals), np.array(gaps))

    def _add(self, units: list[str], ids: np.ndarray, counts: np.ndarray, totals: np.ndarray, gaps: np.ndarray) -> None:
        self.update(zip(units, range(len(self), len(self) + len(units))))
        self.starts = np.concatenate([self.starts, len(self.best_ids) + np.cumsum(counts) - counts])
        self.best_ids = np.concatenate([self.best_ids, ids])
        self.counts, self.uses = np.concatenate([self.counts, counts]), np.concatenate([self.uses, np.zeros(len(units), np.int64)])
        self.totals, self.gaps = np.concatenate([self.totals, totals]), np.concatenate([self.gaps, gaps])

    def forget(self) -> None:
        """Keeps only the units used more often than half of them."""
        kept = np.flatnonzero(self.uses > np.median(self.uses))
        names = list(self)
        self.clear()
        self.update((names[row], k) for k, row in enumerate(kept.tolist()))
        self.best_ids = runs(self.best_ids, self.starts[kept], self.counts[kept])
        self.counts, self.uses, self.totals, self.gaps = self.counts[kept], self.uses[kept], self.totals[kept], self.gaps[kept]
        self.starts = np.cumsum(self.counts) - self.counts

    def _learn(self, units: list[str]) -> list[str]:
        """Adds ``units`` but for those with characters that have no piece, which it returns."""
        sizes = np.fromiter(map(len, units), np.int64, len(units))
        longest = int(sizes.max())
        letters = self.letters[np.array(units, f"<U{longest}").view(np.uint32).reshape(len(units), longest).T]
        spelt = (letters == 0).sum(axis=0) > longest - sizes
        best = np.full((longest + 1, len(units)), float("-inf"))
        best[0] = 0
        second, last = np.full_like(best, float("-inf")), np.zeros(best.shape, np.int64)
        for i in range(longest):
            rows, node = np.flatnonzero((sizes > i) & ~spelt), 0
            for j in range(i, longest):
                step = node * self.width + letters[j, rows]
                at = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
                fits = self.steps[at] == step
                rows, node = rows[fits], self.leads[at[fits]]
                if not len(rows):
                    break
                score, old = self.scores[node], best[j + 1, rows]
                first = best[i, rows] + score
                second[j + 1, rows] = np.maximum(np.maximum(second[j + 1, rows], second[i, rows] + score), np.minimum(old, first))
                better = first > old
                best[j + 1, rows[better]], last[j + 1, rows[better]] = first[better], node[better]
        every = np.arange(len(units))
        ids, place, at = np.full((len(units), longest), -1, np.int32), longest, np.where(spelt, 0, sizes)
        while at.any():
            place -= 1
            node = last[at, every]
            ids[:, place] = np.where(at > 0, self.ids[node], -1)
            at = at - np.where(at > 0, self.sizes[node], 0)
        top = best[sizes, every]
        with np.errstate(invalid="ignore"):
            gaps = top - second[sizes, every]
        self._add([unit for unit, odd in zip(units, spelt.tolist()) if not odd], ids[ids >= 0],
                  (ids >= 0).sum(axis=1)[~spelt], top[~spelt], gaps[~spelt])
        return [units[k] for k in np.flatnonzero(spelt)]

    def _forward(self, unit: str) -> tuple[list[float], list[list[tuple[int, float, tuple[int, ...]]]]]:
        """The best score up to each place of ``unit``, and the pieces that end there as (start, score, ids)."""
        size, known = len(unit), self.known
        best, ending = [0.0] + [float("-inf")] * size, [[] for _ in range(size + 1)]
        for i in range(size):
            so_far = best[i]
            if not known.get(unit[i]):
                raw = unit[i].encode("utf-8", "surrogatepass")
                score = self.spelt * len(raw)
                ending[i + 1].append((i, score, tuple(self.bytes[b] for b in raw)))
                best[i + 1] = max(best[i + 1], so_far + score)
            for j in range(i + 1, size + 1):
                piece = known.get(unit[i:j], 0)
                if piece:
                    ids, score = piece
                    ending[j].append((i, score, ids))
                    if so_far + score > best[j]:
                        best[j] = so_far + score
                elif piece == 0:  # no longer piece begins like this
                    break
        return best, ending

    def nbest(self, unit: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """Up to ``n`` segmentations of ``unit`` as (score, ids), best first.

        The n best ways through a place use only the n best ways from there to the end, so no place is left more often.
        """
        best, ending = self._forward(unit)
        order, found, left = count(), [], [0] * (len(unit) + 1)
        agenda = [(-best[-1], next(order), len(unit), 0.0, None)]
        while agenda and len(found) < n:
            total, _, at, behind, path = heapq.heappop(agenda)
            if not at:
                ids: list[int] = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((-total, tuple(ids)))
                continue
            left[at] += 1
            if left[at] > n:
                continue
            for i, score, ids in ending[at]:
                heapq.heappush(agenda, (-(best[i] + score + behind), next(order), i, score + behind, (ids, path)))
        return found

    def _search(self, unit: str) -> tuple[list[int], float, float]:
        """The unit's best ids, their score, and what the second choice costs: that is the best way through a piece off the best path."""
        best, ending = self._forward(unit)
        size = len(unit)
        behind, second, at, parts = [float("-inf")] * size + [0.0], float("-inf"), size, []
        for j in range(size, 0, -1):
            rest = behind[j]
            taken = None
            if j == at:
                taken = max(ending[j], key=lambda piece: best[piece[0]] + piece[1])
                parts.append(taken[2])
                at = taken[0]
            for piece in ending[j]:
                i, score, _ = piece
                score += rest
                if score > behind[i]:
                    behind[i] = score
                if best[i] + score > second and piece is not taken:
                    second = best[i] + score
        return [i for ids in reversed(parts) for i in ids], best[size], best[size] - second

    def _borders(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where units begin in the UTF-8 bytes ``data`` of texts that begin at ``texts``, each with a space.

        A unit is a line feed, or spaces with the word after them; a mark that
        follows a word's first letters begins another.
        """
        space, line, lead = data == 32, data == 10, (data >= 0xC3) & (data <= 0xC8)
        begins = line.copy()
        begins[1:] |= (space[1:] & ~space[:-1]) | line[:-1]
        begins[texts] = True
        lower = data | 32
        letter = ((lower >= 97) & (lower <= 122)) | lead
        letter[1:] |= lead[:-1]
        before = np.flatnonzero(self.marks[data[1:]] & letter[:-1])
        other = np.maximum.accumulate(np.where(letter, 0, np.arange(len(data), dtype=np.int32)))[before]
        begins[before[space[other] | line[other]] + 1] = True
        return np.flatnonzero(begins)

    def segment_all(self, texts: pa.StringArray, n: int) -> Iterator[tuple[np.ndarray, list]]:
        """The best ids of each text, and up to ``n`` segmentations as (score, edits), best first.

        An edit (start, old, ids) puts ``ids`` in place of ``old`` ids of the
        best segmentation from place ``start`` on; the best has no edits. A null
        counts as an empty text.
        """
        split = [" " + text if text else "" for text in texts.to_pylist()]
        data = np.frombuffer("".join(split).encode(), np.uint8)
        texts = np.cumsum([0, *(len(text.encode()) for text in split)])
        if len(self) > REMEMBERED:
            self.forget()
        begins = self._borders(data, texts[:-1][np.diff(texts) > 0]) if len(data) else np.zeros(0, np.int64)
        units = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int32)), pa.py_buffer(data))
        coded = units.dictionary_encode()
        names, codes = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        self.learn(names)
        known = np.fromiter(map(self.__getitem__, names), np.int64, len(names))
        self.uses[known] += 1
        rows = known[codes]
        counts, totals, gaps = self.counts[rows], self.totals[rows], self.gaps[rows]
        ids = runs(self.best_ids, self.starts[rows], counts)
        places = np.concatenate([[0], np.cumsum(counts)])
        borders = np.searchsorted(begins, texts).tolist()
        for start, end in zip(borders, borders[1:]):
            best = ids[places[start]:places[end]]
            yield best, self._alternatives(lambda u: names[codes[start + u]], best, places[start:end + 1] - places[start],
                                           totals[start:end], gaps[start:end], n)

    def _alternatives(self, unit: Callable[[int], str], best: np.ndarray, places: np.ndarray, totals: np.ndarray, gaps: np.ndarray,
                      n: int) -> list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]:
        near = np.flatnonzero(gaps <= np.partition(gaps, n - 2)[n - 2]) if 1 < n <= len(gaps) else np.arange(len(gaps))
        found: list[tuple[float, list]] = [(0.0, [])]
        for u in sorted(near[np.argsort(gaps[near], kind="stable")[:n - 1]].tolist()):
            start, end = int(places[u]), int(places[u + 1])
            own = tuple(best[start:end].tolist())
            changes = [(other - float(totals[u]), [(start, end - start, ids)]) for other, ids in self.choices(unit(u), n) if ids != own]
            grown = [(score + less, edits + edit) for score, edits in found for less, edit in [(0.0, []), *changes]]
            found = sorted(grown, key=lambda x: -x[0])[:n]
        total = float(totals.sum())
        return [(total + score, edits) for score, edits in found]


def portions(batch: pa.RecordBatch, text: int, size: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in portions of whole rows with about ``size`` bytes of text each, or one longer text."""
    ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


ALTERNATIVES = "array<struct<score:double,edits:array<struct<start:int,old:int,ids:array<int>>>>>"


def encode(docs: DataFrame, model: str, n: int = 4, key: str = "doc_id", text: str = "text", ranked: bool = True) -> DataFrame:
    """(key, text, pieces, alternatives): the ids of each text's best segmentation, and its ``n`` best with their scores.

    An alternative lists what it changes in ``pieces``; the first is the best
    and changes nothing. A null or empty text has no pieces and one alternative
    of score 0. Repeated rows stay repeated. The key may be a struct of further columns.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    edit = pa.struct([("start", pa.int32()), ("old", pa.int32()), ("ids", pa.list_(pa.int32()))])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model, ranked)
        for batch in (part for whole in batches for part in portions(whole, 1, TOGETHER)):
            ids, others = [], []
            for best, found in pieces.segment_all(batch.column(1), n):
                ids.append(best)
                others.append([{"score": s, "edits": [{"start": a, "old": o, "ids": i} for a, o, i in edits]} for s, edits in found])
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists, pa.array(others, kind)], ["key", "text", "pieces", "alternatives"])

    schema = StructType([*rows.schema.fields, *StructType.fromDDL(f"pieces array<int>, alternatives {ALTERNATIVES}").fields])
    return rows.mapInArrow(run, schema).withColumnsRenamed({"key": key, "text": text})


def decode(encoded: DataFrame, model: str, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of the ids in ``pieces``; exactly the text that was encoded, empty for null."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = piece_bytes(model)
        for batch in batches:
            yield pd.Series([spell(ids, known) if ids is not None else "" for ids in batch], dtype=object)
    return encoded.withColumn(into, run(F.col(pieces)))
