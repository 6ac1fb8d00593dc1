"""How many tokens a SentencePiece BPE model makes of each text, without making them.

Byte-pair merging starts from a text's characters and joins neighbours, always
the pair with the best piece of the vocabulary next. Each merge makes one token
less, so a count needs neither ids nor pieces. A heap holds the pairs, and a
linked list the symbols that are left: a text of n characters takes on the order
of n log n steps.

No merge joins two bytes that stand side by side in no piece that fits there.
Texts are cut between such bytes, and a task merges each distinct part once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.piece_lattice import portions

#: Bytes of text whose parts are counted together, and parts that a task remembers; counts don't depend on these.
TOGETHER, REMEMBERED = 4_000_000, 500_000


class Merges:
    """The merges of one model, and the counts of the parts merged so far."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor
        sp = SentencePieceProcessor(model_file=model)
        plain = [i for i in range(sp.vocab_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self.ranks = {sp.id_to_piece(i).replace("▁", " "): -sp.get_score(i) for i in plain}
        self.spells_bytes = any(map(sp.is_byte, range(sp.vocab_size())))
        self.pairs, self.triples = np.zeros(1 << 16, bool), np.zeros(1 << 24, bool)
        for raw in (np.frombuffer(piece.encode(), np.uint8).astype(np.int32) for piece in self.ranks):
            if len(raw) == 2:
                self.pairs[raw[0] << 8 | raw[1]] = True
            self.triples[raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]] = True
        self.known: dict[str, int] = {}

    def parts(self, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Where parts begin in the UTF-8 bytes ``data`` of texts that begin at ``texts``.

        A piece over the border of two bytes is those two, or holds a third beside them.
        """
        wide = np.concatenate([[0], data, [0]]).astype(np.int32)
        pairs = wide[:-1] << 8 | wide[1:]
        triples = self.triples[pairs[:-1] << 8 | wide[2:]]
        cut = ~self.pairs[pairs[:-1]] & ((data < 0x80) | (data >= 0xC0))
        cut &= ~triples
        cut[1:] &= ~triples[:-1]
        cut[texts] = True
        return np.flatnonzero(cut)

    def count(self, part: str) -> int:
        """The tokens of ``part``: its characters, less one for each merge, plus the further bytes of those that no piece covers."""
        ranks, size = self.ranks, len(part)
        if part in ranks and size < 3:
            return 1
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        pairs = [(ranks[part[i:i + 2]], i, i + 2) for i in range(size - 1) if part[i:i + 2] in ranks]
        heapq.heapify(pairs)
        merges = 0
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = after[start]
            if not middle or middle >= size or after[middle] != end:  # one of the two has since joined another
                continue
            merges += 1
            after[start], after[middle] = end, 0
            if end < size:
                before[end] = start
                further = after[end]
                if part[start:further] in ranks:
                    heapq.heappush(pairs, (ranks[part[start:further]], start, further))
            ahead = before[start]
            if ahead >= 0 and part[ahead:end] in ranks:
                heapq.heappush(pairs, (ranks[part[ahead:end]], ahead, end))
        spelt = 0
        if self.spells_bytes:
            spelt = sum(len(part[i].encode()) - 1 for i in range(size) if after[i] == i + 1 and part[i] > "\x7f" and part[i] not in ranks)
        return size - merges + spelt

    def count_all(self, texts: pa.StringArray) -> np.ndarray:
        """The tokens of each text; none for null or empty ones."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "▁", " ")
        texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))  # the model puts a space before a text
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
        data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
        if not len(data):
            return np.zeros(len(texts), np.int64)
        starts = np.cumsum(sizes) - sizes
        begins = self.parts(data, starts[sizes > 0])
        parts = pa.StringArray.from_buffers(len(begins), pa.py_buffer(np.append(begins, len(data)).astype(np.int32)), pa.py_buffer(data))
        coded = parts.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self.known.clear()
        counts = []
        for part in coded.dictionary.to_pylist():
            found = self.known.get(part)
            if found is None:
                found = self.known[part] = self.count(part)
            counts.append(found)
        totals = np.concatenate([[0], np.cumsum(np.array(counts, np.int64)[coded.indices.to_numpy()])])
        return totals[np.searchsorted(begins, starts + sizes)] - totals[np.searchsorted(begins, starts)]


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens): each text's UTF-8 bytes and the tokens that ``model`` makes of it, without begin and end.

    A null text counts as an empty one, which has no tokens. Repeated rows stay
    repeated, null keys stay, and other columns are left out. A text is counted
    whole, however long; an empty table gives an empty result.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = Merges(model)
        for batch in (part for whole in batches for part in portions(whole, 1, TOGETHER)):
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(merges.count_all(texts))],
                                             ["key", "n_bytes", "n_tokens"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long").withColumnRenamed("key", key)
