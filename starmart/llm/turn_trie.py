"""A trie of conversations: one node for each way in which conversations begin.

A turn is held as a key of fixed size, its text's length and a digest of role and
text, and a conversation as the keys of its turns in order, its path. Copies are
merged before anything else, and the distinct paths sorted and dealt into shards
of about equal size. A shard packs its part of the trie into a double array: from
node s, the turn numbered c leads to node base[s] + c, if check holds s there.

In sorted order the paths through a node stand side by side, so two shards share
only the nodes of the path between them. A shard that also knows the last path
before its own can tell which of its nodes are new. What it adds up for the others
is then merged with what other shards found for them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starmart.llm.ordering import running_totals, split_in_order
from starmart.llm.tables import saved
from starmart.operators.physical import broadcast_if_small

#: Bytes of a turn's key: four for its text's length and sixteen of a digest.
KEY = 20
#: Turns in a shard, and conversation ids hashed in one piece; results don't depend on these.
SHARD_TURNS, TOGETHER = 100_000, 1_000


def turn_key(role: Column, text: Column) -> Column:
    """A turn as bytes; null counts as empty."""
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.unhex(F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), F.substring(digest, 1, 2 * (KEY - 4))))


def paths(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(conv_id, path) for each conversation of ``turns``, which has a row per turn.

    Turns without a number come first. Turns with the same number come in order
    of their keys, shorter texts first; repeated rows are repeated turns. Rows
    without a conversation are left out.
    """
    keyed = turns.where(F.col(key).isNotNull()).select(F.col(key).alias("conv_id"), F.struct(F.col(turn).alias("at"), turn_key(F.col(role), F.col(text)).alias("key")).alias("turn"))
    in_order = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.hex(t["key"]))
    return keyed.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))


def _ends(conversations: DataFrame) -> DataFrame:
    """(path, conv_id, n_convs, ends_sha256) for each distinct path; equal paths may hold most rows, so their ids are sorted and joined in pieces."""
    ordered = saved(split_in_order(conversations.select("path", "conv_id"), "path", "conv_id"))
    piece = F.floor(F.col("_row") / TOGETHER)
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = ordered.groupBy("path", "_part", piece.alias("piece")).agg(
        ids.alias("ids"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))

    schema = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None  # the path whose pieces are being read, and the hash of their ids
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current and row["path"] == current["path"]:
                    state.update(b"," + row["ids"].encode())
                    current["n_convs"] += row["n_convs"]
                    continue
                if current:
                    done.append(current | {"ends_sha256": state.hexdigest()})
                current, state = row, hashlib.sha256(row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if current:
            yield pa.RecordBatch.from_pylist([current | {"ends_sha256": state.hexdigest()}], schema)
    return (pieces.repartition("path").sortWithinPartitions("path", "_part", "piece")
            .mapInArrow(digests, "path binary, conv_id long, n_convs long, ends_sha256 string"))


class DoubleArray:
    """A trie over sequences of turn numbers from 1 on, packed into two arrays. Node 0 is the root.

    ``codes`` holds the sequences one after another, each from ``starts`` on for
    ``sizes`` numbers. ``nodes`` is the node that each of these turns leads to,
    and ``levels`` lists the nodes by depth.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.base, self.check = np.zeros(len(codes) + 64, np.int64), np.full(len(codes) + 64, -1, np.int64)
        self.check[0] = 0
        self.free = self.roomy = 1  # nothing is free before these places, for one node and for families of several
        self.nodes, self.levels = np.zeros(len(codes), np.int64), [np.zeros(1, np.int64)]
        rows, at, depth = np.flatnonzero(sizes > 0), np.zeros(len(sizes), np.int64), 0
        while len(rows):
            turn = starts[rows] + depth
            own = codes[turn]
            order = np.lexsort((own, at[rows]))
            parents, children = at[rows][order], own[order]
            new = np.concatenate([[True], (np.diff(parents) != 0) | (np.diff(children) != 0)])
            self._place(parents[new], children[new])
            at[rows] = self.nodes[turn] = self.base[at[rows]] + own
            self.levels.append(self.base[parents[new]] + children[new])
            depth += 1
            rows = rows[sizes[rows] > depth]

    def _reserve(self, size: int) -> None:
        more = max(size, 2 * len(self.check)) - len(self.check) if size > len(self.check) else 0
        if more:
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Gives each parent a base at which the places of all its ``codes`` are free; both are sorted by parent."""
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        counts = np.diff(firsts, append=len(parents))
        for start, count in zip(firsts[counts > 1].tolist(), counts[counts > 1].tolist()):
            off, place, tries = codes[start:start + count] - codes[start], max(self.free, self.roomy), 0
            while True:
                self._reserve(place + int(off[-1]) + 1)
                if (self.check[place + off] < 0).all():
                    break
                place, tries = place + 1, tries + 1
            if tries > 100:
                self.roomy = place
            self.base[parents[start]], self.check[place + off] = place - codes[start], parents[start]
        single = firsts[counts == 1]
        if len(single):
            width, places = len(single) + 64, np.zeros(0, np.int64)
            while len(places) < len(single):
                self._reserve(self.free + width)
                places = np.flatnonzero(self.check[self.free:self.free + width] < 0)[:len(single)] + self.free
                width *= 2
            self.base[parents[single]], self.check[places] = places - codes[single], parents[single]
            self.free = int(places[-1]) + 1

    def walk(self, codes: np.ndarray) -> list[int]:
        """The nodes along one sequence from the root on, as far as the trie holds it."""
        found = [0]
        for code in codes.tolist():
            place = int(self.base[found[-1]]) + code
            if not 0 < place < len(self.check) or self.check[place] != found[-1]:
                break
            found.append(place)
        return found


def _prefix_digests(path: bytes) -> list[bytes]:
    """A digest of the path's first 0, 1, 2, ... turns."""
    state, found = hashlib.sha256(), []
    for end in range(0, len(path) + 1, KEY):
        state.update(path[max(end - KEY, 0):end])
        found.append(state.digest())
    return found


NODES = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()),
                   ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())])


def shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard's paths; those that other shards may also hold carry a key, under which their figures add up."""
    shard = shard.sort_by([("lead", "ascending"), ("path", "ascending")])
    own = shard.filter(pc.invert(shard["lead"]))
    if not own.num_rows:
        return NODES.empty_table()
    every = shard["path"].to_pylist()
    sizes = np.array([len(path) // KEY for path in every], np.int64)
    starts = np.cumsum(sizes) - sizes
    raw = b"".join(every)
    turns = np.frombuffer(raw, np.dtype([("size", ">u4"), ("digest", f"V{KEY - 4}")]))
    depth = np.arange(len(turns)) - np.repeat(starts, sizes)
    n = own.num_rows
    depth[int(sizes[:n].sum()):] = len(turns)  # the turns of the path before this shard come last
    order = np.argsort(depth, kind="stable")  # siblings then get numbers side by side, which leaves few gaps
    keys = np.frombuffer(raw, f"V{KEY}")[order].tobytes()
    coded = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(turns), [None, pa.py_buffer(keys)]).dictionary_encode()
    codes = np.zeros(len(turns), np.int64)
    codes[order] = coded.indices.to_numpy() + 1

    trie = DoubleArray(codes[:int(sizes[:n].sum())], starts[:n], sizes[:n])
    room = len(trie.check)
    size, convs, children, leaves, saved_ = np.zeros((5, room), np.int64)
    first, old, ends = np.full(room, np.iinfo(np.int64).max), np.zeros(room, bool), np.full(room, None, object)
    last = np.where(sizes[:n] > 0, trie.nodes[np.maximum(starts[:n] + sizes[:n] - 1, 0)] if len(trie.nodes) else 0, 0)
    size[trie.nodes] = turns["size"][:len(trie.nodes)]
    convs[last], first[last], ends[last] = own["n_convs"].to_numpy(), own["conv_id"].to_numpy(), own["ends_sha256"].to_pylist()

    shared = dict(zip([0, *trie.nodes[starts[n - 1]:starts[n - 1] + sizes[n - 1]].tolist()], _prefix_digests(every[n - 1])))
    before = trie.walk(codes[starts[n]:starts[n] + sizes[n]]) if len(every) > n else []
    if before:
        shared |= zip(before, _prefix_digests(every[n]))
        old[before] = True
    for nodes in reversed(trie.levels[1:]):
        parents = trie.check[nodes]
        leaves[nodes] += children[nodes] == 0
        saved_[nodes] += (convs[nodes] - ~old[nodes]) * size[nodes]
        for values in (convs, leaves, saved_):
            np.add.at(values, parents, values[nodes])
        np.add.at(children, parents, 1)
        np.minimum.at(first, parents, first[nodes])
    leaves[0] += children[0] == 0
    np.add.at(children, trie.check[[node for node in before if node]], -1)  # counted where they were new
    if before and len(before) == sizes[n] + 1:
        leaves[before] -= 1  # the path before had no children in its own shard, but has some here

    nodes = np.concatenate(trie.levels)
    parents = trie.check[nodes]
    key_of = lambda places: [shared.get(place) for place in places.tolist()]
    above = key_of(parents)
    above[0] = None  # the root
    return pa.table([key_of(nodes), above, first[nodes], np.repeat(np.arange(len(trie.levels)), [len(level) for level in trie.levels]),
                     pa.array(first[parents], mask=np.array([key is not None for key in above]) | (nodes == 0)),
                     convs[nodes], children[nodes], leaves[nodes], saved_[nodes], ends[nodes]], schema=NODES)


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie over ``conversations`` (conv_id, path), as ``paths`` makes them.

    conv_id is the node's smallest member, n_convs their number, depth its turns,
    parent_conv_id the smallest member of the node above (null for the root),
    n_children and n_leaves the nodes right below it and those without any in its
    subtree, itself included. saved_tokens adds up, over the subtree, the bytes of
    the nodes' last texts that need not be processed again for further members.
    ends_sha256 is the SHA-256 of the ids, in order and joined by commas, of the
    conversations that end here.

    A conversation without turns ends at the root. An empty table has no nodes.
    """
    ordered = saved(split_in_order(_ends(conversations), "path"))
    turns = F.octet_length("path") / KEY
    within = F.sum(turns).over(W.partitionBy("_part").orderBy("_row"))
    shard = lambda place: F.floor(place / SHARD_TURNS)
    placed = (ordered.withColumn("within", within).join(F.broadcast(running_totals(ordered, turns)), "_part")
              .withColumns({"end": (F.col("_before") + F.col("within")).cast("long"), "turns": turns.cast("long")})
              .withColumns({"shard": shard(F.col("end") - F.col("turns")), "next": shard(F.col("end"))}))
    own = F.struct("shard", F.lit(False).alias("lead"))
    following = F.struct(F.col("next").alias("shard"), F.lit(True).alias("lead"))
    dealt = placed.select("path", "conv_id", "n_convs", "ends_sha256",
                          F.explode(F.when(F.col("shard") < F.col("next"), F.array(own, following)).otherwise(F.array(own))).alias("to"))
    found = saved(dealt.select("to.*", "path", "conv_id", "n_convs", "ends_sha256").groupBy("shard").applyInArrow(
        shard_nodes, "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
                     "saved_tokens long, ends_sha256 string"))
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = saved(found.where("key IS NOT NULL").groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    inner = found.where("key IS NULL")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = inner.where("parent_key IS NOT NULL").unionByName(merged).join(broadcast_if_small(above), "parent_key", "left")
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    whole = inner.where("parent_key IS NULL").select(*columns).union(below.withColumn("parent_conv_id", F.col("above")).select(*columns))
    return whole.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
