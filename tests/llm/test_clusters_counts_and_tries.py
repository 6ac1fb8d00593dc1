"""Clusters, token counts and conversation tries against brute-force versions, on small rows that include odd ones."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import centroids, token_counts, turn_trie


@pytest.mark.parametrize("count,dims,spread", [(1, 3, 2), (9, 1, 3), (40, 64, 100), (100, 2, 5), (20, 64, 2**27)])
def test_the_tree_finds_the_nearest_centroid_and_the_first_of_several(count, dims, spread):
    rng = np.random.default_rng(count)
    points, vectors = rng.integers(-spread, spread, (count, dims)), rng.integers(-spread, spread, (2000, dims))
    number, distance = centroids.VantageTree(points).nearest(vectors)
    every = centroids.squared(vectors, points)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def plain_clusters(rows, count, rounds, seed):
    vectors = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows]
    rank = lambda i: ("~" if i is None else hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    middle = [v for _, v in sorted(vectors, key=lambda row: (rank(row[0]), row[1]))[:count]]
    away = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middle))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in vectors:
            members[away(v)[1]].append(v)
        middle = [[sum(x) // len(x) for x in zip(*members[k])] if members[k] else c for k, c in enumerate(middle)]
    found = [(i, *reversed(away(v))) for i, v in vectors]
    inertia = Counter()
    for _, k, d in found:
        inertia[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    return sorted(((i, k, d, inertia[k], sum(inertia.values()), digest[k]) for i, k, d in found), key=str)


def test_clusters_equal_a_plain_version(spark):
    rng = random.Random(3)
    usable = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.random()]) for _ in range(4)]) for i in range(150)]
    usable += usable[:5] + [(7, [9.0] * 4), (None, [1.0] * 4)]
    odd = [(200, None), (201, []), (202, [1.0] * 3), (203, [1.0, None, 1.0, 1.0]), (204, [float("nan")] * 4), (205, [float("inf")] * 4), (206, [1e30] * 4)]
    schema = "vec_id long, embedding array<double>, cluster int, key string, vector string"
    table = spark.createDataFrame([(i, v, 1, "x", None) for i, v in usable + odd], schema).repartition(5)
    found = centroids.cluster(table, 12, 3, "s", dims=4)
    assert sorted(map(tuple, found.collect()), key=str) == plain_clusters(usable, 12, 3, "s")
    assert centroids.cluster(table.where("vec_id BETWEEN 10 AND 12"), 12, 3, "s", dims=4).count() == 3
    assert centroids.cluster(table.limit(0), 12, 3, "s", dims=4).count() == 0


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def counting(model):
    from sentencepiece import SentencePieceProcessor
    return token_counts.Merges(model), SentencePieceProcessor(model_file=model)


#: Made-up text of letters that merge in many ways, white space, special strings, and characters that the model spells in bytes.
PARTS = st.sampled_from([" ", "  ", "\n", "▁", "\t", "a", "b", "the", " of", "ing", "é", "日本", "😀", "\x00", "<s>", "</s>", "<unk>", "<0x0A>", "x" * 40, " ", "00"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(PARTS, max_size=25).map("".join) | st.text(st.characters(exclude_categories=["Cs"]), max_size=30), max_size=5))
def test_counts_equal_the_library(counting, texts):
    merges, library = counting
    assert merges.count_all(pa.array(texts, pa.string())).tolist() == [len(ids) for ids in library.encode(texts)]


def test_long_words_and_odd_rows_are_counted(spark, model, counting):
    long_word = "".join(random.Random(1).choice("ACGT") for _ in range(50_000))
    texts = [long_word, "a" * 20_000, "word " * 50_000, None, "", "again", "again"]
    table = spark.createDataFrame([(i if i else None, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, key string, n_tokens int")
    found = token_counts.count_tokens(table, model)
    want = [(i if i else None, len((text or "").encode()), len(counting[1].encode(text or ""))) for i, text in enumerate(texts)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert token_counts.count_tokens(table.limit(0), model).count() == 0


def plain_nodes(conversations):
    members, below, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(name)
    below.update(start[:-1] for start in members if start)
    for start, names in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += not below[start]
            saved[start[:depth]] += (len(names) - 1) * len(start[-1][1].encode()) if start else 0
    ends = {start: sorted(name for name in names if len(conversations[name]) == len(start)) for start, names in members.items()}
    return sorted(((min(names), len(start), min(members[start[:-1]]) if start else None, len(names), below[start], leaves[start], saved[start],
                    hashlib.sha256(",".join(map(str, ends[start])).encode()).hexdigest()) for start, names in members.items()), key=str)


@pytest.mark.parametrize("shard_turns", [3, 40, 100_000])
def test_the_trie_equals_a_plain_one_however_it_is_cut(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(turn_trie, "SHARD_TURNS", shard_turns)
    monkeypatch.setattr(turn_trie, "TOGETHER", 4)
    rng = random.Random(4)
    said = [("user", "hi"), ("user", ""), ("assistant", "hi"), ("user", "täg"), ("us", "erhi")]  # invented turns
    talks = {name: tuple(rng.choice(said) for _ in range(rng.randrange(1, 7))) for name in range(120)}
    talks |= {name: talks[3] for name in range(200, 230)} | {300: (("user", "hi"),) * 60}
    rows = [(name, at if at else None, role, text or None, "x", 0) for name, turns in talks.items() for at, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "user", "lost", "x", 0)], "conv_id long, turn int, role string, text string, path string, depth int")
    found = turn_trie.prefix_nodes(turn_trie.paths(table.repartition(6)))
    assert sorted(map(tuple, found.collect()), key=str) == plain_nodes(talks)


def test_a_trie_of_nothing_and_of_silence(spark):
    silent = spark.createDataFrame([(5, bytearray()), (12, bytearray())], "conv_id long, path binary")
    assert [tuple(row)[:7] for row in turn_trie.prefix_nodes(silent).collect()] == [(5, 0, None, 2, 0, 1, 0)]
    assert turn_trie.prefix_nodes(silent.limit(0)).count() == 0


def test_families_of_nodes_fit_between_each_other():
    rng = np.random.default_rng(7)
    sizes = rng.integers(0, 9, 400)
    codes = rng.integers(1, 12, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    trie = turn_trie.DoubleArray(codes, starts, sizes)
    sequences = [tuple(codes[a:a + n].tolist()) for a, n in zip(starts, sizes)]
    for sequence, start in zip(sequences, starts):
        assert trie.walk(np.array(sequence, int))[1:] == trie.nodes[start:start + len(sequence)].tolist()
    assert sum(map(len, trie.levels)) == len({s[:d] for s in sequences for d in range(len(s) + 1)} | {()})
