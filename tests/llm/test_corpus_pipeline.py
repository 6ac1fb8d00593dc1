"""The corpus pipeline stage by stage and as a whole, and the cases its operators must leave alone or bear."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import decontaminate, piece_lattice, secret_scan
from starmart.llm.tables import keep_newest, listed_tables, saved

#: Columns whose names operators use for their own results come back unchanged.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, failed string, kept string, leaks int, secrets string, key long, pieces string"
ITEMS = [(1, "how many apples does the gardener keep in seven wooden boxes beside the orchard gate"), (2, "what is the w2")]


def prose(seed, n=120):
    """Made-up prose without repeated passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(rng.randrange(1, 4)))
    return ". ".join(" ".join(word() for _ in range(12)) for _ in range(n // 12)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents, clean and otherwise; the password is made up."""
    clean = [(i, prose(i)) for i in range(6)]
    rows = clean + [(10, clean[0][1]), (11, clean[0][1]), (None, clean[1][1]), (None, prose(90)), (20, "too short"), (21, None), (22, ""), (23, " \n "),
                    (30, f"{prose(30)} {ITEMS[0][1]}"), (40, f"{prose(40)} password = x8Kf02kLmQz9vT"), (2, clean[2][1])]
    path = str(tmp_path_factory.mktemp("corpus"))
    table = spark.createDataFrame([(i, t, "xx", None, len(t or ""), "f", "k", 7, "s", 8, "p") for i, t in rows], SCHEMA)
    table.repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def _ids(df):
    return sorted((r["doc_id"] for r in df.collect()), key=str)


def test_each_stage_does_its_part_and_keeps_the_rest(spark, folder, docs):
    ruled = corpus_pipeline.quality_rules(spark, docs, folder)
    assert _ids(ruled) == sorted([*range(6), 2, 10, 11, 30, 40, None, None], key=str) and ruled.exceptAll(docs).count() == 0
    single = corpus_pipeline.simhash_near_dedup(spark, ruled, folder)
    assert _ids(single) == sorted([*range(6), 30, 40, None], key=str) and single.exceptAll(docs).count() == 0
    clean = corpus_pipeline.benchmark_decontamination(spark, single, folder)
    assert _ids(clean) == sorted([*range(6), 40, None], key=str) and clean.exceptAll(docs).count() == 0
    redacted = corpus_pipeline.secret_scans(spark, clean, folder)
    changed = redacted.exceptAll(docs).collect()
    assert [r["doc_id"] for r in changed] == [40] and "x8Kf" not in changed[0]["text"] and changed[0]["n_chars"] == len(changed[0]["text"])
    assert redacted.count() == clean.count() and redacted.schema == docs.schema


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_bears_an_empty_table_and_odd_rows(spark, folder, docs, stage):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    assert stage(spark, docs.limit(0), folder).count() == 0
    assert stage(spark, docs.where("doc_id > 19 OR doc_id IS NULL"), folder).count() >= 3


def test_the_whole_pipeline_keeps_the_metadata(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, folder)
    assert _ids(found) == sorted([*range(6), 40, None], key=str)
    assert found.where("lang = 'xx' AND failed = 'f' AND kept = 'k' AND leaks = 7 AND key = 8 AND size(pieces) > 50").count() == found.count()


def test_only_the_newest_of_the_listed_tables_stays(spark):
    outside = saved(spark.range(2))
    with listed_tables() as listed:
        saved(spark.range(3))
        last = saved(spark.range(4))
        gone, kept = listed
        keep_newest(spark, listed)
    assert listed == [kept] and not os.path.exists(gone.removeprefix("file:"))
    assert last.count() == 4 and outside.count() == 2


def test_short_items_count_only_word_for_word(spark):
    items = spark.createDataFrame([(i, f"what is the w{i}") for i in range(50)], "item_id long, text string")
    texts = spark.createDataFrame([(1, "and what is the matter with it"), (2, "so: What is the W7?"), (3, "w8 is what the dog is")], "doc_id long, text string")
    assert {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in decontaminate.find_leaks(texts, items).collect()} == {1: [], 2: [7], 3: []}


def test_reworded_and_reordered_items_are_found(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(i, [word() for _ in range(32)]) for i in range(40)]
    noise = lambda: " ".join(word() for _ in range(60))
    texts = [(i, f"{noise()} {' '.join(ws[16:] + ws[:16])} {noise()}") for i, ws in items]
    texts += [(100 + i, f"{noise()} {' '.join(word() if rng.random() < 0.15 else w for w in ws)} {noise()}") for i, ws in items]
    words = [w for _, ws in items for w in ws]
    texts += [(1000 + i, " ".join(rng.choice(words) for _ in range(40))) for i in range(300)]  # so that all words are about equally rare
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([(i, " ".join(ws)) for i, ws in items], "item_id long, text string")).collect()
    pairs = {(r["doc_id"], x["item_id"]) for r in found for x in r["leaks"]}
    assert all(doc % 100 == item for doc, item in pairs) and len(pairs) >= 0.9 * 80


def test_stretches_of_a_long_text_name_the_same_places(monkeypatch):
    import numpy as np
    rng = np.random.default_rng(5)
    answers = [rng.choice(200, 5, replace=False).tolist() for _ in range(60)]
    index = decontaminate.AnswerIndex(answers, [30] * 60, 200)
    codes = rng.integers(-1, 200, 5000)
    passages = (5000 - decontaminate.PASSAGE) // decontaminate.STEP + 1
    whole = set(zip(*map(np.ndarray.tolist, index.places(codes, passages))))
    near = lambda p, i: set(codes[max(0, p * decontaminate.STEP - index.before[i]):p * decontaminate.STEP + index.after[i]].tolist())
    needed = {(p, i) for p, i in whole if 2 * len(near(p, i).intersection(answers[i])) >= 5}
    monkeypatch.setattr(decontaminate, "TOGETHER", 300)
    parts = list(index.parts(codes, passages))
    assert len(parts) > 5 and needed <= set().union(*(zip(p.tolist(), i.tolist()) for p, i in parts)) <= whole


def test_long_words_have_their_n_best_segmentations_soon():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    pieces = piece_lattice.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    start = time.process_time()
    for text in ("".join(random.Random(1).choice("ACGT") for _ in range(20_000)), "a" * 20_000):
        scores = [score for score, _ in pieces.nbest(text, 4)]
        assert len(scores) == 4 and scores == sorted(scores, reverse=True)
    assert time.process_time() - start < 10


def test_code_and_placeholders_are_no_secrets(spark):
    # every value here is made up for this test
    code = ["get_password_from_env()", "os.environ['X']", "config.secret_value", "${DB_PASSWORD}", "settings.apiKey", "********"]
    hard = ["kavotumirepoxi", "x8Kf.02kLm.Qz9vT", "Tr0ub4dor(3x"]
    assert all(map(secret_scan.is_reference, code)) and not any(map(secret_scan.is_reference, hard))
    assert all(any(s[0] == "guess" for s in secret_scan.find_secrets(f"pwd: {value}")) for value in hard)
    texts = spark.createDataFrame([(i, f"the secret = {value}") for i, value in enumerate(code + hard)], "doc_id long, text string")
    kept = {r["doc_id"] for r in secret_scan.redact(texts).collect() if "[secret]" not in r["text"]}
    assert kept == set(range(len(code)))


def test_frequent_words_of_the_texts_are_easy_to_guess(spark):
    texts = spark.createDataFrame([(1, "Kavotu mire POXI kavotu"), (2, "password: bulomadegi"), (3, None)], "doc_id long, text string")
    ranks = secret_scan.word_ranks(texts)
    assert {"kavotu", "mire", "poxi"} <= set(ranks) and "bulomadegi" not in ranks and min(ranks.values()) == 2
    assert secret_scan.guess_cost("kavotumirepoxi", ranks) < secret_scan.HARD < secret_scan.guess_cost("kavotumirepoxi")
