"""Prepares the documents of a folder for training, one operator after another.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes
what a stage returns and hands it to the next one.

Stages treat each row by itself, but for near-duplicate removal: repeated rows stay
repeated until then. A null text counts as an empty one, which is too short to
pass the quality rules. Further columns of any name are carried along unchanged,
and an empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, piece_lattice, rule_ledger, secret_scan, simhash
from starmart.llm.tables import keep_newest, listed_tables, read, saved


def _beside_text(docs: DataFrame) -> DataFrame:
    """Each row whole in column ``doc``, so that its names can't meet an operator's, and its text."""
    return docs.select(F.struct(*docs.columns).alias("doc"), "text")


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no rule of the production policy rejects."""
    return rule_ledger.apply_policy(rule_ledger.ledger(_beside_text(docs)), rule_ledger.PRODUCTION).where("kept").select("doc.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, one row: that with the smallest doc_id.

    Rows without a doc_id come last, and any one of several rows with the same
    doc_id is taken. Rows that are no near-duplicates all stay, whatever their doc_id.
    """
    rows = saved(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")))
    key = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    found = simhash.near_duplicates(rows.select(key.alias("key"), "doc.text"), "key")
    firsts = found.where("key.row = component_id.row").select("key.row")
    return rows.join(firsts, "row", "left_semi").select("doc.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.find_leaks(_beside_text(docs), read(spark, folder, "benchmark")).where(F.size("leaks") == 0).select("doc.*")


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with secrets in its text replaced by a mark and its length counted anew."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def sentencepiece_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without its text, but with its piece ids (``pieces``) and the scores and edits of its next best segmentations (``alternatives``).

    Columns with these two names are replaced.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    carried = F.struct(*docs.drop("text", "pieces", "alternatives").columns)
    return piece_lattice.encode(docs.select(carried.alias("doc"), "text"), model, key="doc").select("doc.*", "pieces", "alternatives")


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-dedup", simhash_near_dedup),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("SentencePiece encoding and decoding", sentencepiece_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result over the documents of ``folder``.

    Once a stage's result is written, the tables that led to it are deleted, so that
    a run leaves one table in the shared folder.
    """
    docs = read(spark, folder, "documents")
    with listed_tables() as listed:
        for _, stage in STAGES:
            docs = saved(stage(spark, docs, folder))
            keep_newest(spark, listed)
    return docs
