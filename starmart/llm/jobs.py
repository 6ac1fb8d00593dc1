"""Jobs over a folder of tables: each reads what it needs, applies one operator and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    centroids, decontaminate, hilbert, piece_lattice, repeats, rule_ledger, secret_scan, simhash, token_counts, token_files, url_rules,
)
from starmart.llm.tables import read, shared_folder

SHARDS = 40

#: Clusters of the vectors and rounds in which their centroids move.
CLUSTERS, ROUNDS = 40, 5

#: Tokens that a training sequence holds.
TOKEN_LIMIT = 4096

#: (host, path, verdict) of the crawl's filter rules.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the measures, whether a base rule failed, the failure bits and the production policy's verdict."""
    entries = rule_ledger.apply_policy(rule_ledger.ledger(read(spark, folder, "documents")), rule_ledger.PRODUCTION)
    return entries.select("doc_id", *rule_ledger.MEASURES,
                          (F.col("failed").bitwiseAND(F.lit(rule_ledger.BASE.mask)) != 0).alias("base_failed"),
                          "kept", "failed", F.lit(rule_ledger.PRODUCTION.version).alias("policy"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest doc_id that near-duplicate links reach."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its shard and slot along a Hilbert curve over language, source and length; shards' row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, folder, "documents").select(
        "doc_id", "lang", "source", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert.hilbert_shards(rows, ["lang", "source", "n_chars"], SHARDS, ties=["text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: where its token ids start in the written table, how many there are, and their checksum, all read back from the files."""
    path = shared_folder(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read(spark, folder, "documents"), path, vocabulary, end_id=1)
    return token_files.ids_crc32(token_files.read_tokens(spark, path)).select("doc_id", "start", "n_tokens", "ids_crc32")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: host, path, the longest filter rule that fits, and whether to keep the page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, folder, "pages"), rules)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and a digest of secrets in known formats, and the places of all secrets."""
    found = secret_scan.scan(read(spark, folder, "documents").select("doc_id", "text")).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the pieces of its best segmentation, its four best with scores, and whether decoding gives the text back."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = piece_lattice.encode(read(spark, folder, "documents"), model)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return piece_lattice.decode(encoded, model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", "alternatives", same.alias("round_trip"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it lies in 400-byte strings that also start elsewhere, and a digest of what remains."""
    return repeats.remove_repeats(read(spark, folder, "documents")).drop("kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that it holds, in its wording or close to it."""
    found = decontaminate.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster, its squared distance to the centroid, and how tight its cluster and all clusters are."""
    return centroids.cluster(read(spark, folder, "embeddings"), CLUSTERS, ROUNDS, seed="2")


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, its tokens, and whether these are more than a training sequence holds."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(read(spark, folder, "documents"), model)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
