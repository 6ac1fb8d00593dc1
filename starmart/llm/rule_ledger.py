"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so a new policy (a choice of rules that reject) or
an ablation (what would come back without one rule) is a bitwise operation on
the ledger and never reads the texts again.

Everything is column expressions over one row, without a shuffle: a hot source
or a group of copies costs no more than other rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import let, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rule name and the condition under which a document fails it, over the measures. The bit of a rule is its place here.
RULES = (
    ("too_short", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "20 * n_dup_lines > n_words"),
    ("very_long", "n_words > 1000000"),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject, by name, under a version that results carry."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << i for i, (name, _) in enumerate(RULES) if name in self.rules)


BASE = Policy("base", ("too_short", "repeated_phrases"))
PRODUCTION = Policy("production-1", ("too_short", "repeated_phrases", "odd_word_length", "symbols", "repeated_lines"))


def _repeated_words(found: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text.

    Windows are compared by 64-bit hashes. A sort key holds a window's hash
    with its lowest bits replaced by the window's place, so sorting plain longs
    makes equal windows neighbours; the words that the repeated ones cover are
    then summed over the gaps between their starts.
    """
    hashes = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(found)))) - 1

    def covered(h: Column, low: Column, high: Column) -> Column:
        keys = F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(high).bitwiseOR(i)))
        near = let(keys, lambda k: F.filter(k, lambda x, i: (
            (x.bitwiseXOR(F.get(k, i - 1)) <= low) & (x.bitwiseXOR(F.get(k, i - 1)) > 0)
            | (x.bitwiseXOR(F.get(k, i + 1)) <= low) & (x.bitwiseXOR(F.get(k, i + 1)) > 0))))
        places = F.transform(near, lambda x: x.bitwiseAND(low).cast("int"))
        twice = let(places, lambda p: F.filter(p, lambda x, i: (
            (F.get(h, x) == F.get(h, F.get(p, i - 1))) | (F.get(h, x) == F.get(h, F.get(p, i + 1))))))
        return F.aggregate(F.sort_array(twice), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda s, x: F.struct(
            (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"), x.alias("last")), lambda s: s["n"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
        let(low, lambda m: let(F.bitwise_not(m), lambda high: covered(h, m, high)))))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the five measures of each whole text as long columns; all are 0 for a null or empty text.

    Columns of ``docs`` that bear a measure's name are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    counts = let(words(F.col(text)), lambda w: F.struct(F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"), _repeated_words(w).alias("n_repeat_words")))
    measured = F.struct(
        counts.alias("of_words"),
        (F.length(whole) - F.length(F.translate(whole, "#*$%&|<>", ""))).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
    out = docs.withColumn("_measured", measured)
    return out.withColumns({m: F.col(f"_measured.{'' if m in ('n_symbols', 'n_dup_lines') else 'of_words.'}{m}").cast("long")
                            for m in MEASURES}).drop("_measured")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures and ``failed``, a long with one bit per failed rule of ``RULES``."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(0) for i, (_, condition) in enumerate(RULES)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measure(docs, text).withColumn("failed", total.cast("long"))


def apply_policy(entries: DataFrame, policy: Policy) -> DataFrame:
    """Ledger entries with ``kept``: true where no rule of the policy failed."""
    return entries.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(entries: DataFrame, policies: list[Policy]) -> DataFrame:
    """Per policy and rule of it: documents that fail the rule, and those that only this rule rejects.

    Entries are first counted by their failure bits, at most one row per
    combination of rules, so the texts' number doesn't matter afterwards.
    An empty ledger gives counts of 0.
    """
    combinations = entries.groupBy("failed").agg(F.count("*").alias("n"))
    sums = []
    for policy in policies:
        for i, (name, _) in enumerate(RULES):
            if name in policy.rules:
                within = F.col("failed").bitwiseAND(F.lit(policy.mask))
                sums.append(F.struct(
                    F.lit(policy.version).alias("version"), F.lit(name).alias("rule"),
                    F.coalesce(F.sum(F.when(within.bitwiseAND(F.lit(1 << i)) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                    F.coalesce(F.sum(F.when(within == (1 << i), F.col("n"))), F.lit(0)).alias("n_only_this_rule")))
    return combinations.agg(F.array(*sums).alias("rows")).select(F.inline("rows"))
