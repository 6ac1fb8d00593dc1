"""Finds credentials in texts: known formats, and values that would be hard to guess.

Known formats are patterns. Beside them, each value that stands after a
credential's name is priced: a dynamic programme splits it into words, dates,
repeats, keyboard walks and single characters so that an attacker who knows such
habits would need the fewest guesses. Values that stay expensive are secrets;
``password: password123`` is not. Words are ranked by how often the texts
themselves use them outside such values. A value that code computes or looks up,
such as a call or a setting's name, is no secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from math import log10

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import saved

#: Kinds of spans, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: A name that announces a credential, and the value after it.
CONTEXT = re.compile(r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(?:api|access|private|signing)[_ -]?key)["']?\s{0,3}[:=]\s{0,3}["']?([^\s"'<>,;]{6,})""", re.A | re.I)
#: The same in lower case, for Spark's regular expressions.
VALUE = r"""(pass(word|wd|phrase|code)?|pwd|secret|token|credentials?|auth|(api|access|private|signing)[_ -]?key)["']?\s{0,3}[:=]\s{0,3}["']?[^\s"'<>,;]{6,}"""
#: The length of the longest such name and the sign after it.
NAME = len("private_key:")
#: One of these is in every text, in lower case, that ASSIGN or CONTEXT matches.
MARKS = ("pass", "pwd", "secret", "token", "cred", "auth", "key")
#: Decimal logarithm of the guesses from which on a value is a secret.
HARD = 9.0

#: Words of the texts that count as guessable, the most frequent ones, of this many letters.
DICTIONARY, LETTERS = 50_000, (3, 20)
#: Expressions of code and placeholders: calls, look-ups, members, and names to be filled in. Names hold no digits and change case only between words.
PART = r"(?:_*[a-z]+(?:_[a-z]+|[A-Z][a-z]+)*_*|_*[A-Z]+(?:_[A-Z]+)*|[A-Z][a-z]+(?:[A-Z][a-z]+)*)"
REFERENCE = re.compile(rf"{PART}(?:\.{PART})*[(\[]|{PART}(?:\.{PART})+$|\$[{{(A-Za-z_]|\{{\{{|%[(s]|\*+$|x+$")

#: Frequent parts of passwords, most frequent first.
COMMON = ("password admin welcome login master secret letmein dragon monkey shadow sunshine princess football baseball summer "
          "winter spring autumn monday friday january october december test user root guest default change example sample "
          "token value string here your none null true false hello love pass word key api access the and for").split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])(?:[-/._]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:19|20)\d\d")
_RANK = {w: i for i, w in enumerate(COMMON, 2)}
_KEYS = {c: (x, y) for y, row in enumerate(KEY_ROWS) for x, c in enumerate(row)}
_LEET = str.maketrans("013457@$", "oieastas")


def guess_cost(value: str, ranks: Mapping[str, int] = _RANK) -> float:
    """The decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes; 0 for an empty one.

    ``ranks`` has the guessable words, the first to try having the lowest rank.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(_LEET)
    repeat = [1] * (n + 1)  # lengths of the runs that end at each place
    walk = [1] * (n + 1)
    for i in range(1, n):
        if low[i] == low[i - 1]:
            repeat[i + 1] = repeat[i] + 1
        a, b = _KEYS.get(low[i - 1]), _KEYS.get(low[i])
        if a and b and a != b and abs(a[0] - b[0]) <= 1 and abs(a[1] - b[1]) <= 1:
            walk[i + 1] = walk[i] + 1
    dates: dict[int, list[int]] = {}
    for i in range(n):
        if low[i].isdigit() and (m := DATE.match(low, i)):
            dates.setdefault(m.end(), []).append(i)
    cost = [0.0] * (n + 1)
    for j in range(1, n + 1):
        c = value[j - 1]
        best = cost[j - 1] + (1.0 if c.isdigit() else 1.42 if c.islower() or c.isupper() else 1.5)
        for i in range(max(0, j - LETTERS[1]), j - LETTERS[0] + 1):
            if rank := ranks.get(plain[i:j]):
                best = min(best, cost[i] + log10(rank) + (0 if value[i:j] == plain[i:j] else 0.6))
        for i in dates.get(j, ()):
            best = min(best, cost[i] + log10(365 * 120))
        for k in range(3, min(16, j // 2) + 1):
            if value[j - k:j] == value[j - 2 * k:j - k]:
                best = min(best, cost[j - k] + 1.0)
        if repeat[j] > 2:
            best = min(best, cost[j - repeat[j]] + log10(40 * repeat[j]))
        if walk[j] > 3:
            best = min(best, cost[j - walk[j]] + log10(40 * 4 * walk[j]) + 0.3 * walk[j])
        cost[j] = best
    return cost[n]


def _values(text: str) -> Iterator[re.Match]:
    """Matches of CONTEXT. A value may end in a name, as in nested settings; that name's own value follows."""
    at = end = 0
    while m := CONTEXT.search(text, at):
        if m.end(1) > end:
            yield m
        end = m.end(1)
        at = max(m.start(1), end - NAME)


def is_reference(value: str) -> bool:
    """Whether a value is an expression or a placeholder rather than the credential itself."""
    return bool(REFERENCE.match(value))


def word_ranks(docs: DataFrame, text: str = "text") -> dict[str, int]:
    """The words to try first: ``COMMON``, then the most frequent of all texts, up to ``DICTIONARY``, leaving out credentials' values."""
    outside = F.regexp_replace(F.lower(text), VALUE, " ")
    words = docs.select(F.explode(F.regexp_extract_all(outside, F.lit(rf"(?<![a-z])([a-z]{{{LETTERS[0]},{LETTERS[1]}}})(?![a-z])"), 1)).alias("word"))
    often = F.floor(F.ln("n") * 20)
    counted = saved(words.groupBy("word").agg(F.count("*").alias("n")).withColumn("often", often))
    least, total = None, 0
    for level, n in sorted(counted.groupBy("often").agg(F.count("*")).collect(), reverse=True):  # a few hundred levels
        total += n
        if total > DICTIONARY:
            break
        least = level
    frequent = counted.where(F.col("often") >= least).collect() if least is not None else []
    frequent.sort(key=lambda row: (-row["n"], row["word"]))
    return {word: rank for rank, word in enumerate(dict.fromkeys([*COMMON, *(row["word"] for row in frequent)]), 2)}


def find_secrets(text: str | None, hard: float = HARD, ranks: Mapping[str, int] = _RANK) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in the whole text, by start and then kind; places count code points. None in a null or empty text."""
    if not text:
        return []
    found = [("access", *m.span()) for m in ACCESS.finditer(text)] + [("hex", *m.span()) for m in HEX.finditer(text)]
    low = text.lower()
    if any(mark in low for mark in MARKS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        found += [("guess", *m.span(1)) for m in _values(text) if not is_reference(m[1]) and guess_cost(m[1], ranks) >= hard]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, text: str = "text", hard: float = HARD) -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end), empty where none is found. A column of that name is replaced."""
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t, hard, ranks.value)] for t in texts])
    return docs.withColumn("secrets", found(F.col(text)))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", hard: float = HARD) -> DataFrame:
    """``docs`` with every secret of the text replaced by ``mark``; overlapping ones by one mark. Null texts stay null.

    Assignments of expressions and placeholders stay as they are.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(docs, text))

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        def one(t):
            out, at = [], 0
            for kind, a, b in find_secrets(t, hard, ranks.value):
                if kind == "assign" and is_reference(re.split(r"[:=]\s*[\"']?", t[a:b + 1], maxsplit=1)[-1]):
                    continue
                if a >= at:
                    out += [t[at:a], mark]
                at = max(at, b)
            return "".join(out) + t[at:] if at else t
        return pd.Series([one(t) for t in texts], dtype=object)
    return docs.withColumn(text, cleaned(F.col(text)))
