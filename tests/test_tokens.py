"""Tokenisation: lower-casing with the full mapping, ASCII word runs, Java split rules."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from stepwise.functions.tokens import split_tokens, word_tokens
from stepwise.operators.wordcount import count_tokens, tokenize_lines, vocabulary_stats


def java_split(text: str) -> list[str]:
    """What Java's ``text.toLowerCase(Locale.ROOT).split("\\\\W+")`` returns."""
    low = text.lower()
    if low == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def words(text: str) -> list[str]:
    return [t for t in java_split(text) if t]


# Made-up lines covering separators, accents, dotted and dotless i, the Kelvin sign
# and a ligature.
CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a b!", ["a", "b"], ["a", "b"]),
    ("!a b", ["", "a", "b"], ["a", "b"]),
    ("", [""], []),
    ("!!!", [], []),
    ("Café_1 über", ["caf", "_1", "ber"], ["caf", "_1", "ber"]),
    ("İstanbul", ["i", "stanbul"], ["i", "stanbul"]),
    ("K ELVIN", ["k", "elvin"], ["k", "elvin"]),
    ("  \tx", ["", "x"], ["x"]),
    ("ﬁx ı", ["", "x"], ["x"]),
]


def test_fixed_cases(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES] + [(None,)], "value string")
    rows = df.select("value", split_tokens("value").alias("s"), word_tokens("value").alias("w")).collect()
    got = {r["value"]: (r["s"], r["w"]) for r in rows}
    for text, split, nonempty in CASES:
        assert got[text] == (split, nonempty), text
    assert got[None] == (None, None)


def test_random_text_matches_reference_rules(spark):
    rng = random.Random(7)
    alphabet = list("aZ_9 !.,-\t") + ["İ", "ı", "K", "é", "ß", "Σ", "中",
                                      "ﬁ", "Е", "É"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = df.select("i", split_tokens("value").alias("s"), word_tokens("value").alias("w")).collect()
    for r in rows:
        assert r["s"] == java_split(texts[r["i"]]), repr(texts[r["i"]])
        assert r["w"] == words(texts[r["i"]]), repr(texts[r["i"]])


def test_tokenize_lines_once_per_key(spark):
    rows = [(1, "!A b"), (1, "!A b"), (2, ""), (3, None), (4, "..."), (5, "x y")]
    df = spark.createDataFrame(rows, "line_id long, value string")
    got = sorted(map(tuple, tokenize_lines(df, keep_empty=True).collect()))
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, "b"), (2, 0, ""), (5, 0, "x"), (5, 1, "y")]
    got = sorted(map(tuple, tokenize_lines(df, keep_empty=False).collect()))
    assert got == [(1, 0, "a"), (1, 1, "b"), (5, 0, "x"), (5, 1, "y")]


def test_counts_and_vocabulary(spark):
    rows = [("The cat",), ("the CAT!",), ("",), (None,), ("...",), ("!the",)]
    df = spark.createDataFrame(rows, "value string")
    counts = dict(map(tuple, count_tokens(df, keep_empty=True).collect()))
    assert counts == {"the": 3, "cat": 2, "": 2}
    assert dict(map(tuple, count_tokens(df, keep_empty=False).collect())) == {"the": 3, "cat": 2}
    stats = vocabulary_stats(df).first().asDict()
    assert stats == {"lines": 5, "tokens": 7, "empty_tokens": 2, "distinct_words": 2}


def test_count_law_sum_equals_tokens(spark, small):
    lines = spark.read.parquet(f"{small}/text_lines.parquet")
    total = count_tokens(lines).agg(F.sum("n")).first()[0]
    assert total == vocabulary_stats(lines).first()["tokens"]
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    swapped = lines.select(F.translate("value", lower + upper, upper + lower).alias("value"))
    assert sorted(map(tuple, count_tokens(swapped).collect())) == sorted(map(tuple, count_tokens(lines).collect()))
