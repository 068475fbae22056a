"""Batch tokenisation and word counts over a table of text lines.

Counting is ``explode`` then ``groupBy(word)``: Spark combines counts inside each
task before the shuffle, so a word that makes up a large share of the text (or a
source that holds a large share of the lines) sends one partial count per task
across the network, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepwise.functions.tokens import leading_empty, lowered, with_tokens


def tokenize_lines(lines: DataFrame, *, keep_empty: bool = True, key: str = "line_id",
                   text: str = "value") -> DataFrame:
    """One row per token: ``key``, ``pos`` (0-based) and ``token``.

    Rows that share the key are copies of one line, so equal rows are tokenised once.
    ``keep_empty`` selects the split list (with its leading or only empty token)
    instead of the non-empty tokens. Null text gives no rows.
    """
    distinct = lines.select(key, text).distinct()
    # The outer form infers no "non-empty list" filter, which Catalyst would push
    # below the projections and so repeat the tokenising; its null row is dropped.
    return (with_tokens(distinct, text, "_tokens", keep_empty=keep_empty, keep=[key])
            .select(key, F.posexplode_outer("_tokens").alias("pos", "token"))
            .where(F.col("pos").isNotNull()))


def count_tokens(lines: DataFrame, *, keep_empty: bool = True, text: str = "value",
                 by: list[str] | None = None) -> DataFrame:
    """Occurrences of each distinct token, every row counted: ``[*by], word, n``."""
    by = list(by or [])
    # Outer explode: see tokenize_lines. Tokens are never null, so the filter only
    # drops the row of a line without tokens.
    return (with_tokens(lines, text, "_tokens", keep_empty=keep_empty, keep=by)
            .select(*by, F.explode_outer("_tokens").alias("word"))
            .where(F.col("word").isNotNull())
            .groupBy(*by, "word")
            .agg(F.count(F.lit(1)).alias("n")))


def vocabulary_stats(lines: DataFrame, *, text: str = "value") -> DataFrame:
    """One row: ``lines``, ``tokens``, ``empty_tokens`` and ``distinct_words``.

    Line-level figures come from the split list's size and its leading empty token,
    so only the non-empty tokens are exploded, to count the distinct words.
    """
    low = lowered(text)
    per_line = (lines.where(F.col(text).isNotNull())
                .select(low.alias("low"))
                .select(F.regexp_extract_all("low", F.lit("[A-Za-z0-9_]+"), 0).alias("words"),
                        "low")
                .select("words", leading_empty(F.col("low"), F.col("words")).alias("empty")))
    exploded = per_line.select(
        (F.size("words") + F.col("empty")).alias("n_tokens"), "empty",
        F.posexplode_outer("words").alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    return exploded.agg(
        F.count(F.when(first, F.lit(1))).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(first, F.col("n_tokens"))), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.when(first, F.col("empty"))), F.lit(0)).cast("bigint").alias("empty_tokens"),
        F.count_distinct("word").cast("bigint").alias("distinct_words"))


def telling_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` words that set each source apart: ``source, rank, word, n, score`` from ``source, word, n``.

    A word scores its count times the logarithm of how few of the sources have it, to 6
    decimals. Ranks go by score, then count, then word. Each task first keeps the best
    ``k`` of the words it holds, so a source with very many words is not sorted whole.
    """
    sources = counts.agg(F.count_distinct("source")).first()[0]
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_in"))
    scored = counts.join(spread, "word").select(
        "source", "word", "n", F.round(F.col("n") * F.log(F.lit(float(sources)) / F.col("_in")), 6).alias("score"))
    order = Window.partitionBy("source").orderBy(F.desc("score"), F.desc("n"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "source", "rank", "word", "n", "score")
