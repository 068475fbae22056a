"""Word tokens as column expressions.

A line is lower-cased with Spark's ``lower``, which applies the locale-independent
full Unicode mapping (U+0130 becomes ``i`` followed by U+0307, the Kelvin sign becomes
``k``). Tokens are then the maximal runs of ASCII word characters, the same class as
Java's ``\\w`` without the Unicode flag, so every other character, accented letters
included, separates tokens.

Two token lists are offered:

- ``word_tokens``: the non-empty tokens.
- ``split_tokens``: the list a Java ``String.split("\\W+")`` gives. It is the
  non-empty list with one leading empty token when the line starts with a separator
  and holds a token, and ``[""]`` for an empty line. A line of separators only gives
  an empty list, and no trailing empty token is ever kept.

Both stay inside the JVM: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII word characters: the class that separates tokens is its complement.
WORD_CLASS = "A-Za-z0-9_"
TOKEN_PATTERN = f"[{WORD_CLASS}]+"
STARTS_WITH_SEPARATOR = f"^[^{WORD_CLASS}]"


def lowered(text: Column | str) -> Column:
    """Lower-case with the full Unicode mapping."""
    return F.lower(F.col(text) if isinstance(text, str) else text)


def word_tokens(text: Column | str) -> Column:
    """Non-empty tokens of the lower-cased text; null text gives null."""
    return F.regexp_extract_all(lowered(text), F.lit(TOKEN_PATTERN), 0)


def leading_empty(low: Column, tokens: Column) -> Column:
    """1 when the split list starts with an empty token, else 0 (null text: null)."""
    return (F.when(low == "", F.lit(1))
            .when(low.rlike(STARTS_WITH_SEPARATOR) & (F.size(tokens) > 0), F.lit(1))
            .otherwise(F.lit(0)))


def split_tokens(text: Column | str) -> Column:
    """Tokens as Java's ``split("\\W+")`` of the lower-cased text returns them.

    As one expression this repeats the lower-casing and the regex; ``with_tokens``
    computes each once per row.
    """
    low = lowered(text)
    tokens = F.regexp_extract_all(low, F.lit(TOKEN_PATTERN), 0)
    return F.when(leading_empty(low, tokens) == 1,
                  F.concat(F.array(F.lit("")), tokens)).otherwise(tokens)


def with_tokens(df: DataFrame, text: str, out: str, *, keep_empty: bool, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``out``, the row's token list, lower-casing and matching once.

    Each step is its own projection; Catalyst keeps them apart because inlining
    would repeat non-trivial expressions.
    """
    low = df.select(*keep, lowered(text).alias("_low"))
    words = low.select(*keep, "_low", F.regexp_extract_all("_low", F.lit(TOKEN_PATTERN), 0).alias("_words"))
    if not keep_empty:
        return words.select(*keep, F.col("_words").alias(out))
    lead = leading_empty(F.col("_low"), F.col("_words")) == 1
    return words.select(*keep, F.when(lead, F.concat(F.array(F.lit("")), F.col("_words")))
                        .otherwise(F.col("_words")).alias(out))
