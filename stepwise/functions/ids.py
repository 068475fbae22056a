"""Row numbers written by hand-edited or exported CSV files.

A raw row id is valid when, after deleting every double quote anywhere in it, the
rest is an optional ``+`` or ``-`` followed by one or more ASCII digits and fits a
32-bit signed integer. Nothing is trimmed: white space, decimals, exponents and
empty results are invalid. Leading zeros are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string match: \A and \z, because "$" would also accept a final line break.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def unquoted(raw: Column) -> Column:
    return F.regexp_replace(raw, '"', "")


def row_id_int(raw: Column | str) -> Column:
    """The integer id, or null when the raw value is null or not a valid integer."""
    raw = F.col(raw) if isinstance(raw, str) else raw
    text = unquoted(raw)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))
