"""Advertising rows: ids, validity, quarantine, the row-number split and examples.

A row is usable for training when its row id is a valid integer (see
``stepwise.functions.ids``) and the three spend figures and the sales figure are
present. Rows that fail are not dropped silently: ``quarantine`` lists them with the
first reason that applies, so that valid plus quarantined rows are all rows.

Everything here is a narrow projection or filter, so Catalyst prunes the scan to
the columns used and no operator shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.functions.ids import row_id_int

# Feature columns in model order, then the label.
FEATURES = ("tv", "radio", "newspaper")
LABEL = "sales"

BAD_ID = "bad_id"
MISSING_VALUE = "missing_value"


def numbers_present(columns: tuple[str, ...] = FEATURES + (LABEL,)) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def reject_reason(raw_id: str = "row_id", *, need_label: bool = True) -> Column:
    """'bad_id', else 'missing_value', else null for a valid row."""
    numbers = FEATURES + ((LABEL,) if need_label else ())
    return (F.when(row_id_int(raw_id).isNull(), F.lit(BAD_ID))
            .when(~numbers_present(numbers), F.lit(MISSING_VALUE)))


def clean_row_ids(rows: DataFrame, raw_id: str = "row_id") -> DataFrame:
    """One row per distinct non-null raw id: ``row_id`` as stored and ``id`` (or null)."""
    return (rows.select(raw_id).where(F.col(raw_id).isNotNull()).distinct()
            .select(F.col(raw_id).alias("row_id"), row_id_int(raw_id).alias("id")))


def with_ids(rows: DataFrame, raw_id: str = "row_id", *, need_label: bool = True) -> DataFrame:
    """Adds ``id`` and ``reason`` (null for valid rows)."""
    return rows.select("*", row_id_int(raw_id).alias("id"),
                       reject_reason(raw_id, need_label=need_label).alias("reason"))


def valid_rows(rows: DataFrame, raw_id: str = "row_id", *, need_label: bool = True) -> DataFrame:
    """Valid rows with their integer ``id``; repeats are kept."""
    return with_ids(rows, raw_id, need_label=need_label).where(F.col("reason").isNull()).drop("reason")


def quarantine(rows: DataFrame, raw_id: str = "row_id") -> DataFrame:
    """Every invalid row with all its columns and ``reason``; repeats are kept."""
    return (rows.select("*", reject_reason(raw_id).alias("reason"))
            .where(F.col("reason").isNotNull()))


def holdout_split(rows: DataFrame, cutoff: int = 150) -> DataFrame:
    """Valid rows with ``side``: 'train' for ``id <= cutoff``, else 'test'. Not random."""
    return (valid_rows(rows)
            .select("id", "market", *FEATURES, LABEL,
                    F.when(F.col("id") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("side")))


def labeled_vectors(rows: DataFrame) -> DataFrame:
    """Valid rows as examples: ``label`` = sales, ``features`` = [tv, radio, newspaper]."""
    return valid_rows(rows).select(
        F.col(LABEL).cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("features"))
