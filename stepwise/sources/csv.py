"""Headed CSV files read by position with a declared schema.

The header line of every file is skipped and its names are ignored: fields are
taken by position and typed by the declared schema, never inferred. Quoting is
switched off so that text fields reach the job exactly as written (a quoted row id
keeps its quotes, which the id rules then delete). Lines that do not parse land in
``_corrupt`` and are quarantined rather than failing the job.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from stepwise.operators import advertising as ads
from stepwise.sinks.tables import write_table

CORRUPT = "_corrupt"

# Advertising files: row number, three spend figures, units sold.
AD_SCHEMA = StructType([
    StructField("row_id", StringType()),
    StructField("tv", DoubleType()),
    StructField("radio", DoubleType()),
    StructField("newspaper", DoubleType()),
    StructField("sales", DoubleType()),
])

MALFORMED = "malformed"


def read_headed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of every CSV file under ``path`` with ``schema`` plus ``_corrupt``."""
    full = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    return (spark.read.schema(full)
            .option("header", "true").option("enforceSchema", "true")
            .option("quote", "\u0000").option("escape", "\u0000")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("recursiveFileLookup", "true")
            .csv(path))


def ad_rows_with_reason(raw: DataFrame) -> DataFrame:
    """Parsed advertising rows with ``id`` and ``reason`` (null when valid)."""
    reason = (F.when(ads.row_id_int("row_id").isNull(), F.lit(ads.BAD_ID))
              .when(F.col(CORRUPT).isNotNull(), F.lit(MALFORMED))
              .when(~ads.numbers_present(), F.lit(ads.MISSING_VALUE)))
    return raw.select("row_id", *ads.FEATURES, ads.LABEL,
                      ads.row_id_int("row_id").alias("id"), reason.alias("reason"))


def scan_ad_csv(spark: SparkSession, path: str, typed_out: str, quarantine_out: str) -> DataFrame:
    """Read advertising CSV files, write valid rows typed and the rest with a reason.

    Writes ``id int, tv, radio, newspaper, sales`` to ``typed_out`` and
    ``row_id, tv, radio, newspaper, sales, reason`` to ``quarantine_out``; both
    tables together hold every input row once. Returns the typed table.
    """
    rows = ad_rows_with_reason(read_headed_csv(spark, path, AD_SCHEMA)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rows.where(F.col("reason").isNotNull())
                    .select("row_id", *ads.FEATURES, ads.LABEL, "reason"), quarantine_out)
        write_table(rows.where(F.col("reason").isNull())
                    .select("id", *ads.FEATURES, ads.LABEL), typed_out)
    finally:
        rows.unpersist()
    return spark.read.parquet(typed_out)
