"""Turn raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, in the
columns of the documents table. :func:`run` writes every stage's result to the shared
folder and reads it back for the next one, so a lost executor never repeats more than
one stage.

The stages hand texts to Python in batches of ``BATCH_ROWS`` rows, and set the session so.
Spark's own 10,000 rows would hold tens of megabytes of text several times over in every
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import decontamination, language, mixing, personal_data, signature_trees
from stepwise.llm.storage import saved
from stepwise.sources.tables import read_table

#: A document stays if one language has at least this share of its letters.
LEAST_LANGUAGE_SHARE = 0.4
BATCH_ROWS = 1000


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and the number of characters that goes with it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters (null and empty texts too) and those in which no language prevails.

    The languages are learnt from the documents' own labels. If there are none, every
    document with a letter stays.
    """
    _use_small_batches(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), language.language_of(F.col("text"), model).alias("found"))
    return rows.where((F.col("found.lang") != language.UNKNOWN) & (F.col("found.share") >= LEAST_LANGUAGE_SHARE)).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near copies, the one with the smallest id.

    Rows are told apart by id and text: of rows equal in both one stays, and rows that
    share an id, or have none, but differ in text are documents of their own. Null texts
    and texts without words are near copies of nothing.
    """
    _use_small_batches(spark)
    unique = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()
    key = F.col("doc_id") if unique else F.struct("doc_id", F.unhex(F.md5("text")).alias("digest"))
    found = signature_trees.near_copies(docs.select(key.alias("doc_id"), "text"))
    known = found.groupBy(F.col("doc_id").alias("key")).agg(
        F.max((F.col("component_id") < F.col("doc_id")).cast("int")).alias("copy"), F.count("*").alias("rows"))
    gone = saved(known.where("copy = 1 or rows > 1"), "near-copies")
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    kept = rows.join(gone, rows["key"].eqNullSafe(gone["key"]), "left_anti").select("row.*")
    if unique:
        return kept
    repeated = gone.where("copy = 0")
    once = rows.join(repeated, rows["key"].eqNullSafe(repeated["key"]), "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.union(once.select("row.*"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts; documents that are mostly such passages go.

    Null and empty texts stay as they are.
    """
    _use_small_batches(spark)
    clean = decontamination.remove_passages(docs, read_table(spark, data_dir, "benchmark"))
    return _with_text(clean, F.col("text"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind; null and empty texts stay as they are."""
    _use_small_batches(spark)
    return _with_text(docs, personal_data.mask_personal_data(F.col("text"), personal_data.fit_segments(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take the sources' documents by weight, small sources repeatedly.

    Documents without words add nothing to a source and are taken like others.
    """
    return mixing.take_mix(docs)


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_copies", drop_near_copies),
    ("remove_benchmark_passages", remove_benchmark_passages),
    ("mask_personal_data", mask_personal_data),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
