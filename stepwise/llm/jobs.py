"""Jobs over a data folder: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)`` and returns a DataFrame keyed by the
table's id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.llm import (
    decontamination,
    importance,
    language,
    licenses,
    line_quality,
    mixing,
    secret_network,
    signature_trees,
    source_divergence,
    toxicity,
    url_reputation,
)
from stepwise.llm import personal_data as personal_data_model
from stepwise.sources.tables import read_table

URL_RULES = (
    url_reputation.Rule("block", "net/"),
    url_reputation.Rule("allow", "example.net/en/"),
    url_reputation.Rule("block", "example.com/de/"),
    url_reputation.Rule("allow", "org/fr/"),
)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's url; a page is bad if its document is labelled as low quality.

    A page's url ends in the number of the document it shows.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", F.regexp_extract("url", r"://[^?#]*/(\d{1,18})[^/]*/?([?#].*)?$", 1).alias("_doc"))
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").cast("string").alias("_doc"), (1 - F.col("quality")).alias("bad"))
    known = labels.groupBy("_doc").agg(F.max("bad").alias("bad"))
    return url_reputation.judge_urls(pages.join(known, "_doc", "left"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_lower")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and labels of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select(
        "doc_id", "n_words", F.col("phrase_places").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand inside passages of benchmark items."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.fit_languages(docs.where(~held_out()))
    found = docs.select("doc_id", language.language_of(F.col("text"), model).alias("_found"))
    return found.select("doc_id", held_out().alias("held_out"), F.col("_found.lang").alias("lang_pred"),
                        F.col("_found.share").alias("score"), "_found.spans")


def labelled_documents(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Texts with a label that models may learn from."""
    docs = read_table(spark, data_dir, "documents").where(~held_out()).select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out() & F.col(label).isNotNull())
    return docs.join(labels.select("doc_id", label), "doc_id")


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; 1 means good. Below 0.3 a document counts as bad."""
    model = line_quality.fit_line_quality(labelled_documents(spark, data_dir, "quality"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), line_quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; 1 means toxic."""
    model = toxicity.fit_toxicity(labelled_documents(spark, data_dir, "toxic"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = personal_data_model.fit_segments(docs)
    found = docs.select("doc_id", personal_data_model.personal_spans(F.col("text"), model).alias("_found"))
    return _span_digest(found, personal_data_model.KINDS)


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts by kind and a digest of the rules' spans in ``_found.rules``, and all spans as text."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("_found.rules", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(joined("_found.rules"), 256).alias("base_sha256"),
                        joined("_found.all").alias("spans"), F.size("_found.all").cast("long").alias("n_spans"))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and passwords in every document: counts by kind, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = secret_network.fit_network(secret_network.label_findings(docs))
    return _span_digest(docs.select("doc_id", secret_network.secret_spans(F.col("text"), model).alias("_found")), secret_network.KINDS)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs overlap by at least 85 per cent."""
    return signature_trees.near_copies(read_table(spark, data_dir, "documents"), n=4, percent=85)


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each source's words differ from those of its language's other sources, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def target_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the word use of the benchmark's texts."""
    return importance.draw_towards(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
