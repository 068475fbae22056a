"""Mix sources to target weights without sorting the documents.

Every document has a fixed hash. Per source, words are summed by hash bucket; the
cumulative sums show in which bucket the source's budget ends. Only that boundary
bucket is split further, level by level, until the threshold is exact. Keeping a
document is then one comparison with its source's threshold, and the thresholds of
growing budgets are nested: a larger budget keeps everything a smaller one kept.

A source whose target exceeds its size is repeated: every document is taken as often
as the target holds the source whole, and the rest of the budget goes through the hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.storage import saved

#: Hash bits resolved per level; 3 levels tell documents apart by 36 bits.
LEVEL_BITS = 12
LEVELS = 3


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Each source's target words: ``source, source_size, target``.

    ``sizes`` has ``source, source_size``, one row per source. Sources in code point
    order (null last) get ``weights`` in turn and share the sum of all sizes. A target
    stops at ``max_repeats`` times its source's size; what is above goes to the other
    sources by weight until no target is above its limit. That end state has one level
    ``t`` with ``target = min(limit, t * weight)``, found here from running sums over
    the sources ordered by ``limit / weight``.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    given = F.array(*[F.lit(float(w)) for w in weights])
    listed = sizes.select(
        "source", "source_size", (F.col("source_size") * max_repeats).cast("double").alias("_limit"),
        F.element_at(given, (F.row_number().over(ordered) - 1) % len(weights) + 1).alias("_weight"))
    by_ratio = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    levels = listed.withColumn("_level", level).withColumn("_place", F.row_number().over(by_ratio))
    fits = F.when(F.col("_limit") / F.col("_weight") >= F.col("_level"), F.col("_place"))
    found = F.min_by("_level", fits).over(everything)
    return levels.withColumn("_found", found).select(
        "source", "source_size",
        F.coalesce(F.least("_limit", F.col("_found") * F.col("_weight")), "_limit").alias("target"))


def _bucket(level: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * (level + 1)).bitwiseAND((1 << LEVEL_BITS) - 1)


def _prefix(level: int) -> Column:
    """The hash bits of all levels before ``level``."""
    return F.shiftrightunsigned("_hash", 64 - LEVEL_BITS * level) if level else F.lit(0).cast("long")


def _hash(doc_id: Column, seed: int) -> Column:
    return F.xxhash64(doc_id, F.lit(seed))


def _thresholds(sized: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Each source's whole copies and hash threshold, from ``source, size, _hash``."""
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    share = F.col("target") / F.col("source_size")
    plan = source_targets(totals, weights, max_repeats).withColumn(
        "_whole", F.when(F.col("source_size") > 0, F.least(F.floor(share), F.lit(max_repeats))).otherwise(0))
    plan = saved(plan.select("*", (F.col("target") - F.col("_whole") * F.col("source_size")).alias("_budget"),
                             F.lit(0).cast("long").alias("_edge")), "mix-targets")

    for level in range(LEVELS):
        at = plan.select(F.col("source").alias("_source"), "_edge", "_budget")
        inside = sized.join(at, sized.source.eqNullSafe(F.col("_source")) & (_prefix(level) == F.col("_edge")))
        histogram = inside.groupBy("source", "_edge", "_budget", _bucket(level).alias("_bucket")).agg(
            F.sum("size").alias("_words"))
        up_to = F.sum("_words").over(Window.partitionBy("source").orderBy("_bucket"))
        # The boundary is the first bucket whose running sum passes the budget.
        edge = histogram.withColumn("_sum", up_to).where(F.col("_sum") > F.col("_budget")).groupBy("source").agg(
            F.min_by(F.struct("_bucket", (F.col("_budget") - F.col("_sum") + F.col("_words")).alias("_left"), "_words"),
                     "_bucket").alias("_at"))
        edge = edge.withColumnRenamed("source", "_source")
        # The last boundary bucket is taken whole if that comes nearer to the budget.
        nearer = (F.col("_at._left") * 2 > F.col("_at._words")).cast("int") if level == LEVELS - 1 else F.lit(0)
        plan = saved(plan.join(edge, plan.source.eqNullSafe(edge._source), "left").select(
            "source", "source_size", "target", "_whole",
            F.coalesce(F.col("_at._left"), F.lit(0.0)).alias("_budget"),
            # Without a boundary the budget covers the bucket whole: the edge moves past its end.
            F.when(F.col("_at").isNotNull(), F.col("_edge") * (1 << LEVEL_BITS) + F.col("_at._bucket") + nearer)
            .otherwise((F.col("_edge") + 1) * (1 << LEVEL_BITS)).alias("_edge")), "mix-targets")
    return plan.withColumnRenamed("source", "_source")


def _copies() -> Column:
    return (F.col("_whole") + (_prefix(LEVELS) < F.col("_edge")).cast("int")).cast("int")


def mix_sources(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """How often the mix takes each document.

    Returns ``doc_id, size, source_size, target, copies``, one row per input row.
    Null texts and texts without words have size 0; they are taken like others but add
    no words. Rows equal in ``doc_id`` and source share one hash and are taken together.
    A null source is a source of its own. An empty table gives an empty result; other
    columns of ``docs`` are ignored. The same input always gives the same mix.
    """
    sized = saved(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), _hash(F.col(doc_id), seed).alias("_hash")), "mix-sizes")
    chosen = _thresholds(sized, weights, max_repeats)
    return sized.join(chosen, sized.source.eqNullSafe(chosen._source)).select(
        "doc_id", "size", "source_size", "target", _copies().alias("copies"))


def take_mix(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source",
             weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 42) -> DataFrame:
    """The mixed documents themselves, in the columns of ``docs``: each row as often as the mix takes it.

    The texts stay where they are read; only the thresholds, one row per source, are joined.
    Null and empty texts add no words and may be taken; an empty table stays empty.
    """
    sized = saved(docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
                              _hash(F.col(doc_id), seed).alias("_hash")), "mix-sizes")
    chosen = _thresholds(sized, weights, max_repeats)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"), _hash(F.col(doc_id), seed).alias("_hash"))
    taken = rows.join(chosen.select("_source", "_whole", "_edge"), F.col("source").eqNullSafe(F.col("_source")))
    return taken.select("row", _copies().alias("copies")).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
