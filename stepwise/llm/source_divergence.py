"""How far the word use of each source lies from that of the others in its language.

Every language keeps the terms found in enough of its documents. They are sorted and
numbered, and become minimal acyclic transducers of bounded size. All texts stream
through these to be counted by source; from there on, terms are numbers whose order is
the terms' order, so ties break right without a look at the terms themselves.

All arithmetic is in whole numbers. A term's share of a source is
``1 + 10^9 * (count + 2) // (all counts + 2 * terms)``, and two shares ``p`` and ``q``
differ by ``(p - q)^2 // (p + q)``.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.ranking import numbered
from stepwise.llm.storage import saved
from stepwise.llm.transducer import Transducer, build_transducer
from stepwise.llm.words import LETTERS, LOWER, Block, blocks, runs

#: Most terms in one transducer, and in all that one pass over the texts uses.
TERMS = 1 << 20
TERMS_IN_PASS = 4 * TERMS
#: Entries that a task holds before it passes them on.
HELD = 1 << 18
OCCURRENCES = 1 << 22
#: Source and term pairs compared at a time.
CELLS = 1 << 17
SCALE = 1_000_000_000

_TO_TERMS = bytes(np.where(LETTERS, LOWER, 0x20).astype(np.uint8))
_PIECE = 1 << 20


def _text_terms(text: bytes) -> set[bytes]:
    """Distinct terms of a text; a very long one is split piece by piece, between terms."""
    text = text.translate(_TO_TERMS)
    found: set[bytes] = set()
    at = 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        found.update(text[at:end].split())
        at = end
    return found


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each language's terms occur."""
    counts: dict[str, Counter] = {}

    def held() -> Iterator[pa.RecordBatch]:
        for lang, terms in counts.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(terms), pa.string()),
                                   "term": pa.array(terms.keys(), pa.binary()).cast(pa.string()),
                                   "n": pa.array(terms.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.large_binary())):
            counts.setdefault(lang, Counter()).update(_text_terms(text.as_py()))
            if sum(map(len, counts.values())) > HELD:
                yield from held()
    yield from held()


def _build(lang: tuple, terms: pa.Table) -> pa.Table:
    """One transducer from the terms of a block, with the number of its first term."""
    terms = terms.sort_by("number")
    built = build_transducer(term.as_py().encode() for term in terms["term"])
    return pa.table({"lang": terms["lang"][:1], "first": terms["number"][:1], "terms": pa.array([len(terms)]),
                     "built": pa.array([pickle.dumps(built)], pa.binary())})


def _numbers(block: Block, known: list[tuple[int, Transducer]]) -> tuple[np.ndarray, np.ndarray]:
    """Row and term number of every known word of a block."""
    starts, ends = runs(block, LETTERS)
    rows = np.searchsorted(block.offsets, starts, side="right") - 1
    data, out = LOWER[block.data], []
    for first, transducer in known:
        found = transducer.ordinals(data, starts, ends)
        out.append((rows[found >= 0], found[found >= 0] + first))
    return tuple(np.concatenate(part) for part in zip(*out))


def _recount(batches: Iterator[pa.RecordBatch], known: dict[str, list[tuple[int, Transducer]]]) -> Iterator[pa.RecordBatch]:
    """Occurrences of the known terms by language and source, summed up within the task."""
    groups: dict[tuple[str, str], int] = {}
    seen: list[np.ndarray] = []  # source and term of every occurrence
    held = 0

    def counted() -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate([np.zeros(0, np.int64), *seen]), return_counts=True)
        seen.clear()
        lang, source = (pa.array([key[side] for key in groups], pa.string()).take(pa.array(keys >> 40)) for side in (0, 1))
        return pa.record_batch({"lang": lang, "source": source,
                                "number": pa.array(keys & (1 << 40) - 1), "n": pa.array(counts, pa.int64())})

    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            if lang not in known:
                continue
            rows = batch.filter(pc.equal(batch["lang"], lang))
            group = np.array([groups.setdefault((lang, source), len(groups)) for source in rows["source"].to_pylist()])
            for block in blocks(rows["text"]):
                row, number = _numbers(block, known[lang])
                seen.append(group[block.first_row + row] << 40 | number)
                held += len(row)
                if held > OCCURRENCES:
                    yield counted()
                    held = 0
    yield counted()


def _share(count: str, total: str, terms: str) -> Column:
    """``1 + 10^9 * (count + 2) // (total + 2 * terms)``, in decimals, which don't overflow."""
    return F.expr(f"1 + {SCALE} * (cast({count} as decimal(19,0)) + 2) div (cast({total} as decimal(19,0)) + 2 * {terms})")


def _compare_sources(key: tuple, cells: pa.Table, shares_of_none: dict[str, dict[str, int]]) -> pa.Table:
    """Differences of all pairs of one language's sources, summed over a block of terms."""
    lang = key[0].as_py()
    sources = sorted(shares_of_none[lang])
    place = {source: i for i, source in enumerate(sources)}
    numbers, column = np.unique(cells["number"].to_numpy(), return_inverse=True)
    shares = np.repeat(np.array([[shares_of_none[lang][source]] for source in sources], dtype=np.int64), len(numbers), axis=1)
    shares[[place[source] for source in cells["source"].to_pylist()], column] = cells["share"].to_numpy()
    out = []
    for i in range(len(sources) - 1):
        apart = shares[i + 1:] - shares[i]
        out.append((apart * apart // (shares[i + 1:] + shares[i])).sum(axis=1))
    sides = np.triu_indices(len(sources), 1)
    names = pa.array(sources, pa.string())
    return pa.table({"lang": pa.array([lang] * len(sides[0]), pa.string()), "source": names.take(pa.array(sides[0])),
                     "item": names.take(pa.array(sides[1])),
                     "value": pa.array(np.concatenate(out) if out else np.zeros(0, np.int64), pa.int64())})


def kept_terms(docs: DataFrame, least_documents: int) -> DataFrame:
    """``lang, term, number``: terms in at least so many documents of their language, numbered in order."""
    found = docs.select("lang", "text").mapInArrow(_term_documents, "lang string, term string, n long")
    kept = found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_documents)
    return saved(numbered(kept.select("lang", "term"), [F.col("lang"), F.col("term")]), "terms")


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang, source, number, n``: occurrences of numbered terms, found by transducers.

    The vocabulary is built in blocks of at most ``TERMS`` terms, each by one task. The
    texts are read once for every ``TERMS_IN_PASS`` terms.
    """
    spark = docs.sparkSession
    block = F.floor(F.col("number") / TERMS).alias("block")
    built = saved(terms.groupBy("lang", block).applyInArrow(_build, "lang string, first long, terms long, built binary"),
                  "transducers")
    passes: list[list[int]] = []
    room = 0
    for first, size in built.select("first", "terms").orderBy("first").collect():
        if size > room:
            passes.append([])
            room = TERMS_IN_PASS
        passes[-1].append(first)
        room -= size
    counts = None
    for firsts in passes:
        known: dict[str, list[tuple[int, Transducer]]] = {}
        for row in built.where(F.col("first").isin(firsts)).collect():
            known.setdefault(row["lang"], []).append((row["first"], pickle.loads(row["built"])))
        shared = spark.sparkContext.broadcast(known)
        part = docs.mapInArrow(lambda batches, shared=shared: _recount(batches, shared.value),
                               "lang string, source string, number long, n long")
        counts = part if counts is None else counts.union(part)
    if counts is None:
        return spark.createDataFrame([], "lang string, source string, number long, n long")
    return counts.groupBy("lang", "source", "number").agg(F.sum("n").alias("n"))


def source_divergence(docs: DataFrame, *, text: str = "text", lang: str = "lang", source: str = "source",
                      least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's word use differs.

    Part ``pair`` lists every other source of the language by distance, part ``term`` the
    ``top`` terms that the source uses more than its language does. Ranks count from 1 by
    descending value, ties by item. Terms are runs of ASCII letters and non-ASCII
    characters, with A-Z in lower case.

    Null texts, languages and sources count as empty strings, repeated rows each count,
    and a source without terms is still compared. A language without kept terms has pairs
    of value 0. No documents give no rows. The driver holds one figure per source and
    language, far less than the result, which has a row for every pair of sources.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = kept_terms(docs, least_documents)
    counts = saved(count_terms(docs, terms), "term_counts")

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(sizes, "lang", "left").join(totals, ["lang", "source"], "left") \
        .select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total"))
    groups = saved(groups.withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))), "sources")

    in_lang = F.sum("n").over(Window.partitionBy("lang", "number"))
    shares = saved(counts.withColumn("lang_n", in_lang).join(groups, ["lang", "source"]).select(
        "lang", "source", "number", _share("n", "total", "terms").alias("share"),
        _share("lang_n", "lang_total", "terms").alias("lang_share")), "shares")

    none: dict[str, dict[str, int]] = {}
    for row in groups.where("terms > 0").collect():
        none.setdefault(row["lang"], {})[row["source"]] = 1 + SCALE * 2 // (row["total"] + 2 * row["terms"])
    width = max(1, CELLS // max(map(len, none.values()), default=1))
    shared = spark.sparkContext.broadcast(none)
    block = F.floor(F.col("number") / width).alias("block")
    apart = shares.select("lang", "source", "number", "share").groupBy("lang", block).applyInArrow(
        lambda key, cells: _compare_sources(key, cells, shared.value), "lang string, source string, item string, value long")
    apart = apart.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    apart = apart.union(apart.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    silent = groups.where("terms = 0").select("lang", "source")
    apart = apart.union(silent.join(silent.withColumnRenamed("source", "item"), "lang").where("source <> item").select(
        "lang", "source", "item", F.lit(0).cast("long")))
    by_source = Window.partitionBy("lang", "source")
    pairs = apart.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(by_source.orderBy(F.desc("value"), "item")).alias("rank"))

    value = F.expr("((share - lang_share) * (share - lang_share)) div (share + lang_share)")
    best = shares.where("share > lang_share").withColumn("value", value) \
        .withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "number"))).where(F.col("rank") <= top)
    named = best.join(terms.select("number", F.col("term").alias("item")), "number").select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.union(named)


#: The same result for the tables of documents, term by term and source by source.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
  FROM documents),
words AS (SELECT id, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term FROM words GROUP BY ALL HAVING count(DISTINCT id) >= 10),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n
  FROM sources s JOIN kept k USING (lang)
  LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL) c USING (lang, source, term)),
p AS (
  SELECT *, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang, source)
    + 2 * count(*) OVER (PARTITION BY lang, source)) AS p
  FROM counts),
q AS (
  SELECT lang, term, 1 + (1000000000::HUGEINT * (n + 2)) // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER (PARTITION BY lang)) AS q
  FROM (SELECT lang, term, sum(n) AS n FROM counts GROUP BY ALL)),
pair AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
  FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN p x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN p y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  GROUP BY ALL),
term AS (
  SELECT lang, source, term AS item, (p - q) * (p - q) // (p + q) AS value FROM p JOIN q USING (lang, term) WHERE n > 0 AND p > q),
ranked AS (
  SELECT lang, source, 'pair' AS part, item, value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank FROM pair
  UNION ALL
  SELECT lang, source, 'term', item, value, row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) FROM term)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM ranked WHERE part = 'pair' OR rank <= 10
"""
