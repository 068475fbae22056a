"""Word-count jobs over the ``text_lines`` table (``line_id, source, line_no, value``).

Two tokenisations are used throughout (see ``stepwise.functions.tokens``): the batch
word count's split list, which keeps a leading or lone empty token, and the
streaming job's non-empty tokens.

Each job function takes ``(spark, data_dir)`` and reads ``{data_dir}/text_lines.parquet``.
The ``*_SQL`` constants state the same results in DuckDB SQL over a view named
``text_lines``; tests compare the two. DuckDB lower-cases U+0130 to a plain ``i``,
so the SQL first spells it out as ``i`` plus U+0307, as the full mapping does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stepwise.operators import wordcount as wc
from stepwise.session import work_path
from stepwise.sinks.tables import write_table
from stepwise.sources.tables import read_table
from stepwise.sources.text import read_text_files


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of each distinct line, empty tokens included: ``line_id, pos, token``."""
    return wc.tokenize_lines(_lines(spark, data_dir), keep_empty=True)


def tokenize_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per non-empty token of each distinct line: ``line_id, pos, token``."""
    return wc.tokenize_lines(_lines(spark, data_dir), keep_empty=False)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token of the split list over all rows: ``word, n``."""
    return wc.count_tokens(_lines(spark, data_dir), keep_empty=True)


def word_count_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every non-empty token over all rows: ``word, n``.

    The streaming job's tokenisation over stored text, for backfills and for
    checking stream totals.
    """
    return wc.count_tokens(_lines(spark, data_dir), keep_empty=False)


def word_count_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences per source file and token (split list): ``source, word, n``."""
    return wc.count_tokens(_lines(spark, data_dir), keep_empty=True, by=["source"])


def source_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The words that set each source file apart from the others: ``source, rank, word, n, score``."""
    counts = wc.count_tokens(_lines(spark, data_dir), keep_empty=False, by=["source"])
    counts = spark.read.parquet(write_table(counts, work_path(spark, "source-words")))
    return wc.telling_words(counts, k)


def vocabulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: ``lines, tokens, empty_tokens, distinct_words`` under the split list."""
    return wc.vocabulary_stats(_lines(spark, data_dir))


def count_text_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The batch word count job: read every text file under ``input_dir`` one record
    per line, count the split-list tokens and write ``word, n`` to ``output_dir``.

    Returns the written table.
    """
    lines = read_text_files(spark, input_dir)
    write_table(wc.count_tokens(lines, keep_empty=True), output_dir)
    return spark.read.parquet(output_dir)


# Lower-cased text with the full mapping of U+0130, and its non-empty tokens.
_LOWER = "lower(replace(value, chr(304), 'i' || chr(775)))"
_WORDS = f"regexp_extract_all({_LOWER}, '[a-z0-9_]+')"
# The split list: a leading empty token for text starting with a separator that has
# tokens, [''] for empty text.
_SPLIT = (f"CASE WHEN {_LOWER} = '' THEN ['']"
          f" WHEN regexp_matches({_LOWER}, '^[^a-z0-9_]') AND len({_WORDS}) > 0"
          f" THEN list_prepend('', {_WORDS}) ELSE {_WORDS} END")

TOKENS_WITH_EMPTY_SQL = f"""
WITH lines AS (SELECT line_id, any_value(value) AS value FROM text_lines GROUP BY line_id),
     toks AS (SELECT line_id, {_SPLIT} AS t FROM lines WHERE value IS NOT NULL)
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM toks
"""

NONEMPTY_TOKENS_SQL = f"""
WITH lines AS (SELECT line_id, any_value(value) AS value FROM text_lines GROUP BY line_id),
     toks AS (SELECT line_id, {_WORDS} AS t FROM lines WHERE value IS NOT NULL)
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM toks
"""

WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_SPLIT}) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""

NONEMPTY_WORD_COUNT_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT unnest({_WORDS}) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY word
"""

WORD_COUNT_BY_SOURCE_SQL = f"""
SELECT source, word, CAST(count(*) AS BIGINT) AS n
FROM (SELECT source, unnest({_SPLIT}) AS word FROM text_lines WHERE value IS NOT NULL)
GROUP BY source, word
"""

VOCABULARY_STATS_SQL = f"""
WITH per_line AS (SELECT {_SPLIT} AS t FROM text_lines WHERE value IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(len(t)), 0) AS BIGINT) AS tokens,
       CAST(coalesce(sum(len(list_filter(t, lambda x: x = ''))), 0) AS BIGINT) AS empty_tokens,
       (SELECT CAST(count(DISTINCT w) AS BIGINT)
        FROM (SELECT unnest(list_filter(t, lambda x: x <> '')) AS w FROM per_line)) AS distinct_words
FROM per_line
"""

SOURCE_KEYWORDS_SQL = f"""
WITH counts AS (SELECT * FROM ({WORD_COUNT_BY_SOURCE_SQL}) WHERE word <> ''),
scored AS (
  SELECT source, word, n, round(n * ln((SELECT count(DISTINCT source) FROM counts) / count(*) OVER (PARTITION BY word)), 6) AS score
  FROM counts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY score DESC, n DESC, word) AS rank FROM scored)
SELECT source, CAST(rank AS INTEGER) AS rank, word, n, score FROM ranked WHERE rank <= 10
"""
