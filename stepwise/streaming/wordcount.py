"""Streaming word counts with checkpointed state.

Lines arrive as files landing in a folder (replayable, so a restart can resume
exactly), or from a socket for interactive use. Tokens are the non-empty
lower-cased ASCII word tokens of ``stepwise.functions.tokens``; totals never expire
and ignore event time, so late rows count like any other.

Three sinks:

``run_change_log``
    A streaming aggregation in update mode keeps one total per word in the state
    store. After each micro-batch the words whose total changed are written to
    ``log/batch_id=N``; a replayed batch replaces its own folder, so it is written
    once. Final totals are the last row per word.
``run_totals_upsert``
    The same changed totals merged after each micro-batch into a table keyed by
    word (``stepwise.sinks.changes``): a batch writes the words it changed, and a
    replayed batch is merged once.
``run_running_count``
    Every token occurrence as ``(word, running_count)``, appended and never revised.
    Tokens are first counted per task (``mapInPandas``), so each word crosses the
    shuffle as one partial count per task however frequent it is; a per-word state
    of one ``long`` (``applyInPandasWithState``) turns each batch's count into a range
    of running counts, cut into bounded chunks and exploded after a repartition,
    so a very frequent word does not make one task emit all its rows.

All queries run with ``trigger(availableNow=True)``: they consume what has landed,
stop, and continue from their checkpoint when started again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from stepwise.functions.tokens import with_tokens
from stepwise.sinks.changes import append_changes, read_latest
from stepwise.sinks.tables import write_batch

# Largest run of consecutive counts emitted as one row before exploding.
RUN_CHUNK = 1 << 16


def read_line_stream(spark: SparkSession, folder: str, *, fmt: str = "parquet",
                     schema: StructType | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of files landing in ``folder``.

    Without ``schema`` it is taken from the files already there.
    """
    if schema is None:
        schema = spark.read.format(fmt).load(folder).schema
    reader = spark.readStream.format(fmt).schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a TCP socket (``value``); not replayable, for interactive use."""
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def stream_tokens(lines: DataFrame, text: str = "value") -> DataFrame:
    """One row per non-empty token; null lines give none."""
    tokens = with_tokens(lines, text, "_tokens", keep_empty=False, keep=[])
    return tokens.select(F.explode_outer("_tokens").alias("word")).where(F.col("word").isNotNull())


def running_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming ``word, n`` totals, unwindowed."""
    return stream_tokens(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def start(df: DataFrame, checkpoint: str, *, mode: str, foreach=None, path: str | None = None,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    if foreach is not None:
        return writer.foreachBatch(foreach).start()
    return writer.format("parquet").option("path", path).start()


def run_change_log(lines: DataFrame, checkpoint: str, log_dir: str, text: str = "value") -> StreamingQuery:
    """Start the word count writing each micro-batch's changed totals under ``log_dir``."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, log_dir, batch_id)

    return start(running_totals(lines, text), checkpoint, mode="update", foreach=emit)


def run_console(lines: DataFrame, checkpoint: str, text: str = "value") -> StreamingQuery:
    """Print each micro-batch's changed totals, for watching a stream by hand."""
    return (running_totals(lines, text).writeStream.outputMode("update").format("console")
            .option("checkpointLocation", checkpoint).option("truncate", "false").start())


def read_change_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """``batch_id, word, n`` rows of every written micro-batch."""
    return spark.read.parquet(log_dir).select(F.col("batch_id").cast("bigint"), "word", "n")


def final_totals(log: DataFrame) -> DataFrame:
    """Each word's total after its last change: totals only grow, so the largest."""
    return log.groupBy("word").agg(F.max("n").alias("n"))


# --- the merged totals table --------------------------------------------------

def merge_totals(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one micro-batch's changed ``word, n`` totals; only these are written."""
    append_changes(batch.select("word", "n"), batch_id, table_dir, ["word"])


def run_totals_upsert(lines: DataFrame, checkpoint: str, table_dir: str, text: str = "value") -> StreamingQuery:
    """Start the word count merging each micro-batch's changed totals into ``table_dir``."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        merge_totals(batch, batch_id, table_dir)

    return start(running_totals(lines, text), checkpoint, mode="update", foreach=emit)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest merged ``word, n`` table."""
    totals = read_latest(spark, table_dir, ["word"])
    return spark.createDataFrame([], "word string, n bigint") if totals is None else totals


# --- running counts ------------------------------------------------------------

#: Distinct words that a task counts before it passes the counts on.
WORDS_IN_TASK = 100_000


def _count_in_task(batches: Iterator) -> Iterator:
    import pandas as pd

    counts: dict[str, int] = {}
    for pdf in batches:
        for word, k in pdf["word"].value_counts().items():
            counts[word] = counts.get(word, 0) + int(k)
        if len(counts) >= WORDS_IN_TASK:
            yield pd.DataFrame({"word": list(counts), "k": list(counts.values())})
            counts = {}
    if counts:
        yield pd.DataFrame({"word": list(counts), "k": list(counts.values())})


def _advance(key, pdfs, state):
    import pandas as pd

    total = state.get[0] if state.exists else 0
    added = 0
    for pdf in pdfs:
        added += int(pdf["k"].sum())
    state.update((total + added,))
    starts = list(range(total + 1, total + added + 1, RUN_CHUNK))
    if starts:
        yield pd.DataFrame({"word": [key[0]] * len(starts), "first": starts,
                            "last": [min(s + RUN_CHUNK - 1, total + added) for s in starts]})


def running_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """Streaming ``word, running_count``: one row per token occurrence."""
    partial = stream_tokens(lines, text).mapInPandas(_count_in_task, "word string, k long")
    runs = partial.groupBy("word").applyInPandasWithState(
        _advance, "word string, first long, last long", "total long", "append",
        GroupStateTimeout.NoTimeout)
    parts = lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    # Hashing on the chunk start spreads the chunks of one frequent word over tasks.
    # The span is computed before the exchange: the stateful operator's output rows
    # then pass through a projection, which the shuffle writer needs.
    spans = runs.select("word", "first", (F.col("last") - F.col("first")).alias("span"))
    return (spans.repartition(int(parts), "word", "first")
            .select("word", F.explode(F.sequence("first", F.col("first") + F.col("span")))
                    .alias("running_count")))


def run_running_count(lines: DataFrame, checkpoint: str, out_dir: str, text: str = "value") -> StreamingQuery:
    """Start appending ``word, running_count`` rows to the parquet table ``out_dir``."""
    return start(running_counts(lines, text), checkpoint, mode="append", path=out_dir)


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select("word", "running_count")


# --- jobs that run a stream over what has landed and return its result -----------

def finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def stream_word_count(spark: SparkSession, landing_dir: str, checkpoint: str, log_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Consume the landed lines, logging changed totals per batch; returns ``word, n``."""
    lines = read_line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    finish(run_change_log(lines, checkpoint, log_dir))
    return final_totals(read_change_log(spark, log_dir))


def stream_change_log(spark: SparkSession, landing_dir: str, checkpoint: str, log_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Consume the landed lines; returns the change log ``batch_id, word, n``."""
    lines = read_line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    finish(run_change_log(lines, checkpoint, log_dir))
    return read_change_log(spark, log_dir)


def stream_totals_upsert(spark: SparkSession, landing_dir: str, checkpoint: str, table_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Consume the landed lines merging totals per batch; returns the latest ``word, n`` table."""
    lines = read_line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    finish(run_totals_upsert(lines, checkpoint, table_dir))
    return read_totals(spark, table_dir)


def stream_running_count(spark: SparkSession, landing_dir: str, checkpoint: str, out_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Consume the landed lines appending running counts; returns ``word, running_count``."""
    lines = read_line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    finish(run_running_count(lines, checkpoint, out_dir))
    return read_running_counts(spark, out_dir)
