"""The most frequent words of every hour of a text stream.

Records belong to the hour in which they were sent, however late they arrive, and a
record delivered more than once counts once. A stateful count keeps each hour's totals.
After a micro-batch only the words whose totals changed are known, and that is enough:
totals never fall, so a word enters an hour's list only by a change of its own. The new
list is the best of the old list and the changed words, and only hours whose list changed
are written (``stepwise.sinks.changes``).

Record numbers and totals stay in the state store for good, because nothing bounds how
late a record may come. For long streams use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepwise.functions.tokens import with_tokens
from stepwise.sinks.changes import append_changes, read_latest
from stepwise.streaming.wordcount import finish, read_line_stream, start

TOP_WORDS = 20


def hourly_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``hour, word, n`` totals of ``seq, sent_at, received_at, value`` records, each ``seq`` once."""
    when = F.unix_seconds(F.coalesce("sent_at", "received_at").cast("timestamp"))
    records = lines.dropDuplicates(["seq"]).withColumn("hour", F.timestamp_seconds(F.floor(when / 3600) * 3600))
    tokens = with_tokens(records, "value", "_tokens", keep_empty=False, keep=["hour"])
    return (tokens.select("hour", F.explode_outer("_tokens").alias("word")).where(F.col("word").isNotNull())
            .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n")))


def best_words(totals: DataFrame, k: int) -> DataFrame:
    """``hour, words``: each hour's ``k`` most frequent words as ``(n, word)``, ties by word."""
    order = Window.partitionBy("hour").orderBy(F.desc("n"), "word")
    best = totals.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    lists = best.groupBy("hour").agg(F.sort_array(F.collect_list(F.struct("_rank", "n", "word"))).alias("words"))
    return lists.select("hour", F.transform("words", lambda w: F.struct(w["n"].alias("n"), w["word"].alias("word"))).alias("words"))


def merge_lists(changed: DataFrame, batch_id: int, table_dir: str, k: int) -> None:
    """Bring the hours' lists up to date with one micro-batch's changed ``hour, word, n`` totals."""
    lists = read_latest(changed.sparkSession, table_dir, ["hour"])
    if lists is None:
        append_changes(best_words(changed, k), batch_id, table_dir, ["hour"])
        return
    known = lists.select("hour", F.inline("words")).select("hour", "word", "n")
    totals = known.unionByName(changed.select("hour", "word", "n")).groupBy("hour", "word").agg(F.max("n").alias("n"))
    before = lists.withColumnRenamed("words", "_before")
    revised = best_words(totals, k).join(before, "hour", "left").where(~F.col("words").eqNullSafe(F.col("_before")))
    append_changes(revised.select("hour", "words"), batch_id, table_dir, ["hour"])


def run_top_words(lines: DataFrame, checkpoint: str, table_dir: str, k: int = TOP_WORDS) -> StreamingQuery:
    """Start keeping the hours' lists in ``table_dir``."""
    return start(hourly_counts(lines), checkpoint, mode="update",
                 foreach=lambda batch, batch_id: merge_lists(batch, batch_id, table_dir, k))


def read_top_words(spark: SparkSession, table_dir: str) -> DataFrame:
    """``hour, rank, word, n`` of the lists as they are now; hours without words have no rows."""
    lists = read_latest(spark, table_dir, ["hour"])
    if lists is None:
        return spark.createDataFrame([], "hour timestamp, rank int, word string, n bigint")
    return lists.select("hour", F.posexplode("words").alias("at", "w")).select(
        "hour", (F.col("at") + 1).alias("rank"), F.col("w.word").alias("word"), F.col("w.n").alias("n"))


def stream_top_words(spark: SparkSession, landing_dir: str, checkpoint: str, table_dir: str,
                     files_per_trigger: int | None = None, k: int = TOP_WORDS) -> DataFrame:
    """Consume the landed records; returns every hour's list. A later call goes on where this one ended."""
    lines = read_line_stream(spark, landing_dir, files_per_trigger=files_per_trigger)
    finish(run_top_words(lines, checkpoint, table_dir, k))
    return read_top_words(spark, table_dir)
