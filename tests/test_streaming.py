"""Streaming word counts over landed files: batches, restarts and replays."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from stepwise.sinks.tables import write_batch
from stepwise.streaming import wordcount as sw

SCHEMA = "value string"


def _land(spark, folder: str, lines: list[str | None]) -> None:
    spark.createDataFrame([(v,) for v in lines], SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # later files get later modification times


@pytest.fixture()
def dirs():
    root = tempfile.mkdtemp(prefix="stream-")
    return {k: os.path.join(root, k) for k in ("land", "ckpt", "out")}


def test_two_batches_change_log_and_totals(spark, dirs):
    # Made-up lines, landed as two files.
    _land(spark, dirs["land"], ["a b a"])
    _land(spark, dirs["land"], ["!b a", None])
    log = sw.stream_change_log(spark, dirs["land"], dirs["ckpt"], dirs["out"], files_per_trigger=1)
    assert sorted(map(tuple, log.collect())) == [(0, "a", 2), (0, "b", 1), (1, "a", 3), (1, "b", 2)]
    assert sorted(map(tuple, sw.final_totals(log).collect())) == [("a", 3), ("b", 2)]


def test_running_counts_as_a_set(spark, dirs):
    _land(spark, dirs["land"], ["a b a"])
    _land(spark, dirs["land"], ["!b a", ""])
    got = sw.stream_running_count(spark, dirs["land"], dirs["ckpt"], dirs["out"])
    assert sorted(map(tuple, got.collect())) == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]


def test_restart_resumes_without_losing_or_repeating(spark, dirs):
    table = dirs["out"] + "-table"
    running = dirs["out"] + "-running"
    _land(spark, dirs["land"], ["x y", "x"])
    first = sw.stream_totals_upsert(spark, dirs["land"], dirs["ckpt"], table)
    sw.stream_running_count(spark, dirs["land"], dirs["ckpt"] + "-r", running)
    assert sorted(map(tuple, first.collect())) == [("x", 2), ("y", 1)]
    _land(spark, dirs["land"], ["Y z", "x!"])
    again = sw.stream_totals_upsert(spark, dirs["land"], dirs["ckpt"], table)
    assert sorted(map(tuple, again.collect())) == [("x", 3), ("y", 2), ("z", 1)]
    counts = sw.stream_running_count(spark, dirs["land"], dirs["ckpt"] + "-r", running)
    assert sorted(map(tuple, counts.collect())) == [("x", 1), ("x", 2), ("x", 3), ("y", 1), ("y", 2), ("z", 1)]


def test_replayed_batches_are_written_once(spark, dirs):
    batch = spark.createDataFrame([("a", 2), ("b", 1)], "word string, n long")
    later = spark.createDataFrame([("a", 3)], "word string, n long")
    for _ in range(2):
        write_batch(batch, dirs["out"], 0)
        sw.merge_totals(batch, 0, dirs["ckpt"])
    for _ in range(2):
        sw.merge_totals(later, 1, dirs["ckpt"])
    assert sorted(map(tuple, sw.read_change_log(spark, dirs["out"]).collect())) == [(0, "a", 2), (0, "b", 1)]
    assert sorted(map(tuple, sw.read_totals(spark, dirs["ckpt"]).collect())) == [("a", 3), ("b", 1)]


def test_stream_totals_equal_batch_counts(spark, small):
    from stepwise.operators.wordcount import count_tokens
    lines = spark.read.parquet(f"{small}/stream_lines.parquet")
    root = tempfile.mkdtemp(prefix="stream-lines-")
    lines.repartition(3).write.parquet(os.path.join(root, "land"))
    totals = sw.stream_word_count(spark, os.path.join(root, "land"), os.path.join(root, "ckpt"),
                                  os.path.join(root, "log"))
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, count_tokens(lines, keep_empty=False).collect()))


def test_a_very_frequent_word_is_cut_into_chunks(spark, dirs):
    # Made-up lines: one word repeated past the chunk size, plus a rare one.
    lines = ["hot " * 1000] * 70 + ["cold hot"]
    _land(spark, dirs["land"], lines)
    got = sw.stream_running_count(spark, dirs["land"], dirs["ckpt"], dirs["out"])
    counts = {r["word"]: (r["n"], r["top"], r["distinct"]) for r in
              got.groupBy("word").agg(F.count("*").alias("n"), F.max("running_count").alias("top"),
                                      F.count_distinct("running_count").alias("distinct")).collect()}
    assert 70001 > sw.RUN_CHUNK
    assert counts == {"hot": (70001, 70001, 70001), "cold": (1, 1, 1)}
