"""Hourly word lists over a stream: late and repeated records, batches, restarts; and the table they are kept in."""

from __future__ import annotations

import datetime
import os
import random
import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from stepwise.sinks import changes
from stepwise.streaming import topwords

SCHEMA = "seq long, producer string, sent_at timestamp, received_at timestamp, value string"
START = datetime.datetime(2026, 5, 4, 10)


def _records(n: int) -> list[tuple]:
    """Made-up records over three hours, some late, some delivered again."""
    draw = random.Random(8)
    rows = []
    for seq in range(n):
        received = START + datetime.timedelta(minutes=180 * seq // n)
        sent = draw.choice([None, received, received - datetime.timedelta(minutes=draw.randrange(120))])
        rows.append((seq, "p", sent, received, draw.choice([None, "", " ".join(draw.choices("a B c D e f_1 7".split(), k=5))])))
    return rows + draw.sample(rows, n // 5)


def _expected(rows: list[tuple], k: int) -> list[tuple]:
    counts: dict = {}
    for _, _, sent, received, value in set(rows):
        hour = (sent or received).replace(minute=0)
        counts.setdefault(hour, Counter()).update((value or "").lower().split())
    return sorted((hour, rank, word, n) for hour, words in counts.items()
                  for rank, (word, n) in enumerate(sorted(words.items(), key=lambda w: (-w[1], w[0]))[:k], 1))


def _run(spark, batches: list[list[tuple]], k: int, restart: bool) -> list[tuple]:
    root = tempfile.mkdtemp(prefix="top-words-")
    land, checkpoint, table = (os.path.join(root, name) for name in ("land", "ckpt", "table"))
    hours = F.date_format("hour", "yyyy-MM-dd HH").alias("hour")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(land)
        if restart or i == len(batches) - 1:
            found = topwords.stream_top_words(spark, land, checkpoint, table, 1, k)
        else:
            time.sleep(1.1)  # later files get later modification times
    return sorted((datetime.datetime.strptime(hour, "%Y-%m-%d %H"), *rest)
                  for hour, *rest in found.select(hours, "rank", "word", "n").collect())


def test_lists_do_not_depend_on_order_batches_or_restarts(spark):
    rows = _records(120)
    mixed = random.Random(9).sample(rows, len(rows))
    want = _expected(rows, 3)
    assert _run(spark, [rows], 3, restart=False) == want
    assert _run(spark, [mixed[:20], mixed[20:90], mixed[90:]], 3, restart=False) == want
    assert _run(spark, [mixed[50:], mixed[:50]], 3, restart=True) == want


def test_only_changed_lists_are_written(spark):
    table = tempfile.mkdtemp(prefix="lists-") + "/t"
    counts = "hour timestamp, word string, n long"
    later = START + datetime.timedelta(hours=1)
    topwords.merge_lists(spark.createDataFrame([(START, "a", 5), (START, "b", 4), (later, "a", 1)], counts), 0, table, 2)
    topwords.merge_lists(spark.createDataFrame([(START, "c", 3), (later, "b", 1)], counts), 1, table, 2)
    assert spark.read.parquet(f"{table}/changes/batch=1").count() == 1
    assert [tuple(r)[1:] for r in topwords.read_top_words(spark, table).orderBy("hour", "rank").collect()] == [
        (1, "a", 5), (2, "b", 4), (1, "a", 1), (2, "b", 1)]


def test_changes_add_up_over_snapshots_and_replays(spark):
    table = tempfile.mkdtemp(prefix="changes-") + "/t"
    assert changes.read_latest(spark, table, ["word"]) is None
    want = {}
    for batch in range(7):
        new = {f"w{(batch * k) % 5}": batch * 10 + k for k in range(3)}
        want |= new
        rows = spark.createDataFrame(list(new.items()), "word string, n long")
        for _ in range(2):  # the second time as after a failure
            changes.append_changes(rows, batch, table, ["word"], snapshot_every=3)
        assert dict(changes.read_latest(spark, table, ["word"]).collect()) == want
        assert spark.read.parquet(f"{table}/changes/batch={batch}").count() == len(new)
    assert changes.committed(spark, table) == (6, 5)
