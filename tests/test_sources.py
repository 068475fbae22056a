"""Text files and headed CSV files read by the jobs."""

from __future__ import annotations

import os
import tempfile

from stepwise.operators.advertising import row_id_int
from stepwise.sources.csv import AD_SCHEMA, read_headed_csv, scan_ad_csv
from stepwise.sources.text import read_text_files


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_text_files_keep_source_position_and_text(spark):
    root = tempfile.mkdtemp(prefix="text-")
    # Made-up file contents: empty lines, white space, accents and a carriage return.
    files = {
        "books/a b.txt": ["first", "", "  spaced\tout  ", "İstanbul – ünïcode", "last"],
        "news/x+y.txt": ["only line"],
        "deep/er/z.txt": ["carriage\rreturn kept", "", ""],
    }
    for name, lines in files.items():
        _write(os.path.join(root, name), "".join(line + "\n" for line in lines))
    got = read_text_files(spark, root, position=True).collect()
    want = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    assert sorted(map(tuple, got)) == sorted(want)
    plain = read_text_files(spark, root).collect()
    assert sorted(map(tuple, plain)) == sorted((s, v) for s, _, v in want)


def test_positions_survive_files_split_across_tasks(spark):
    root = tempfile.mkdtemp(prefix="split-")
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    _write(os.path.join(root, "big.txt"), "".join(line + "\n" for line in lines))
    _write(os.path.join(root, "small.txt"), "a\nb\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_files(spark, root, position=True)
        assert df.rdd.getNumPartitions() > 4
        got = sorted(map(tuple, df.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = sorted([("big.txt", i + 1, line) for i, line in enumerate(lines)]
                  + [("small.txt", 1, "a"), ("small.txt", 2, "b")])
    assert got == want


def test_csv_by_position_skips_every_header(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    # Made-up advertising rows; the header names differ per file and are ignored.
    _write(os.path.join(root, "a.csv"), 'id,x,y,z,s\n"1",1.5,2,3,4\n 2,1,2,3,4\n3,,2,3,4\n')
    _write(os.path.join(root, "b.csv"), "row,tv,radio,paper,sales\n4,1,2,3,4\n1e3,1,2,3,4\n5,abc,2,3,4\n")
    rows = read_headed_csv(spark, root, AD_SCHEMA).select("row_id", "tv", row_id_int("row_id").alias("id")).collect()
    assert sorted(r["row_id"] for r in rows) == sorted(['"1"', " 2", "3", "4", "1e3", "5"])
    typed = os.path.join(root, "out", "typed")
    rejected = os.path.join(root, "out", "rejected")
    valid = scan_ad_csv(spark, root + "/*.csv", typed, rejected)
    assert sorted(tuple(r) for r in valid.collect()) == [(1, 1.5, 2.0, 3.0, 4.0), (4, 1.0, 2.0, 3.0, 4.0)]
    reasons = sorted((r["row_id"], r["reason"]) for r in spark.read.parquet(rejected).collect())
    assert reasons == [(" 2", "bad_id"), ("1e3", "bad_id"), ("3", "missing_value"), ("5", "malformed")]
    assert valid.count() + len(reasons) == 6
