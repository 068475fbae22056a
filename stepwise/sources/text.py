"""Folders of text files as tables of lines.

Lines are split on line feeds only, so a carriage return inside a line is kept as
text. ``source`` is the file's path relative to the folder. With ``position`` each
line also gets its 1-based number in its file, computed without shuffling the lines:

1. every line carries its file, the start offset of the file split it was read from,
   and ``monotonically_increasing_id``, which numbers the rows of a task
   consecutively, and a split's lines are read in order by one task;
2. a small table of per-split first ids and line counts (one row per split, not per
   line) gives each split's offset within its file by a running sum;
3. that table is written to the shared folder and joined back on ``(file, split)``.
   Spark then knows its size before it plans the join: below the broadcast threshold
   the lines stay where they are read, above it the join shuffles.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepwise.session import work_path
from stepwise.sinks.tables import write_table

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path)


def _folder_prefix(folder: str) -> str:
    if re.match(_SCHEME, folder) is None:
        folder = os.path.abspath(folder)
    return _strip_scheme(folder).rstrip("/")


def read_text_files(spark: SparkSession, folder: str, *, position: bool = False) -> DataFrame:
    """``source, value`` (and ``position`` when asked), one row per line of every file."""
    raw = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
           .option("encoding", "UTF-8").text(folder))
    # File paths arrive URI-encoded; '+' is literal in a URI path, so protect it.
    decoded = F.regexp_replace(
        F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B")), _SCHEME, "")
    prefix = _folder_prefix(folder) + "/"
    source = F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)) \
        .otherwise(decoded)
    if not position:
        return raw.select(source.alias("source"), "value")
    lines = raw.select(source.alias("source"), F.col("_metadata.file_block_start").alias("block"),
                       F.monotonically_increasing_id().alias("rid"), "value")
    splits = (lines.groupBy("source", "block")
              .agg(F.min("rid").alias("first_rid"), F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("source", "block", "first_rid",
                            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    offsets = spark.read.schema(offsets.schema).parquet(write_table(offsets, work_path(spark, "text_splits")))
    return (lines.join(offsets, ["source", "block"])
            .select("source",
                    (F.col("rid") - F.col("first_rid") + F.col("before") + 1).alias("position"),
                    "value"))
