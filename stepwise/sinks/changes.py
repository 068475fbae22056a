"""A keyed table kept by appending what changed.

Every micro-batch of a stream adds only the rows whose values changed. The current table
is each key's latest row. Now and then all current rows are written as a snapshot, so
readers never go through more than ``SNAPSHOT_EVERY`` batches. Layout::

    changes/batch=N     the rows that batch N changed
    snapshots/batch=N   every key's latest row up to batch N
    commits/N-S         an empty record: batch N is complete, and S is the latest snapshot

Readers follow the last commit and never see half a batch. A batch that is replayed
after a failure replaces its own rows, or is passed over if it was complete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.sinks.tables import record_names, write_record, write_table

SNAPSHOT_EVERY = 50
BATCH = "_batch"


def committed(spark: SparkSession, table_dir: str) -> tuple[int, int]:
    """The last complete batch and the latest snapshot; -1 where there is none."""
    names = record_names(spark, f"{table_dir}/commits")
    return max((tuple(map(int, name.split("_"))) for name in names), default=(-1, -1))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [name for name in rows.columns if name not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{name}").alias(name) for name in values])


def _rows(spark: SparkSession, table_dir: str, batch: int, snapshot: int) -> DataFrame:
    paths = [f"{table_dir}/snapshots/batch={snapshot}"] if snapshot >= 0 else []
    return spark.read.parquet(*paths, *[f"{table_dir}/changes/batch={i}" for i in range(snapshot + 1, batch + 1)])


def read_latest(spark: SparkSession, table_dir: str, keys: Sequence[str]) -> DataFrame | None:
    """Each key's latest row, or None before the first complete batch."""
    batch, snapshot = committed(spark, table_dir)
    return None if batch < 0 else _latest(_rows(spark, table_dir, batch, snapshot), keys).drop(BATCH)


def append_changes(changed: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str],
                   snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Add one micro-batch's changed rows, one per key. Batches are numbered 0, 1, 2, ..."""
    spark = changed.sparkSession
    done, snapshot = committed(spark, table_dir)
    if done >= batch_id:
        return
    if done != batch_id - 1:
        raise ValueError(f"batch {batch_id} can't follow batch {done}")
    write_table(changed.withColumn(BATCH, F.lit(batch_id).cast("long")), f"{table_dir}/changes/batch={batch_id}")
    if batch_id - snapshot >= snapshot_every:
        write_table(_latest(_rows(spark, table_dir, batch_id, snapshot), keys), f"{table_dir}/snapshots/batch={batch_id}")
        snapshot = batch_id
    write_record(spark, "", f"{table_dir}/commits", f"{batch_id}_{snapshot}")
