"""Table writers.

Every write goes through Spark's file committer, so a failed or retried task leaves
no partial files in the target, and a folder written for one batch id is replaced
whole when that batch is written again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, *, mode: str = "overwrite",
                partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def batch_folder(root: str, batch_id: int, name: str = "batch_id") -> str:
    return f"{root.rstrip('/')}/{name}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, name: str = "batch_id") -> str:
    """Replace the folder of one batch id: a replayed batch leaves exactly one copy."""
    return write_table(df, batch_folder(root, batch_id, name))


def write_record(spark: SparkSession, text: str, folder: str, name: str) -> None:
    """Write one short text file ``folder/name`` without a Spark job.

    The file is written under a name that Spark's readers pass over and then renamed, so
    readers see all of it or nothing. An existing file is an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    part, target = path(folder, f"_{name}-{uuid.uuid4().hex}"), path(folder, name)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target):
        raise FileExistsError(f"{folder}/{name}")
    out = files.create(part)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
    if not files.rename(part, target):
        raise OSError(f"{folder}/{name} could not be written")


def record_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the records written to ``folder`` (see :func:`write_record`), none if it does not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(path)] if files.exists(path) else []
    return [name for name in names if not name.startswith(("_", "."))]
