"""Intermediate tables in the shared folder, so lost executors don't repeat long lineages."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from stepwise.session import work_path


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps start from the files, whose size Spark knows."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(columns: Collection[str], name: str) -> str:
    """``name``, lengthened until no column is called that, in whatever case."""
    taken = {column.lower() for column in columns}
    while name.lower() in taken:
        name += "_"
    return name
