"""Consecutive numbers over a whole table in a given order, without one task that sees every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stepwise.llm.storage import saved

_IN_TASK = 33  # bits of a generated id that hold a row's place in its task


def numbered(rows: DataFrame, order: list[Column], name: str = "number") -> DataFrame:
    """``rows`` with their place (1, 2, ...) in ``order`` as column ``name``.

    Tasks sort ranges of the order and number their own rows. The table is written once;
    adding the sizes of the ranges before it, one figure per task, gives each row its place.
    """
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn(name, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(name, _IN_TASK)
    sizes = placed.groupBy(task.alias("_task")).count()
    before = sizes.select("_task", (F.sum("count").over(Window.orderBy("_task")) - F.col("count")).alias("_before"))
    place = F.col(name).bitwiseAND(F.lit((1 << _IN_TASK) - 1)) + F.col("_before") + 1
    return placed.join(F.broadcast(before), task == F.col("_task")).withColumn(name, place).select(*placed.columns)
