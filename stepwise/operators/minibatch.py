"""Mini-batch gradient descent: every step reads one batch of the rows.

The rows are written once, one folder per batch, so a step opens only its own batch's
files. Ten batches make ten steps in the time that full-batch descent takes for one.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.functions import losses
from stepwise.functions.vectors import sparse_reason
from stepwise.operators.train import FitSpec, LinearModel, TrainingError, descend, sparse_passes


class BatchCycle:
    """Takes the batches in turn: each evaluation is over the next one's rows only."""

    def __init__(self, batches: Sequence, dim: int):
        self.batches, self.dim, self.turn = batches, dim, 0

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]):
        batch = self.batches[self.turn % len(self.batches)]
        self.turn += 1
        if batch is None:  # no rows, no gradient
            return [(None, np.zeros(self.dim), 0.0) for _ in models]
        return batch.evaluate(models, need_loss)

    def release(self) -> None:
        for batch in self.batches:
            if batch is not None:
                batch.release()


def fit_minibatch(examples: DataFrame, spec: FitSpec, store: str, *, dim: int, batches: int, key: str = "example_id",
                  loss: losses.Loss = losses.SQUARED) -> LinearModel:
    """Fit a linear model on sparse examples, one batch per step; the rows go to the new folder ``store``.

    A row's batch is its key modulo ``batches``, so copies share one, and neither the order
    nor the partitioning of the rows matters. Step ``t`` takes batch ``(t - 1) % batches``
    and divides by its rows. A batch without rows has no gradient, but its step counts. Rows that
    fail the sparse checks, or have no key, are left out.
    """
    if spec.threshold is not None or spec.trace:
        raise ValueError("losses of different batches can't be compared; give a number of steps")
    reason = sparse_reason("label", "indices", "values", "size")
    usable = examples.where(reason.isNull() & (F.col("size") == dim) & F.col(key).isNotNull()).select(
        F.col("label").cast("double").alias("y"), "indices", F.col("values").cast("array<double>").alias("values"),
        F.lit(True).alias("ok"), F.pmod(F.col(key), F.lit(batches)).cast("int").alias("batch"))
    cores = usable.sparkSession.sparkContext.defaultParallelism
    if usable.rdd.getNumPartitions() < cores:  # otherwise every step would have fewer tasks than cores
        usable = usable.repartition(cores)
    usable.write.partitionBy("batch").parquet(store)
    saved = usable.sparkSession.read.schema(usable.schema).parquet(store)
    sizes = dict(saved.groupBy("batch").count().collect())
    if not sizes:
        raise TrainingError("no usable training rows")
    cycle = BatchCycle([sparse_passes(saved.where(F.col("batch") == i).drop("batch"), sizes[i], dim, loss) if i in sizes else None
                        for i in range(batches)], dim)
    try:
        [(model, _)] = descend(cycle, [spec])
    finally:
        cycle.release()
    return model
