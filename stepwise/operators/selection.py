"""Choose the L1 penalty of a wide sparse model by cross-validation.

For every penalty there is one model per fold, trained on the rows outside it, and one
trained on all rows. All of them step together: a pass over the rows works out every
model's predictions and gradients as products of small matrices, and each model leaves
out the rows of its fold. When the losses on the left-out rows have decided, the chosen
penalty's model on all rows is already there.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.functions.vectors import sparse_reason
from stepwise.operators.train import MERGE_TASKS, FitSpec, LinearModel, TrainingError, descend

#: Rows whose predictions are held at once.
ROWS_AT_ONCE = 1000
ALL_ROWS = -1


def _pass(weights: np.ndarray, folds: np.ndarray, left_out: bool):
    """Per task: summed gradients by position (the last is the intercept), and summed losses.

    ``weights`` has one column per model. Model ``k`` sees the rows outside fold
    ``folds[k]``, or with ``left_out`` only those inside it.
    """
    import pyarrow as pa

    def add(rows: pa.RecordBatch, total: np.ndarray) -> None:
        sizes = np.diff(rows["indices"].offsets.to_numpy())
        at, values = (rows[name].flatten().to_numpy(zero_copy_only=False) for name in ("indices", "values"))
        predicted = np.tile(weights[-1], (len(rows), 1))
        filled = np.flatnonzero(sizes)
        if len(at):
            starts = np.concatenate(([0], np.cumsum(sizes[filled])[:-1]))
            predicted[filled] += np.add.reduceat(values[:, None] * weights[at], starts)
        apart = predicted - rows["y"].to_numpy(zero_copy_only=False)[:, None]
        inside = rows["fold"].to_numpy(zero_copy_only=False)[:, None] == folds
        apart[inside != left_out] = 0
        total[-1] += 0.5 * (apart * apart).sum(axis=0)
        total[-2] += apart.sum(axis=0)
        if len(at) and not left_out:
            order = np.argsort(at, kind="stable")
            positions, first = np.unique(at[order], return_index=True)
            slopes = values[:, None] * np.repeat(apart, sizes, axis=0)
            total[positions] += np.add.reduceat(slopes[order], first)

    def run(batches):
        total = np.zeros((len(weights) + 1, len(folds)))
        with np.errstate(all="ignore"):
            for batch in batches:
                for i in range(0, len(batch), ROWS_AT_ONCE):
                    add(batch.slice(i, ROWS_AT_ONCE), total)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["s"])

    return run


def _sum(batches):
    import pyarrow as pa

    parts = [np.frombuffer(s, dtype=np.float64) for batch in batches for s in batch["s"].to_pylist()]
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array([np.sum(parts, axis=0).tobytes()], pa.binary())], ["s"])


@dataclass
class FoldEvaluator:
    """Loss and gradient of many models, each over the rows outside its own fold."""

    data: DataFrame  # y, fold, indices, values
    dim: int
    folds: np.ndarray
    sizes: np.ndarray  # rows that each model sees

    def _totals(self, models: Sequence[LinearModel], left_out: bool) -> np.ndarray:
        weights = np.array([np.append(m.weights, m.intercept) for m in models]).T.copy()
        shared = self.data.sparkSession.sparkContext.broadcast(weights)
        folds = self.folds
        parts = self.data.mapInArrow(lambda batches: _pass(shared.value, folds, left_out)(batches), "s binary")
        # Few tasks add up what many found; the driver adds up what these return.
        found = parts.repartition(MERGE_TASKS).mapInArrow(_sum, "s binary").collect()
        shared.destroy()
        return np.sum([np.frombuffer(row["s"], dtype=np.float64) for row in found], axis=0).reshape(self.dim + 2, -1)

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]):
        total = self._totals(models, left_out=False) / self.sizes
        return [(total[-1, k], total[:-2, k], total[-2, k]) for k in range(len(models))]

    def losses_left_out(self, models: Sequence[LinearModel]) -> np.ndarray:
        """Summed loss of each model over the rows of its own fold."""
        return self._totals(models, left_out=True)[-1]


def select_penalty(examples: DataFrame, penalties: Sequence[float], spec: FitSpec, *, dim: int, folds: int = 5,
                   key: str = "example_id") -> tuple[list[tuple[float, float, bool]], LinearModel]:
    """``(penalty, loss, chosen)`` for every penalty, and the chosen one's model trained on all rows.

    A row's fold is its key modulo ``folds``, so copies share one. The loss is the mean
    over all usable rows, each scored by the model that did not see it; of equal losses
    the largest penalty wins. Folds without rows train on all of them and score none.
    """
    if spec.threshold is not None:
        raise ValueError("models that share their passes take the same number of steps")
    reason = sparse_reason("label", "indices", "values", "size")
    usable = examples.where(reason.isNull() & (F.col("size") == dim)).select(
        F.col("label").cast("double").alias("y"), F.pmod(F.col(key), F.lit(folds)).cast("int").alias("fold"),
        "indices", F.col("values").cast("array<double>").alias("values"))
    data = usable.repartition(usable.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = dict(data.groupBy("fold").count().collect())
        rows = sum(sizes.values())
        if not rows:
            raise TrainingError("no usable training rows")
        runs = [(penalty, fold) for penalty in penalties for fold in (ALL_ROWS, *range(folds))]
        seen = np.array([max(1, rows - sizes.get(fold, 0)) for _, fold in runs])
        evaluator = FoldEvaluator(data, dim, np.array([fold for _, fold in runs]), seen)
        models = [model for model, _ in descend(evaluator, [replace(spec, penalty="l1", reg=penalty) for penalty, _ in runs])]
        apart = evaluator.losses_left_out(models).reshape(len(penalties), -1)
    finally:
        data.unpersist()
    losses = apart[:, 1:].sum(axis=1) / rows
    best = min(range(len(penalties)), key=lambda i: (np.isnan(losses[i]), losses[i], -penalties[i]))
    return ([(float(p), float(loss), i == best) for i, (p, loss) in enumerate(zip(penalties, losses))],
            models[best * (folds + 1)])
