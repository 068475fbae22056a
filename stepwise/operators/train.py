"""Full-batch gradient descent for linear models, as Spark aggregations.

Every step reads every training row; nothing is sampled. The work that grows with
the rows is always a Spark aggregation, and the driver holds only models and the
aggregates' results, whose size depends on the feature count, never on the rows.

Three ways to get the loss and gradient at a model:

``MomentEvaluator``
    For squared loss on dense features. One aggregation computes the row count, the
    means and the covariances of ``(x, y)``; gradient and loss at any ``(w, b)`` are
    then small matrix products, so any number of steps, and any number of runs,
    cost a single scan.
``DensePassEvaluator``
    For any loss given as column functions. Each call is one aggregation over the
    persisted rows with the models' weights as literals; loss and gradient at the
    same model come from the same pass, so a run with a stopping threshold reads the
    data ``k + 1`` times for ``k`` steps.
``SparsePassEvaluator``
    For sparse vectors. Each pass is a few array operations per Arrow batch of rows, and
    every task sends one sum per position and model, so popular positions do not skew it.
    Losses known only as column functions use an aggregation of ``(position, derivative *
    value)`` pairs instead.

Several runs share each pass: one aggregation evaluates every active run's model.

Stopping rule with a threshold ``h``: after step ``t`` with ``prev`` the mean loss
before it and ``cur`` after it, stop when ``prev <= 0``, ``|prev - cur| / prev < h``,
the ratio is NaN, or ``t`` reaches the budget. A rising loss continues. The result
is the model after the last step taken; at least one step is taken.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.functions import losses as L
from stepwise.functions.schedules import Schedule, step_rate
from stepwise.functions.updates import Rule, apply_rule, resolve
from stepwise.functions.vectors import UNROLL_LIMIT, column_dot, dense_reason, sparse_reason
from stepwise.session import work_path

log = logging.getLogger(__name__)

# Widest dense vector trained with the moment pass: it needs (d+1)(d+2)/2 sums.
MOMENT_LIMIT = 32


class TrainingError(ValueError):
    """Raised for unusable training input, such as no usable rows."""


@dataclass
class LinearModel:
    weights: np.ndarray
    intercept: float
    steps: int = 0

    @staticmethod
    def zeros(dim: int) -> LinearModel:
        return LinearModel(np.zeros(dim), 0.0, 0)

    @staticmethod
    def of(weights: Sequence[float], intercept: float | None, steps: int = 0) -> LinearModel:
        """A model; a null intercept (allowed for scoring only) stays ``None``."""
        return LinearModel(np.asarray(weights, dtype=np.float64),
                           None if intercept is None else float(intercept), steps)

    @property
    def dim(self) -> int:
        return int(self.weights.shape[0])

    def coefficients(self) -> list[tuple[int, float]]:
        """``(coef, value)`` pairs: weights 0..d-1, then -1 for the intercept."""
        out = [(j, float(v) + 0.0) for j, v in enumerate(self.weights)]
        out.append((-1, float(self.intercept) + 0.0))
        return out


@dataclass(frozen=True)
class FitSpec:
    """One training run.

    ``steps`` is the last step number; the run takes steps ``first_step..steps``.
    ``first_step`` other than 1 resumes an interrupted run (its rate continues),
    whereas ``initial`` alone is a warm start whose step counter restarts at 1.
    """

    steps: int
    rate: float
    penalty: str | Rule = "none"
    reg: float = 0.0
    schedule: Schedule = "inv_sqrt"
    decay: float | None = None
    threshold: float | None = None
    initial: LinearModel | None = None
    first_step: int = 1
    prev_loss: float | None = None
    trace: bool = False

    def __post_init__(self):
        if self.steps < 1:
            raise ValueError("a fit needs at least one step")
        if not self.rate > 0:
            raise ValueError("the base rate must be positive")
        if self.reg < 0:
            raise ValueError("the regularisation constant must not be negative")
        resolve(self.penalty)


@dataclass
class FitResult:
    models: list[LinearModel]
    rows: int
    dropped: int
    traces: list[list[float]] = field(default_factory=list)

    @property
    def model(self) -> LinearModel:
        return self.models[0]


def should_stop(prev: float, cur: float, threshold: float) -> bool:
    if not prev > 0:
        return True
    with np.errstate(all="ignore"):
        ratio = abs((prev - cur) / prev)
    return math.isnan(ratio) or ratio < threshold


# ---------------------------------------------------------------------------
# Evaluators
# ---------------------------------------------------------------------------

Evaluation = tuple[float | None, np.ndarray, float]


class MomentEvaluator:
    """Loss and gradient of the squared loss from one pass of central moments.

    Holds the row count, the means of ``x`` and ``y``, the population covariances
    ``C = cov(x, x)``, ``c = cov(x, y)`` and ``v = var(y)``. With ``m = w.xbar + b - ybar``
    (the mean residual) the gradient is ``g = C w - c + xbar * m``, ``g_b = m``, and the
    mean loss is ``(w^T C w - 2 w^T c + v) / 2 + m^2 / 2``. Central moments keep the
    loss accurate when the fit is close to exact, where raw second moments would
    cancel and turn the stopping test into noise.
    """

    # Above this the moment form of the loss may overflow at another step than the
    # row-by-row mean does; such losses are recomputed from the rows when available.
    OVERFLOW_GUARD = 1e290

    def __init__(self, n: int, xbar: np.ndarray, ybar: float, cxx: np.ndarray, cxy: np.ndarray,
                 vy: float, rows: DataFrame | None = None):
        self.rows = int(n)
        self.dim = int(xbar.shape[0])
        self.xbar, self.ybar, self.cxx, self.cxy, self.vy = xbar, float(ybar), cxx, cxy, float(vy)
        self.source = rows

    def _direct_loss(self, model: LinearModel) -> float:
        """Mean 1/2 r^2 summed row by row (``y, f`` rows), for losses near overflow."""
        from stepwise.functions.vectors import dense_dot
        r = dense_dot("f", model.weights) + F.lit(float(model.intercept)) - F.col("y")
        return float(self.source.agg(F.avg(F.lit(0.5) * r * r)).first()[0])

    @staticmethod
    def moment_aggregates(xs: Sequence[Column], y: Column) -> list[Column]:
        """Aggregates over rows where ``y`` is not null: count, means and covariances.

        Spark merges ``covar_pop`` and ``var_pop`` partial states with the stable
        pairwise update, so they are accurate whatever the partitioning.
        """
        d = len(xs)
        aggs = [F.count(y).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
        aggs += [F.avg(xs[i]).alias(f"mx{i}") for i in range(d)]
        aggs += [F.covar_pop(xs[i], y).alias(f"cxy{i}") for i in range(d)]
        aggs += [F.covar_pop(xs[i], xs[j]).alias(f"cxx{i}_{j}") for i in range(d) for j in range(i, d)]
        return aggs

    @classmethod
    def from_sums(cls, row, dim: int) -> MomentEvaluator:
        n = int(row["n"] or 0)
        if n == 0:
            raise TrainingError("no usable training rows")
        cxx = np.empty((dim, dim))
        for i in range(dim):
            for j in range(i, dim):
                cxx[i, j] = cxx[j, i] = row[f"cxx{i}_{j}"]
        xbar = np.array([row[f"mx{i}"] for i in range(dim)], dtype=np.float64)
        cxy = np.array([row[f"cxy{i}"] for i in range(dim)], dtype=np.float64)
        return cls(n, xbar, row["my"], cxx, cxy, row["vy"])

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]) -> list[Evaluation]:
        out = []
        with np.errstate(all="ignore"):
            for m, want in zip(models, need_loss, strict=True):
                w = m.weights
                mean_r = float(w @ self.xbar) + m.intercept - self.ybar
                cw = self.cxx @ w
                grad = cw - self.cxy + self.xbar * mean_r
                loss = None
                if want:
                    loss = float(0.5 * (w @ cw - 2.0 * (w @ self.cxy) + self.vy) + 0.5 * mean_r * mean_r)
                    if self.source is not None and not abs(loss) < self.OVERFLOW_GUARD:
                        loss = self._direct_loss(m)
                out.append((loss, grad, mean_r))
        return out

    def release(self) -> None:
        pass


def _weights_text(model: LinearModel) -> str:
    """Weights then intercept as one string: a single query parameter per model."""
    return ",".join(repr(float(v)) for v in [*model.weights, model.intercept])


def _weights_sql(k: int) -> str:
    return f"CAST(split(:w{k}, ',') AS ARRAY<DOUBLE>)"


class _View:
    """Usable rows of a persisted table, registered under a unique temporary view name."""

    def __init__(self, df: DataFrame, persisted: DataFrame):
        self.df, self.persisted = df, persisted
        self.name = f"stepwise_pass_{uuid.uuid4().hex}"
        df.createOrReplaceTempView(self.name)

    def sql(self, text: str, models: Sequence[LinearModel]) -> DataFrame:
        args = {f"w{k}": _weights_text(m) for k, m in enumerate(models)}
        return self.df.sparkSession.sql(text.format(view=self.name), args=args)

    def release(self) -> None:
        self.df.sparkSession.catalog.dropTempView(self.name)
        self.persisted.unpersist()


class DensePassEvaluator:
    """One aggregation per evaluation over persisted rows ``y, x0..x{d-1}``.

    A loss with SQL templates is evaluated by one parameterised SQL statement, the
    models' weights bound as parameters; other losses build the same plan from
    their column functions.
    """

    def __init__(self, flat: DataFrame, rows: int, dim: int, loss: L.Loss):
        self.view, self.rows, self.dim, self.loss = _View(flat.where("ok"), flat), rows, dim, loss
        self.xs = [F.col(f"x{j}") for j in range(dim)]

    def _sql(self, k_models: int, need_loss: Sequence[bool]) -> str:
        d = self.dim
        inner, outer = [], []
        for k in range(k_models):
            w = _weights_sql(k)
            p = " + ".join([f"x{j} * {w}[{j}]" for j in range(d)] + [f"{w}[{d}]"])
            inner.append(f"{p} AS p{k}")
        mid = [f"x{j}" for j in range(d)]
        for k, want in enumerate(need_loss):
            mid.append(self.loss.derivative_sql.format(p=f"p{k}", y="y") + f" AS d{k}")
            outer += [f"sum(d{k} * x{j}) AS g{k}_{j}" for j in range(d)]
            outer.append(f"sum(d{k}) AS gb{k}")
            if want:
                mid.append(self.loss.value_sql.format(p=f"p{k}", y="y") + f" AS l{k}")
                outer.append(f"sum(l{k}) AS loss{k}")
        xs = ", ".join(f"x{j}" for j in range(d))
        return (f"SELECT {', '.join(outer)} FROM (SELECT {', '.join(mid)} FROM "
                f"(SELECT {xs}, y, {', '.join(inner)} FROM {{view}}))")

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]) -> list[Evaluation]:
        if self.loss.value_sql and self.loss.derivative_sql:
            row = self.view.sql(self._sql(len(models), need_loss), models).first()
        else:
            y = F.col("y")
            cols, aggs = [], []
            for k, (m, want) in enumerate(zip(models, need_loss, strict=True)):
                p = column_dot(self.xs, m.weights) + F.lit(float(m.intercept))
                cols.append(self.loss.derivative(p, y).alias(f"d{k}"))
                aggs += [F.sum(F.col(f"d{k}") * x).alias(f"g{k}_{j}") for j, x in enumerate(self.xs)]
                aggs.append(F.sum(f"d{k}").alias(f"gb{k}"))
                if want:
                    cols.append(self.loss.value(p, y).alias(f"l{k}"))
                    aggs.append(F.sum(f"l{k}").alias(f"loss{k}"))
            row = self.view.df.select(*self.xs, *cols).agg(*aggs).first()
        out = []
        for k, want in enumerate(need_loss):
            g = np.array([row[f"g{k}_{j}"] for j in range(self.dim)], dtype=np.float64) / self.rows
            gb = float(row[f"gb{k}"]) / self.rows
            loss = float(row[f"loss{k}"]) / self.rows if want else None
            out.append((loss, g, gb))
        return out

    def release(self) -> None:
        self.view.release()


def _batch_sums(weights: np.ndarray, slope_and_loss: L.ArrayFn):
    """Per task and model (a row of ``weights``, the intercept last): the summed gradient and loss."""
    import pyarrow as pa

    dim = weights.shape[1] - 1

    def run(batches):
        total = np.zeros((len(weights), dim + 2))
        with np.errstate(all="ignore"):
            for batch in batches:
                y = batch["y"].to_numpy(zero_copy_only=False)
                sizes = np.diff(batch["indices"].offsets.to_numpy())
                at, vals = (batch[name].flatten().to_numpy(zero_copy_only=False) for name in ("indices", "values"))
                filled = np.flatnonzero(sizes)
                starts = np.cumsum(sizes[filled]) - sizes[filled]
                for w, sums in zip(weights, total):
                    p = np.full(len(y), w[-1])
                    if len(at):
                        p[filled] += np.add.reduceat(w[at] * vals, starts)
                    slope, loss = slope_and_loss(p, y)
                    if len(at):
                        sums[:dim] += np.bincount(at, vals * np.repeat(slope, sizes), dim)
                    sums[dim] += slope.sum()
                    sums[dim + 1] += loss.sum()
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["s"])

    return run


def _add_sums(batches):
    import pyarrow as pa

    total = None
    for batch in batches:
        for s in batch["s"]:
            part = np.frombuffer(s.as_buffer(), np.float64)
            total = part.copy() if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["s"])


class SparsePassEvaluator:
    """One pass per evaluation over ``y, indices, values`` rows.

    A loss with an array form is summed batch by batch inside the tasks. For a loss
    without an array form, the prediction of every row is a dot product with the bound
    weight array. The loss's derivative there gives ``(model, position, contribution)``
    triples, which are summed per ``(model, position)`` with one more for the intercept and
    one for the loss. Neither plan grows with the width.
    """

    INTERCEPT, LOSS = -1, -2

    def __init__(self, data: DataFrame, rows: int, dim: int, loss: L.Loss = L.SQUARED):
        self.rows, self.dim, self.loss = rows, dim, loss
        if loss.arrays is None:
            self.view = _View(data.where("ok"), data)
            return
        self.usable = data.where("ok AND y IS NOT NULL").select("y", "indices", "values")
        self.tasks = self.usable.rdd.getNumPartitions()

    def _totals(self, models: Sequence[LinearModel]) -> np.ndarray:
        """``(model, position)`` sums; the last two positions are the intercept's slope and the loss."""
        weights = np.array([np.append(m.weights, m.intercept) for m in models])
        shared = self.usable.sparkSession.sparkContext.broadcast(weights)
        arrays = self.loss.arrays
        sums = self.usable.mapInArrow(lambda batches: _batch_sums(shared.value, arrays)(batches), "s binary")
        if self.tasks > MERGE_TASKS:  # few tasks add up what many found
            sums = sums.repartition(MERGE_TASKS).mapInArrow(_add_sums, "s binary")
        found = [np.frombuffer(row["s"], np.float64) for row in sums.collect()]
        shared.destroy()
        return np.sum(found, axis=0).reshape(len(models), -1) if found else np.zeros((len(models), self.dim + 2))

    def _predictions_sql(self, k_models: int) -> str:
        found = []
        for k in range(k_models):
            w = _weights_sql(k)
            found.append(f"aggregate(zip_with(indices, `values`, (i, v) -> get({w}, i) * v), 0D, "
                         f"(a, b) -> a + b) + get({w}, {self.dim}) AS p{k}")
        return f"SELECT indices, `values`, y, {', '.join(found)} FROM {{view}}"

    def _sums(self, models: Sequence[LinearModel]) -> DataFrame:
        if self.loss.value_sql and self.loss.derivative_sql:
            slopes = [f"{self.loss.derivative_sql.format(p=f'p{k}', y='y')} AS r{k}, "
                      f"{self.loss.value_sql.format(p=f'p{k}', y='y')} AS l{k}" for k in range(len(models))]
            inner = f"SELECT indices, `values`, {', '.join(slopes)} FROM ({self._predictions_sql(len(models))})"
            return self.view.sql(f"SELECT k, j, sum(c) AS c FROM (SELECT inline({self._pieces(len(models))}) "
                                 f"FROM ({inner})) GROUP BY k, j", models)
        y = F.col("y")
        slopes = [c for k in range(len(models)) for c in (
            self.loss.derivative(F.col(f"p{k}"), y).alias(f"r{k}"), self.loss.value(F.col(f"p{k}"), y).alias(f"l{k}"))]
        rows = self.view.sql(self._predictions_sql(len(models)), models).select("indices", "values", *slopes)
        return rows.select(F.expr(f"inline({self._pieces(len(models))})")).groupBy("k", "j").agg(F.sum("c").alias("c"))

    def _pieces(self, k_models: int) -> str:
        pieces = []
        for k in range(k_models):
            pieces.append(f"transform(arrays_zip(indices, `values`), "
                          f"p -> named_struct('k', {k}, 'j', p.indices, 'c', p.`values` * r{k}))")
            pieces.append(f"array(named_struct('k', {k}, 'j', {self.INTERCEPT}, 'c', r{k}), "
                          f"named_struct('k', {k}, 'j', {self.LOSS}, 'c', l{k}))")
        return f"concat({', '.join(pieces)})"

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]) -> list[Evaluation]:
        if self.loss.arrays is not None:
            return [(float(total[-1]) if want else None, total[:-2], float(total[-2]))
                    for total, want in zip(self._totals(models) / self.rows, need_loss, strict=True)]
        sums = self._sums(models).collect()
        grads = [np.zeros(self.dim) for _ in models]
        gbs = [0.0] * len(models)
        losses = [0.0] * len(models)
        for row in sums:
            k, j, c = row["k"], row["j"], row["c"]
            if j == self.INTERCEPT:
                gbs[k] = c
            elif j == self.LOSS:
                losses[k] = c
            else:
                grads[k][j] = c
        return [(losses[k] / self.rows if need_loss[k] else None, grads[k] / self.rows,
                 gbs[k] / self.rows) for k in range(len(models))]

    def release(self) -> None:
        if self.loss.arrays is None:
            self.view.release()


# Widest model whose weights travel inside the plan as one array constant (every
# task receives the plan, so this bounds what each task is sent: 1 MiB of doubles).
LITERAL_WEIGHTS_LIMIT = 1 << 17


class SparseJoinEvaluator:
    """Sparse passes for models too wide to ship inside the plan.

    The weights of the active models become a ``(k, j, w)`` table joined to the
    ``(row, position, value)`` pairs: residuals are summed per row, joined back to
    the pairs and summed per position.

    A position stored in a large share of the rows would bring them all to one task of
    the first join. Positions that hold more than one in ``popular`` of all stored values,
    of which there are fewer than ``popular``, are therefore joined apart: their weights
    are sent to the tasks, and their pairs stay where they are. For the other positions
    Spark picks the join strategy from the tables' sizes at run time.
    """

    def __init__(self, source: DataFrame, rows: int, dim: int, loss: L.Loss = L.SQUARED, popular: int = 10_000):
        self.rows, self.dim, self.source, self.loss = rows, dim, source, loss
        self.data = source.where("ok").withColumn("rid", F.monotonically_increasing_id()).persist(StorageLevel.MEMORY_AND_DISK)
        self.pairs = self.data.select("rid", F.inline(F.arrays_zip(F.col("indices").alias("j"),
                                                                  F.col("values").alias("v"))))
        stored = self.data.agg(F.sum(F.size("indices"))).first()[0] or 0
        counts = self.pairs.groupBy("j").count().where(F.col("count") > stored / popular)
        self.popular = {row["j"] for row in counts.collect()}
        marked = self.data.sparkSession.createDataFrame([(j,) for j in self.popular], "j int")
        self.rare_pairs = self.pairs.join(F.broadcast(marked), "j", "left_anti")

    def _products(self, models: Sequence[LinearModel]) -> DataFrame:
        """``rid, k, p``: each stored value times its weight, where that is not 0."""
        found = [(k, j, float(w)) for k, m in enumerate(models) for j, w in enumerate(m.weights) if w != 0.0]
        popular, rare = (self.data.sparkSession.createDataFrame(
            [row for row in found if (row[1] in self.popular) == side], "k int, j int, w double") for side in (True, False))
        joined = self.pairs.join(F.broadcast(popular), "j").unionByName(self.rare_pairs.join(rare, "j"))
        return joined.select("rid", "k", (F.col("v") * F.col("w")).alias("p"))

    def evaluate(self, models: Sequence[LinearModel], need_loss: Sequence[bool]) -> list[Evaluation]:
        dots = self._products(models).groupBy("rid", "k").agg(F.sum("p").alias("dot"))
        # Every row gets a residual for every active model, also rows whose stored
        # positions all have zero weight or that store nothing.
        intercepts = F.array(*[F.lit(float(m.intercept)) for m in models])
        found = (self.data.select("rid", "y", F.posexplode(intercepts).alias("k", "b"))
                 .join(dots, ["rid", "k"], "left")
                 .select("rid", "k", "y", (F.coalesce("dot", F.lit(0.0)) + F.col("b")).alias("p")))
        resid = found.select("rid", "k", self.loss.derivative(F.col("p"), F.col("y")).alias("r"),
                             self.loss.value(F.col("p"), F.col("y")).alias("l"))
        grads = (self.pairs.join(resid, "rid").groupBy("k", "j").agg(F.sum(F.col("v") * F.col("r")).alias("c")))
        extra = resid.groupBy("k").agg(F.sum("r").alias("gb"), F.sum("l").alias("loss"))
        out_g = [np.zeros(self.dim) for _ in models]
        for row in grads.collect():
            out_g[row["k"]][row["j"]] = row["c"]
        totals = {row["k"]: row for row in extra.collect()}
        return [(totals[k]["loss"] / self.rows if need_loss[k] else None, out_g[k] / self.rows,
                 totals[k]["gb"] / self.rows) for k in range(len(models))]

    def release(self) -> None:
        self.data.unpersist()
        self.source.unpersist()


# ---------------------------------------------------------------------------
# Building evaluators from tables
# ---------------------------------------------------------------------------

# Widest vector whose moments are summed as separate JVM aggregates; wider vectors
# use one BLAS product per Arrow batch instead of (d+1)(d+2)/2 column sums.
JVM_MOMENT_LIMIT = 6
# Tasks that merge the per-task statistics of wider vectors.
MERGE_TASKS = 16


def _moments(base: DataFrame, dim: int) -> tuple[MomentEvaluator, int]:
    """One pass over ``y, f, reason`` rows: moments of the usable rows, count of the rest."""
    ok = F.col("reason").isNull()
    if dim <= JVM_MOMENT_LIMIT:
        flat = base.select(F.when(ok, F.col("y")).alias("y"), ok.alias("ok"),
                           *[F.when(ok, F.get("f", j).cast("double")).alias(f"x{j}") for j in range(dim)])
        aggs = MomentEvaluator.moment_aggregates([F.col(f"x{j}") for j in range(dim)], F.col("y"))
        row = flat.agg(*aggs, F.count(F.when(~F.col("ok"), F.lit(1))).alias("dropped")).first()
        ev = MomentEvaluator.from_sums(row, dim)
        ev.source = base.where(ok).select("y", "f")
        return ev, int(row["dropped"])
    k = dim + 1
    rows = base.select(F.when(ok, F.col("y")).alias("y"),
                       F.when(ok, F.col("f").cast("array<double>")).alias("f"))
    partial = rows.mapInArrow(_batch_moments(dim), "s array<double>")
    # Few tasks merge the statistics of many; the driver merges what these return.
    merged = partial.repartition(MERGE_TASKS).mapInArrow(_merge_moments(k), "s array<double>").collect()
    n, dropped, mean, m2 = merged_moments([np.array(r["s"]) for r in merged], k)
    if n == 0:
        raise TrainingError("no usable training rows")
    cov = m2 / n
    return MomentEvaluator(n, mean[:dim], mean[dim], cov[:dim, :dim], cov[:dim, dim], cov[dim, dim],
                           rows=base.where(ok).select("y", "f")), dropped


def merged_moments(parts: Sequence[np.ndarray], k: int) -> tuple[int, int, np.ndarray, np.ndarray]:
    """Row count, left-out count, means and centred products of several parts together.

    The pairwise update works on differences of means, so means that are large against
    the spread cost no precision.
    """
    n, dropped, mean, m2 = 0, 0, np.zeros(k), np.zeros((k, k))
    for part in parts:
        nb, db, mb, m2b = int(part[-2]), int(part[-1]), part[k * k:k * k + k], part[:k * k].reshape(k, k)
        dropped += db
        if nb:
            delta = mb - mean
            m2 = m2 + m2b + np.outer(delta, delta) * (n * nb / (n + nb))
            mean = mean + delta * (nb / (n + nb))
            n += nb
    return n, dropped, mean, m2


def _merge_moments(k: int):
    import pyarrow as pa

    def run(batches):
        parts = [np.array(s) for batch in batches for s in batch.column("s").to_pylist()]
        n, dropped, mean, m2 = merged_moments(parts, k)
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([m2.ravel(), mean, [n, dropped]]).tolist()])], ["s"])

    return run


def _batch_moments(dim: int):
    """Per-task central moments of ``v = (x, y)``: centred products, means, the row count
    and the left-out count."""
    import pyarrow as pa
    import pyarrow.compute as pc

    k = dim + 1
    schema = pa.schema([("s", pa.list_(pa.float64()))])

    def run(batches):
        n, mean, m2, dropped = 0, np.zeros(k), np.zeros((k, k)), 0
        for batch in batches:
            if len(batch) == 0:
                continue
            keep = pc.is_valid(batch.column("y"))
            dropped += len(batch) - pc.sum(keep).as_py()
            batch = batch.filter(keep)
            nb = len(batch)
            if nb == 0:
                continue
            y = batch.column("y").to_numpy(zero_copy_only=False)
            x = batch.column("f").flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            v = np.hstack([x, y[:, None]])
            mb = v.mean(axis=0)
            cb = v - mb
            m2b = cb.T @ cb
            delta = mb - mean
            total = n + nb
            m2 = m2 + m2b + np.outer(delta, delta) * (n * nb / total)
            mean = mean + delta * (nb / total)
            n = total
        out = np.concatenate([m2.ravel(), mean, [n, dropped]])
        yield pa.RecordBatch.from_pylist([{"s": out.tolist()}], schema=schema)

    return run


def _spread(df: DataFrame) -> DataFrame:
    # Spread the rows over the cluster before persisting: source files may hold one
    # row group each, which would otherwise leave every pass to a single task.
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def _persisted(df: DataFrame) -> DataFrame:
    return _spread(df).persist(StorageLevel.MEMORY_AND_DISK)


def _counted(data: DataFrame) -> tuple[int, int]:
    try:
        counts = data.groupBy("ok").count().collect()
    except Exception:
        data.unpersist()
        raise
    rows = sum(r["count"] for r in counts if r["ok"])
    dropped = sum(r["count"] for r in counts if not r["ok"])
    if rows == 0:
        data.unpersist()
        raise TrainingError("no usable training rows")
    return rows, dropped


def dense_evaluator(examples: DataFrame, dim: int, *, label: str = "label", features: str = "features",
                    loss: L.Loss = L.SQUARED, method: str = "auto", check: bool = True):
    """Returns ``(evaluator, dropped)`` for dense examples.

    With ``check`` rows failing ``dense_reason`` are left out and counted.
    """
    if method == "moments" and loss is not L.SQUARED:
        raise ValueError("the moment pass needs the squared loss")
    use_moments = method == "moments" or (method == "auto" and loss is L.SQUARED and dim <= MOMENT_LIMIT)
    reason = dense_reason(label, features, dim) if check else F.lit(None).cast("string")
    base = examples.select(F.col(label).cast("double").alias("y"),
                           F.col(features).alias("f"), reason.alias("reason"))
    if use_moments:
        return _moments(base, dim)
    ok = F.col("reason").isNull()
    if dim > UNROLL_LIMIT:
        # Wide vectors: positions and values, so plans do not grow with the width.
        as_sparse = base.select("y", F.sequence(F.lit(0), F.lit(dim - 1)).alias("indices"),
                                F.col("f").cast("array<double>").alias("values"), ok.alias("ok"))
        return _kept_passes(as_sparse, dim, loss)
    flat = _persisted(base.select("y", ok.alias("ok"),
                                  *[F.get("f", j).cast("double").alias(f"x{j}") for j in range(dim)]))
    rows, dropped = _counted(flat)
    return DensePassEvaluator(flat, rows, dim, loss), dropped


def sparse_evaluator(examples: DataFrame, dim: int, *, label: str = "label", indices: str = "indices",
                     values: str = "values", size: str = "size", loss: L.Loss = L.SQUARED, check: bool = True):
    """Returns ``(evaluator, dropped)`` for sparse examples over ``dim`` positions."""
    reason = sparse_reason(label, indices, values, size) if check else F.lit(None).cast("string")
    reason = F.when(reason.isNull() & (F.col(size) != dim), F.lit("size_mismatch")).otherwise(reason)
    base = examples.select(F.col(label).cast("double").alias("y"), F.col(indices).alias("indices"),
                           F.col(values).cast("array<double>").alias("values"),
                           reason.isNull().alias("ok"))
    return _kept_passes(base, dim, loss)


def _kept_passes(base: DataFrame, dim: int, loss: L.Loss):
    """``(evaluator, dropped)`` for ``y, indices, values, ok`` rows, which are read from their source only once."""
    if dim <= LITERAL_WEIGHTS_LIMIT and loss.arrays is not None:
        # Files are read back a batch at a time, however little memory there is; a cached table that has outgrown it is not.
        path = work_path(base.sparkSession, "sparse_rows")
        # Rows without a prediction, because of a null or a position outside the model, count but add nothing to any sum.
        whole = F.expr(f"size(indices) = size(`values`) AND forall(`values`, v -> v IS NOT NULL) "
                       f"AND forall(indices, i -> i IS NOT NULL AND i >= 0 AND i < {dim})")
        _spread(base).withColumn("y", F.when(whole, F.col("y"))).write.parquet(path)
        data = base.sparkSession.read.schema(base.schema).parquet(path)
    else:
        data = _persisted(base)
    rows, dropped = _counted(data)
    return sparse_passes(data, rows, dim, loss), dropped


def sparse_passes(data: DataFrame, rows: int, dim: int, loss: L.Loss = L.SQUARED):
    """The evaluator for ``y, indices, values, ok`` rows that suits the width."""
    kind = SparseJoinEvaluator if dim > LITERAL_WEIGHTS_LIMIT else SparsePassEvaluator
    return kind(data, rows, dim, loss)


# ---------------------------------------------------------------------------
# The descent loop
# ---------------------------------------------------------------------------

@dataclass
class _Run:
    spec: FitSpec
    rule: Rule
    model: LinearModel
    t: int
    prev: float | None
    done: bool = False
    trace: list[float] = field(default_factory=list)


def descend(evaluator, specs: Sequence[FitSpec],
            on_step: Callable[[int, int, LinearModel], None] | None = None,
            ) -> list[tuple[LinearModel, list[float]]]:
    """Runs every spec to its end, sharing each evaluation among the active runs.

    ``on_step(run_index, step, model)`` is called after every step.
    Returns each run's final model and, for runs with ``trace``, the mean loss after
    every step (index 0: the start model).
    """
    dim = evaluator.dim
    runs = []
    for spec in specs:
        start = spec.initial or LinearModel.zeros(dim)
        if start.dim != dim:
            raise TrainingError(f"start model has {start.dim} weights, the data has {dim} features")
        model = LinearModel(start.weights.astype(np.float64), float(start.intercept), spec.first_step - 1)
        runs.append(_Run(spec, resolve(spec.penalty), model, spec.first_step - 1, spec.prev_loss,
                         done=spec.first_step > spec.steps))
    while True:
        active = [r for r in runs if not r.done]
        if not active:
            break
        need = [r.spec.threshold is not None or r.spec.trace for r in active]
        results = evaluator.evaluate([r.model for r in active], need)
        for run, (loss, g, gb) in zip(active, results, strict=True):
            spec = run.spec
            if spec.trace:
                run.trace.append(loss)
            if spec.threshold is not None:
                if run.prev is not None and should_stop(run.prev, loss, spec.threshold):
                    run.done = True
                    continue
                run.prev = loss
            run.t += 1
            e = step_rate(spec.schedule, spec.rate, run.t, spec.reg, spec.decay)
            with np.errstate(all="ignore"):
                w = apply_rule(run.rule, run.model.weights, g, spec.reg, e)
                b = run.model.intercept - e * gb
            run.model = LinearModel(w, float(b) + 0.0, run.t)
            if on_step is not None:
                on_step(runs.index(run), run.t, run.model)
            if run.t >= spec.steps:
                run.done = True
    traced = [r for r in runs if r.spec.trace and len(r.trace) < r.model.steps - r.spec.first_step + 2]
    if traced:
        final = evaluator.evaluate([r.model for r in traced], [True] * len(traced))
        for run, (loss, _, _) in zip(traced, final, strict=True):
            run.trace.append(loss)
    return [(r.model, r.trace) for r in runs]


def _as_list(specs: FitSpec | Sequence[FitSpec]) -> list[FitSpec]:
    return [specs] if isinstance(specs, FitSpec) else list(specs)


def run_fits(evaluator, dropped: int, specs: FitSpec | Sequence[FitSpec], on_step=None) -> FitResult:
    try:
        outcome = descend(evaluator, _as_list(specs), on_step)
    finally:
        evaluator.release()
    if dropped:
        log.warning("left out %d unusable rows; trained on %d", dropped, evaluator.rows)
    return FitResult([m for m, _ in outcome], evaluator.rows, dropped, [t for _, t in outcome])


def fit_dense(examples: DataFrame, specs: FitSpec | Sequence[FitSpec], *, dim: int,
              label: str = "label", features: str = "features", loss: L.Loss = L.SQUARED,
              method: str = "auto", check: bool = True, on_step=None) -> FitResult:
    """Fit linear models on ``label double, features array<double>`` rows.

    Rows failing the dense checks are left out and counted in ``FitResult.dropped``.
    ``method`` is ``auto`` (moment pass for squared loss on narrow vectors), ``moments``
    or ``passes``.
    """
    evaluator, dropped = dense_evaluator(examples, dim, label=label, features=features, loss=loss,
                                         method=method, check=check)
    return run_fits(evaluator, dropped, specs, on_step)


def fit_sparse(examples: DataFrame, specs: FitSpec | Sequence[FitSpec], *, dim: int,
               label: str = "label", indices: str = "indices", values: str = "values",
               size: str = "size", loss: L.Loss = L.SQUARED, check: bool = True, on_step=None) -> FitResult:
    """Fit linear models on sparse rows; gradients divide by all usable rows."""
    evaluator, dropped = sparse_evaluator(examples, dim, label=label, indices=indices, values=values,
                                          size=size, loss=loss, check=check)
    return run_fits(evaluator, dropped, specs, on_step)


def gradient_step(evaluator, model: LinearModel, rate: float, penalty: str | Rule = "none",
                  reg: float = 0.0) -> LinearModel:
    """One step at a constant ``rate`` from ``model``; the step counter is not used."""
    spec = FitSpec(steps=1, rate=rate, penalty=penalty, reg=reg, schedule="constant", initial=model)
    try:
        [(out, _)] = descend(evaluator, [spec])
    finally:
        evaluator.release()
    return out


def with_initial(spec: FitSpec, model: LinearModel | None) -> FitSpec:
    return replace(spec, initial=model)


# ---------------------------------------------------------------------------
# Many independent fits from per-group moments
# ---------------------------------------------------------------------------

def descend_groups(ev: dict[str, np.ndarray], spec: FitSpec) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs ``spec`` for ``m`` groups at once from their central moments.

    ``ev`` holds ``xbar (m, d)``, ``ybar (m,)``, ``cxx (m, d, d)``, ``cxy (m, d)`` and
    ``vy (m,)``, as ``MomentEvaluator`` does for one group. Every group follows
    exactly the rules of ``descend``; since all groups start at the same step they
    share the step counter, so each step is a few array operations over the groups
    still running. Returns weights ``(m, d)``, intercepts ``(m,)`` and steps ``(m,)``.
    """
    xbar, ybar, cxx, cxy, vy = ev["xbar"], ev["ybar"], ev["cxx"], ev["cxy"], ev["vy"]
    m, d = xbar.shape
    rule = resolve(spec.penalty)
    w = np.zeros((m, d))
    b = np.zeros(m)
    if spec.initial is not None:
        w[:] = spec.initial.weights
        b[:] = spec.initial.intercept
    t = spec.first_step - 1
    steps = np.full(m, t)
    prev = np.full(m, np.nan if spec.prev_loss is None else spec.prev_loss)
    active = np.full(m, spec.first_step <= spec.steps)
    with np.errstate(all="ignore"):
        while active.any():
            idx = np.flatnonzero(active)
            wi = w[idx]
            mean_r = np.einsum("mi,mi->m", wi, xbar[idx]) + b[idx] - ybar[idx]
            cw = np.einsum("mij,mj->mi", cxx[idx], wi)
            grad = cw - cxy[idx] + xbar[idx] * mean_r[:, None]
            if spec.threshold is not None:
                loss = (0.5 * (np.einsum("mi,mi->m", wi, cw) - 2.0 * np.einsum("mi,mi->m", wi, cxy[idx])
                               + vy[idx]) + 0.5 * mean_r * mean_r)
                if t >= spec.first_step or spec.prev_loss is not None:
                    p = prev[idx]
                    ratio = np.abs((p - loss) / p)
                    stop = ~(p > 0) | np.isnan(ratio) | (ratio < spec.threshold)
                    active[idx[stop]] = False
                    keep = ~stop
                    idx, grad, loss, mean_r = idx[keep], grad[keep], loss[keep], mean_r[keep]
                prev[idx] = loss
                if idx.size == 0:
                    break
            t += 1
            e = step_rate(spec.schedule, spec.rate, t, spec.reg, spec.decay)
            w[idx] = apply_rule(rule, w[idx], grad, spec.reg, e)
            b[idx] = b[idx] - e * mean_r
            steps[idx] = t
            if t >= spec.steps:
                active[idx] = False
    return w + 0.0, b + 0.0, steps


def fit_groups(rows: DataFrame, key: str, columns: Sequence[str], label: str, spec: FitSpec) -> DataFrame:
    """One model per distinct ``key`` over numeric feature ``columns`` and ``label``.

    Moments are summed per group by a grouped aggregation, which combines rows inside
    each task before the shuffle, so a group holding a large share of the rows sends
    one partial row per task. Each group's descent then runs on its single moment
    row in ``mapInPandas``, vectorised over the groups of a batch. Returns
    ``key, coef, value, steps, rows``; ``coef`` -1 is the intercept.
    """
    d = len(columns)
    xs = [F.col(c).cast("double") for c in columns]
    sums = rows.groupBy(key).agg(*MomentEvaluator.moment_aggregates(xs, F.col(label).cast("double")))
    key_type = rows.schema[key].dataType.simpleString()
    schema = f"{key} {key_type}, coef int, value double, steps int, rows bigint"

    def fit_batch(batches):
        import pandas as pd

        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            ev = {"xbar": np.empty((m, d)), "cxx": np.empty((m, d, d)), "cxy": np.empty((m, d)),
                  "ybar": pdf["my"].to_numpy(dtype=np.float64), "vy": pdf["vy"].to_numpy(dtype=np.float64)}
            for i in range(d):
                for j in range(i, d):
                    ev["cxx"][:, i, j] = ev["cxx"][:, j, i] = pdf[f"cxx{i}_{j}"].to_numpy(dtype=np.float64)
                ev["xbar"][:, i] = pdf[f"mx{i}"].to_numpy(dtype=np.float64)
                ev["cxy"][:, i] = pdf[f"cxy{i}"].to_numpy(dtype=np.float64)
            w, b, steps = descend_groups(ev, spec)
            coefs = list(range(d)) + [-1]
            values = np.hstack([w, b[:, None]])
            yield pd.DataFrame({
                key: np.repeat(pdf[key].to_numpy(), d + 1),
                "coef": np.tile(np.array(coefs, dtype=np.int32), m),
                "value": values.ravel(),
                "steps": np.repeat(steps.astype(np.int32), d + 1),
                "rows": np.repeat(pdf["n"].to_numpy(dtype=np.int64), d + 1),
            })

    return sums.where(F.col("n") > 0).mapInPandas(fit_batch, schema)


def fit(examples: DataFrame, iterations: int, step_size: float, *, penalty: str | Rule = "none",
        reg_param: float = 0.0, tol: float | None = None, schedule: Schedule = "inv_sqrt",
        decay: float | None = None, loss: L.Loss = L.SQUARED, initial: LinearModel | None = None,
        dim: int | None = None, sparse: bool = False) -> FitResult:
    """One call for every fit: ``iterations`` steps at most, base rate ``step_size``,
    stopping early when ``tol`` is set.

    Dense examples have ``label, features``; with ``sparse`` they have ``label, size,
    indices, values`` and ``dim`` is required. A dense ``dim`` left out is the length of
    all feature vectors; vectors of several lengths are an error, since the rows to
    leave out can't be told from the others.
    """
    spec = FitSpec(steps=iterations, rate=step_size, penalty=penalty, reg=reg_param, schedule=schedule,
                   decay=decay, threshold=tol, initial=initial)
    if sparse:
        if dim is None:
            raise ValueError("sparse fits need dim")
        return fit_sparse(examples, spec, dim=dim, loss=loss)
    if dim is None:
        sizes = examples.where(F.col("features").isNotNull()).agg(
            F.min(F.size("features")).alias("least"), F.max(F.size("features")).alias("most")).first()
        if sizes["most"] is None:
            raise TrainingError("no usable training rows")
        if sizes["least"] != sizes["most"]:
            raise TrainingError(f"feature vectors have {sizes['least']} to {sizes['most']} values; give dim")
        dim = int(sizes["most"])
    return fit_dense(examples, spec, dim=dim, loss=loss)
