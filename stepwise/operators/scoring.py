"""Scoring with a saved model: predictions, mean loss and mean gradient.

Weights are literals in the plan (see ``stepwise.functions.vectors``), so scoring is
a narrow projection or a single global or grouped aggregation; nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepwise.functions.vectors import (column_dot, dense_dot, dense_reason, sparse_dot,
                                        sparse_reason)
from stepwise.operators.train import LinearModel


def _intercept(model: LinearModel):
    """The intercept as a literal; a model saved without one scores null."""
    if model.intercept is None:
        return F.lit(None).cast("double")
    return F.lit(float(model.intercept))


def dense_prediction(model: LinearModel, features: str = "features") -> Column:
    """``w.x + b``; null for a null or wrong-length vector or a null element."""
    x = F.col(features)
    ok = x.isNotNull() & (F.size(x) == model.dim)
    return F.when(ok, dense_dot(x, model.weights) + _intercept(model)).cast("double")


def sparse_prediction(model: LinearModel) -> Column:
    """``b + sum of w[index] * value``; null for an invalid vector.

    NaN values are scored (giving NaN); a null value, a length mismatch, an index outside
    the vector or repeated, or a size other than the model's gives null.
    """
    reason = sparse_reason(F.lit(0.0), "indices", "values", "size")
    ok = (reason.isNull() | (reason == "nan_value")) & (F.col("size") == model.dim)
    dot = sparse_dot("indices", F.col("values").cast("array<double>"), model.weights)
    return F.when(ok, dot + _intercept(model)).cast("double")


def predict_dense(examples: DataFrame, model: LinearModel, *, key: str = "example_id",
                  features: str = "features") -> DataFrame:
    """``key, prediction`` of every row (see :func:`dense_prediction`)."""
    return examples.select(key, dense_prediction(model, features).alias("prediction"))


def predict_sparse(examples: DataFrame, model: LinearModel, *, key: str = "example_id") -> DataFrame:
    """``key, prediction``, one row per key (see :func:`sparse_prediction`).

    Rows sharing the key are copies, so each row is scored where it lies and only the
    small ``(key, prediction)`` pairs are deduplicated: the shuffle carries two
    numbers per row, not the vectors.
    """
    return examples.select(key, sparse_prediction(model).alias("prediction")).dropDuplicates([key])


def predict(examples: DataFrame, model: LinearModel, *, features: str = "features", label: str = "label",
            use_intercept: bool = True) -> DataFrame:
    """``prediction, label`` for every row: ``w.x (+ b)``; ``use_intercept=False`` scores
    without the intercept, for the fixed-divisor figure."""
    x = F.col(features)
    b = model.intercept if use_intercept else 0.0
    ok = x.isNotNull() & (F.size(x) == model.dim)
    return examples.select(F.when(ok, dense_dot(x, model.weights) + F.lit(b)).cast("double").alias("prediction"),
                           F.col(label))


def predict_columns(rows: DataFrame, model: LinearModel, columns: Sequence[str],
                    keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., prediction`` for features held in separate numeric columns."""
    return rows.select(*keep, (column_dot(columns, model.weights) + F.lit(model.intercept))
                       .alias("prediction"))


def usable_dense(examples: DataFrame, dim: int, *, label: str = "label",
                 features: str = "features") -> DataFrame:
    return examples.where(dense_reason(label, features, dim).isNull())


def mean_loss_dense(examples: DataFrame, model: LinearModel, *, label: str = "label",
                    features: str = "features") -> DataFrame:
    """One row: ``rows`` (usable) and ``loss`` = mean of 1/2 r^2, null without rows."""
    r = dense_dot(features, model.weights) + _intercept(model) - F.col(label)
    return (usable_dense(examples, model.dim, label=label, features=features)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.lit(0.5) * r * r).alias("loss")))


def mean_gradient_dense(examples: DataFrame, model: LinearModel, *, label: str = "label",
                        features: str = "features") -> DataFrame:
    """One row per coefficient: ``coef`` (-1 for the intercept) and ``g``; none without rows.

    The residual is computed once per row; ``(position, residual * x)`` pairs (the
    intercept as position -1) are then averaged per position, combined inside each
    task before the shuffle. The plan's size does not grow with the vector width.
    """
    r = (dense_dot(features, model.weights) + _intercept(model) - F.col(label)).alias("r")
    with_r = usable_dense(examples, model.dim, label=label, features=features).select(features, r)
    pairs = with_r.select(F.inline(F.concat(
        F.transform(features, lambda x, j: F.struct(j.alias("coef"), (x * F.col("r")).alias("c"))),
        F.array(F.struct(F.lit(-1).alias("coef"), F.col("r").alias("c"))))))
    return pairs.groupBy("coef").agg(F.avg("c").alias("g"))


def mean_gradient_sparse(examples: DataFrame, model: LinearModel, *, label: str = "label") -> DataFrame:
    """Per position and the intercept: ``coef, g``, dividing by all usable rows.

    Positions no usable row stores have ``g = 0``. No rows when nothing is usable.
    The per-position sums are combined inside each task before the shuffle; the
    result has one row per model coefficient, the size of the model itself.
    """
    d = model.dim
    usable = examples.where(sparse_reason(label, "indices", "values", "size").isNull()
                            & (F.col("size") == d))
    r = (sparse_dot("indices", F.col("values").cast("array<double>"), model.weights)
         + _intercept(model) - F.col(label))
    with_r = usable.select("indices", F.col("values").cast("array<double>").alias("values"), r.alias("r"))
    pairs = with_r.select(F.inline(F.concat(
        F.transform(F.arrays_zip("indices", "values"),
                    lambda p: F.struct(p["indices"].alias("coef"), (p["values"] * F.col("r")).alias("c"))),
        F.array(F.struct(F.lit(-1).alias("coef"), F.col("r").alias("c")),
                F.struct(F.lit(-2).alias("coef"), F.lit(1.0).alias("c"))))))
    sums = {row["coef"]: row["s"] for row in pairs.groupBy("coef").agg(F.sum("c").alias("s")).collect()}
    spark = examples.sparkSession
    n = sums.pop(-2, 0.0)
    rows = [] if n == 0 else [(j, sums.get(j, 0.0) / n + 0.0) for j in range(d)] + [(-1, sums[-1] / n + 0.0)]
    return spark.createDataFrame(rows, "coef int, g double")
