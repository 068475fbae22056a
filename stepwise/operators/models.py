"""Saved models: rows ``model_id, target, weights, intercept, saved_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.train import LinearModel


class ModelError(ValueError):
    """A saved model is missing or does not fit the table it is used on."""


def check_model(row, *, dim: int | None, need_intercept: bool = True) -> str | None:
    """The reason a saved model row cannot be used, or None."""
    if row is None:
        return "missing_model"
    if dim is not None and len(row["weights"]) != dim:
        return "weight_count"
    if any(w is None for w in row["weights"]):
        return "null_weight"
    if need_intercept and row["intercept"] is None:
        return "null_intercept"
    return None


def load_model(models: DataFrame, *, target: str, model_id: int | None = None, dim: int | None = None,
               need_intercept: bool = True) -> LinearModel:
    """Fetch one model for ``target``.

    With ``model_id`` that model is used and must have ``dim`` weights (when given)
    and, with ``need_intercept``, an intercept; otherwise it is an error. A model
    loaded without ``need_intercept`` may have a null intercept (``None``), which
    scoring turns into null results. Without ``model_id`` the latest saved model
    for the target with ``dim`` weights, no null weight and an intercept is used,
    ties broken by id.
    """
    rows = models.where(F.col("target") == target)
    if model_id is not None:
        found = rows.where(F.col("model_id") == model_id).select("weights", "intercept").first()
        reason = check_model(found, dim=dim, need_intercept=need_intercept)
        if reason:
            raise ModelError(f"model {model_id} for {target} cannot be used: {reason}")
    else:
        if dim is not None:
            rows = rows.where(F.size("weights") == dim)
        rows = rows.where(F.col("intercept").isNotNull())
        rows = rows.where(~F.exists("weights", lambda w: w.isNull()))
        found = (rows.orderBy(F.col("saved_at").desc(), F.col("model_id").desc())
                 .select("weights", "intercept").first())
        if found is None:
            raise ModelError(f"no usable saved model for {target}")
    return LinearModel.of(found["weights"], found["intercept"])


def models_frame(spark: SparkSession, target: str, *models: LinearModel) -> DataFrame:
    """Models as rows of a model table, numbered from 1 and stamped with the current time."""
    rows = [(i, target, m.weights.tolist(), float(m.intercept)) for i, m in enumerate(models, 1)]
    return spark.createDataFrame(rows, "model_id bigint, target string, weights array<double>, intercept double").select(
        "*", F.current_timestamp().alias("saved_at"))
