"""Fits that can be stopped after any step and resumed, ending as if never stopped.

A store folder (on shared storage) holds:

- ``stats``: the moments of the training rows, computed once, so a resumed run works
  from bit-identical inputs whatever the partitioning of the later read;
- ``steps/step-k.json``: the model after step ``k`` and the mean loss before that step,
  one small record written whole after every step, so an interrupted write leaves no
  partial step behind.

A run resumes from the highest saved step ``k`` with step ``k + 1`` and its learning
rate, unlike a warm start, which restarts the step counter at 1.
"""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.operators.train import (FitSpec, LinearModel, MomentEvaluator, TrainingError,
                                      dense_evaluator, descend)
from stepwise.sinks.tables import write_record, write_table

STATS_SCHEMA = "n bigint, xbar array<double>, ybar double, cxx array<double>, cxy array<double>, vy double"
STEP_SCHEMA = "step int, weights array<double>, intercept double, prev_loss double"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def _save_stats(spark: SparkSession, ev: MomentEvaluator, path: str) -> None:
    row = (ev.rows, ev.xbar.tolist(), ev.ybar, ev.cxx.ravel().tolist(), ev.cxy.tolist(), ev.vy)
    write_table(spark.createDataFrame([row], STATS_SCHEMA).coalesce(1), path)


def _load_stats(spark: SparkSession, path: str) -> MomentEvaluator:
    r = spark.read.parquet(path).first()
    d = len(r["xbar"])
    return MomentEvaluator(r["n"], np.array(r["xbar"]), r["ybar"], np.array(r["cxx"]).reshape(d, d),
                           np.array(r["cxy"]), r["vy"])


def last_step(spark: SparkSession, store: str) -> tuple[int, LinearModel | None, float | None]:
    """The highest saved step with its model and the loss before it, or ``(0, None, None)``."""
    try:
        top = spark.read.schema(STEP_SCHEMA).json(f"{store}/steps").orderBy(F.col("step").desc()).first()
    except AnalysisException:
        return 0, None, None
    if top is None:
        return 0, None, None
    return top["step"], LinearModel.of(top["weights"], top["intercept"], top["step"]), top["prev_loss"]


def fit_resumable(examples: DataFrame, spec: FitSpec, store: str, *, dim: int,
                  stop_after: int | None = None, label: str = "label",
                  features: str = "features") -> LinearModel:
    """Run (or continue) ``spec`` with a model saved after every step under ``store``.

    ``stop_after`` ends this call after that step number, as an interruption would;
    calling again continues from the last saved step.
    """
    spark = examples.sparkSession
    stats_path = f"{store}/stats"
    if _exists(spark, stats_path):
        ev = _load_stats(spark, stats_path)
    else:
        ev, _ = dense_evaluator(examples, dim, label=label, features=features, method="moments")
        _save_stats(spark, ev, stats_path)
        ev = _load_stats(spark, stats_path)
    if ev.dim != dim:
        raise TrainingError(f"saved statistics have {ev.dim} features, expected {dim}")
    done, model, prev = last_step(spark, store)
    if done >= spec.steps:
        return model
    last = spec.steps if stop_after is None else min(spec.steps, stop_after)
    run = replace(spec, steps=last, first_step=done + 1,
                  initial=model if model is not None else spec.initial, prev_loss=prev)
    losses: dict[int, float | None] = {}

    def save(_: int, step: int, m: LinearModel) -> None:
        record = {"step": step, "weights": m.weights.tolist(), "intercept": m.intercept, "prev_loss": losses.get(step)}
        write_record(spark, json.dumps(record), f"{store}/steps", f"step-{step}.json")

    class Recording:
        rows, dim = ev.rows, ev.dim

        def evaluate(self, models, need):
            out = ev.evaluate(models, need)
            losses[models[0].steps + 1] = out[0][0]
            return out

        def release(self):
            pass

    [(final, _)] = descend(Recording(), [run], on_step=save)
    return final
