"""Scoring with saved models: null rules, sparse lookups and full-space gradients."""

from __future__ import annotations

import math

import pytest

from stepwise.operators import scoring
from stepwise.operators.models import ModelError, load_model
from stepwise.operators.train import LinearModel

MODEL = LinearModel.of([1.0, 2.0], 0.5)


def test_predict_dense_nulls(spark):
    rows = [(1, [1.0, 1.0]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [float("nan"), 1.0])]
    df = spark.createDataFrame(rows, "example_id long, features array<double>")
    got = {r["example_id"]: r["prediction"] for r in scoring.predict_dense(df, MODEL).collect()}
    assert got[1] == 3.5 and got[2] is None and got[3] is None and got[4] is None
    assert math.isnan(got[5])


def test_predict_sparse_rules(spark):
    rows = [(1, 2, [1, 0], [1.0, 3.0]), (1, 2, [1, 0], [1.0, 3.0]), (2, 2, [], []), (3, 2, [0], [1.0, 2.0]),
            (4, 2, [2], [1.0]), (5, 2, [0, 0], [1.0, 1.0]), (6, 2, [0], [None]), (7, 3, [0], [1.0]),
            (8, 2, [0], [float("nan")])]
    df = spark.createDataFrame(rows, "example_id long, size int, indices array<int>, values array<double>")
    got = {r["example_id"]: r["prediction"] for r in scoring.predict_sparse(df, MODEL).collect()}
    assert len(got) == 8
    assert got[1] == 5.5 and got[2] == 0.5
    assert all(got[k] is None for k in (3, 4, 5, 6, 7))
    assert math.isnan(got[8])


def test_sparse_gradient_divides_by_all_rows(spark):
    rows = [(1.0, 3, [0], [2.0]), (2.0, 3, [], []), (5.0, 3, [0], [1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, size int, indices array<int>, values array<double>")
    g = dict(map(tuple, scoring.mean_gradient_sparse(df, LinearModel.zeros(3)).collect()))
    assert g == {0: -1.0, 1: 0.0, 2: 0.0, -1: -1.5}
    assert scoring.mean_gradient_sparse(df.where("label > 10"), LinearModel.zeros(3)).count() == 0


def test_mean_loss_and_gradient_dense(spark):
    rows = [(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.0, [1.0, 1.0]), (3.0, [2.0, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    row = scoring.mean_loss_dense(df, LinearModel.zeros(2)).first()
    assert row["rows"] == 4 and math.isclose(row["loss"], 1.875)
    g = dict(map(tuple, scoring.mean_gradient_dense(df, LinearModel.zeros(2)).collect()))
    assert g == pytest.approx({0: -2.25, 1: -0.75, -1: -1.25})
    empty = scoring.mean_loss_dense(df.where("label > 10"), LinearModel.zeros(2)).first()
    assert empty["rows"] == 0 and empty["loss"] is None


def test_model_loading_rules(spark):
    rows = [(1, "t", [1.0, 2.0], 0.5, "2026-01-01 00:00:00"), (2, "t", [1.0], 0.5, "2026-02-01 00:00:00"),
            (3, "t", [3.0, 4.0], None, "2026-03-01 00:00:00"), (4, "u", [5.0, 6.0], 1.0, "2026-04-01 00:00:00")]
    models = spark.createDataFrame(rows, "model_id long, target string, weights array<double>, "
                                         "intercept double, saved_at string")
    latest = load_model(models, target="t", dim=2)
    assert list(latest.weights) == [1.0, 2.0] and latest.intercept == 0.5
    for bad in (2, 3, 9):
        with pytest.raises(ModelError):
            load_model(models, target="t", model_id=bad, dim=2)


def test_predict_keeps_label_and_can_leave_out_intercept(spark):
    df = spark.createDataFrame([(3.0, [1.0, 1.0])], "label double, features array<double>")
    assert tuple(scoring.predict(df, MODEL).first()) == (3.5, 3.0)
    assert tuple(scoring.predict(df, MODEL, use_intercept=False).first()) == (3.0, 3.0)


def test_one_fit_call(spark):
    from stepwise.operators.train import fit
    df = spark.createDataFrame([(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.0, [1.0, 1.0]), (3.0, [2.0, 1.0])],
                               "label double, features array<double>")
    model = fit(df, 2, 0.1, penalty="l2", reg_param=0.5, schedule="constant").model
    assert model.steps == 2 and list(model.weights) == pytest.approx([0.386875, 0.114375])


def test_scoring_jobs_take_any_saved_model_by_id(spark, small):
    """A model with a null intercept or another width scores null instead of failing."""
    import os
    import tempfile

    from stepwise.plans import examples
    folder = tempfile.mkdtemp(prefix="models-")
    for name in ("dense_examples", "sparse_examples"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(os.path.join(folder, f"{name}.parquet"))
    # Made-up saved models: one without intercept, one of the wrong width.
    models = spark.createDataFrame(
        [(1, "dense_examples", [0.1] * 20, None, "2026-01-01 00:00:00"),
         (2, "dense_examples", [0.1] * 3, 1.0, "2026-01-02 00:00:00"),
         (3, "sparse_examples", [0.1] * 4096, None, "2026-01-03 00:00:00")],
        "model_id long, target string, weights array<double>, intercept double, saved_at string")
    models.write.parquet(os.path.join(folder, "start_models.parquet"))
    assert examples.predict_dense(spark, folder, model_id=1).where("prediction IS NOT NULL").count() == 0
    assert examples.predict_dense(spark, folder, model_id=2).where("prediction IS NOT NULL").count() == 0
    assert examples.predict_sparse(spark, folder, model_id=3).where("prediction IS NOT NULL").count() == 0
    row = examples.mean_loss(spark, folder, model_id=2).first()
    assert row["rows"] == 0 and row["loss"] is None
    with pytest.raises(ModelError):
        examples.fit_warm_start(spark, folder, model_id=1)
