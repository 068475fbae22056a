"""Gradient descent: hand-checked steps, stopping rule, update rules and laws."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.functions import losses
from stepwise.functions.losses import huber
from stepwise.functions.updates import lasso_step, plain_step, ridge_step
from stepwise.operators.checkpointed import fit_resumable
from stepwise.operators.train import (FitSpec, LinearModel, MomentEvaluator, TrainingError,
                                      dense_evaluator, descend, descend_groups, fit, fit_dense, fit_groups,
                                      fit_sparse, should_stop, sparse_evaluator)

FOUR = [(2.0, [1.0, 0.0]), (-1.0, [0.0, 1.0]), (1.0, [1.0, 1.0]), (3.0, [2.0, 1.0])]
EXPECTED = {  # weights and intercept after one and after two steps at a constant rate of 0.1
    ("none", 0.0): [([0.225, 0.075], 0.125), ([0.398125, 0.118125], 0.209375)],
    ("l2", 0.5): [([0.225, 0.075], 0.125), ([0.386875, 0.114375], 0.209375)],
    ("l1", 1.0): [([0.125, 0.0], 0.125), ([0.21875, 0.0], 0.225)],
}


@pytest.fixture(scope="module")
def four(spark):
    return spark.createDataFrame(FOUR, "label double, features array<double>")


@pytest.fixture(scope="module")
def four_sparse(spark):
    rows = [(2.0, 2, [0], [1.0]), (-1.0, 2, [1], [1.0]), (1.0, 2, [1, 0], [1.0, 1.0]),
            (3.0, 2, [0, 1], [2.0, 1.0])]
    return spark.createDataFrame(rows, "label double, size int, indices array<int>, values array<double>")


def _check(model, weights, intercept):
    assert np.allclose(model.weights, weights, atol=1e-12)
    assert math.isclose(model.intercept, intercept, abs_tol=1e-12)


@pytest.mark.parametrize("method", ["moments", "passes"])
@pytest.mark.parametrize("rule", list(EXPECTED))
def test_hand_checked_steps(four, method, rule):
    penalty, lam = rule
    for steps, (weights, intercept) in enumerate(EXPECTED[rule], start=1):
        spec = FitSpec(steps=steps, rate=0.1, penalty=penalty, reg=lam, schedule="constant")
        model = fit_dense(four, spec, dim=2, method=method).model
        _check(model, weights, intercept)
        assert model.steps == steps


def test_sparse_hand_checked_steps_shared_pass(four_sparse):
    specs = [FitSpec(steps=2, rate=0.1, penalty=p, reg=lam, schedule="constant") for p, lam in EXPECTED]
    result = fit_sparse(four_sparse, specs, dim=2)
    for model, rule in zip(result.models, EXPECTED):
        _check(model, *EXPECTED[rule][1])


def test_loss_and_gradient_at_zero(four):
    ev, dropped = dense_evaluator(four, 2)
    [(loss, g, gb)] = ev.evaluate([LinearModel.zeros(2)], [True])
    assert dropped == 0 and math.isclose(loss, 1.875)
    assert np.allclose(g, [-2.25, -0.75]) and math.isclose(gb, -1.25)


def test_stopping_rule():
    assert should_stop(0.0, 1.0, 0.1) and should_stop(-1.0, 1.0, 0.1)
    assert should_stop(float("nan"), 1.0, 0.1) and should_stop(float("inf"), float("inf"), 0.1)
    assert not should_stop(1.0, 2.0, 0.1)            # a rising loss continues
    assert not should_stop(1.0, 0.75, 0.25)          # a ratio equal to the threshold continues
    assert should_stop(1.0, 0.8, 0.25)


def test_zero_loss_start_takes_one_step(spark):
    df = spark.createDataFrame([(1.0, [1.0]), (2.0, [2.0])], "label double, features array<double>")
    spec = FitSpec(steps=50, rate=0.1, threshold=1e-3, initial=LinearModel.of([1.0], 0.0))
    model = fit_dense(df, spec, dim=1).model
    assert model.steps == 1 and np.allclose(model.weights, [1.0])


def test_bad_rows_are_left_out_and_counted(spark):
    rows = [(2.0, [1.0, 0.0]), (None, [1.0, 1.0]), (float("nan"), [1.0, 1.0]), (1.0, None),
            (1.0, [1.0]), (1.0, [1.0, None]), (1.0, [float("nan"), 1.0]), (-1.0, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "label double, features array<double>")
    for method in ("moments", "passes"):
        result = fit_dense(df, FitSpec(steps=3, rate=0.1), dim=2, method=method)
        assert (result.rows, result.dropped) == (2, 6)
    with pytest.raises(TrainingError):
        fit_dense(df.where("label > 100"), FitSpec(steps=1, rate=0.1), dim=2)


def test_one_row(spark):
    df = spark.createDataFrame([(3.0, [1.0, 2.0])], "label double, features array<double>")
    a = fit_dense(df, FitSpec(steps=5, rate=0.05), dim=2, method="moments").model
    b = fit_dense(df, FitSpec(steps=5, rate=0.05), dim=2, method="passes").model
    _check(a, b.weights, b.intercept)


@pytest.fixture(scope="module")
def dense(spark, small):
    return spark.read.parquet(f"{small}/dense_examples.parquet")


def test_moments_equal_passes(dense):
    spec = FitSpec(steps=40, rate=0.1, threshold=0.005)
    a = fit_dense(dense, spec, dim=20, method="moments").model
    b = fit_dense(dense, spec, dim=20, method="passes").model
    assert a.steps == b.steps
    _check(a, b.weights, b.intercept)


def test_partitioning_does_not_matter(dense):
    spec = FitSpec(steps=30, rate=0.1, penalty="l1", reg=0.02)
    a = fit_dense(dense.repartition(1), spec, dim=20).model
    b = fit_dense(dense.repartition(7), spec, dim=20).model
    _check(a, b.weights, b.intercept)


def test_rules_agree_without_penalty(dense):
    specs = [FitSpec(steps=20, rate=0.1, penalty=p, reg=0.0) for p in ("none", "l2", "l1")]
    models = fit_dense(dense, specs, dim=20).models
    for m in models[1:]:
        _check(m, models[0].weights, models[0].intercept)


def test_custom_rules_reproduce_built_in_rules(dense):
    for name, fn, lam in (("none", plain_step, 0.0), ("l2", ridge_step, 0.05), ("l1", lasso_step, 0.02)):
        a = fit_dense(dense, FitSpec(steps=15, rate=0.1, penalty=name, reg=lam), dim=20).model
        b = fit_dense(dense, FitSpec(steps=15, rate=0.1, penalty=fn, reg=lam), dim=20).model
        _check(a, b.weights, b.intercept)


def test_l1_gives_exact_zeros_never_negative_zero(dense):
    model = fit_dense(dense, FitSpec(steps=30, rate=0.1, penalty="l1", reg=0.5), dim=20).model
    zeros = [c for c, v in model.coefficients() if v == 0.0]
    assert zeros and all(math.copysign(1.0, v) > 0 for _, v in model.coefficients() if v == 0.0)


def test_constant_rate_warm_start_adds_steps(dense):
    j = fit_dense(dense, FitSpec(steps=7, rate=0.05, schedule="constant"), dim=20).model
    jk = fit_dense(dense, FitSpec(steps=5, rate=0.05, schedule="constant", initial=j), dim=20).model
    full = fit_dense(dense, FitSpec(steps=12, rate=0.05, schedule="constant"), dim=20).model
    _check(jk, full.weights, full.intercept)


def test_warm_start_from_zero_equals_fixed(dense):
    a = fit_dense(dense, FitSpec(steps=10, rate=0.1, initial=LinearModel.zeros(20)), dim=20).model
    b = fit_dense(dense, FitSpec(steps=10, rate=0.1), dim=20).model
    _check(a, b.weights, b.intercept)


def test_squared_custom_loss_equals_plain_fit(dense):
    a = fit_dense(dense, FitSpec(steps=8, rate=0.1), dim=20, loss=losses.SQUARED, method="passes").model
    b = fit_dense(dense, FitSpec(steps=8, rate=0.1), dim=20).model
    _check(a, b.weights, b.intercept)


def test_loss_given_only_as_columns_matches_sql_templates(dense):
    huber = losses.huber(1.0)
    columns_only = losses.Loss("huber-columns", huber.value, huber.derivative)
    a = fit_dense(dense, FitSpec(steps=6, rate=0.1, threshold=1e-9), dim=20, loss=huber).model
    b = fit_dense(dense, FitSpec(steps=6, rate=0.1, threshold=1e-9), dim=20, loss=columns_only).model
    assert a.steps == b.steps
    _check(a, b.weights, b.intercept)


def test_sparse_equals_dense_written_out(spark):
    rng = np.random.default_rng(11)
    dim, rows = 10, []
    for _ in range(300):
        k = int(rng.integers(0, 5))
        idx = [int(i) for i in rng.choice([i for i in range(dim) if i != 1], size=k, replace=False)]
        vals = [float(v) for v in rng.normal(size=k)]
        dense = [0.0] * dim
        for i, v in zip(idx, vals):
            dense[i] = v
        label = float(sum(dense) + rng.normal())
        rows.append((label, dense, dim, idx, vals))
    df = spark.createDataFrame(rows, "label double, features array<double>, size int, "
                                     "indices array<int>, values array<double>")
    for spec in (FitSpec(steps=6, rate=0.3), FitSpec(steps=6, rate=0.3, penalty="l1", reg=0.05)):
        a = fit_sparse(df, spec, dim=dim).model
        b = fit_dense(df, spec, dim=dim).model
        _check(a, b.weights, b.intercept)
        assert a.weights[1] == 0.0


def test_empty_sparse_vectors_count_in_every_mean(spark):
    rows = [(1.0, 3, [0], [2.0]), (2.0, 3, [], [])]
    df = spark.createDataFrame(rows, "label double, size int, indices array<int>, values array<double>")
    model = fit_sparse(df, FitSpec(steps=1, rate=1.0, schedule="constant"), dim=3).model
    # g_0 = (0 - 1) * 2 / 2 rows, g_b = (-1 - 2) / 2; untouched positions stay 0.
    assert np.allclose(model.weights, [1.0, 0.0, 0.0]) and math.isclose(model.intercept, 1.5)


def test_groups_follow_the_single_fit_rules(spark):
    rng = np.random.default_rng(3)
    rows = []
    for g, n in (("big", 400), ("mid", 60), ("small", 25)):
        x = rng.normal(size=(n, 3)) * [1.0, 3.0, 0.5]
        y = x @ [0.5, -1.0, 2.0] + 1.0 + rng.normal(scale=0.3, size=n)
        rows += [(g, *map(float, xi), float(yi)) for xi, yi in zip(x, y)]
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, y double")
    spec = FitSpec(steps=200, rate=0.05, threshold=1e-4)
    per_group = {(r["g"], r["coef"]): (r["value"], r["steps"], r["rows"])
                 for r in fit_groups(df, "g", ["a", "b", "c"], "y", spec).collect()}
    for g in ("big", "mid", "small"):
        part = df.where(F.col("g") == g).select(F.col("y").alias("label"), F.array("a", "b", "c").alias("features"))
        single = fit_dense(part, spec, dim=3).model
        for c, v in single.coefficients():
            value, steps, n = per_group[(g, c)]
            assert steps == single.steps and math.isclose(value, v, rel_tol=1e-9, abs_tol=1e-12)


def test_descend_groups_matches_descend():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(50, 2))
    y = x @ [1.0, -2.0] + 0.5 + rng.normal(scale=0.1, size=50)
    cov = np.cov(np.hstack([x, y[:, None]]).T, bias=True)
    ev = MomentEvaluator(50, x.mean(0), y.mean(), cov[:2, :2], cov[:2, 2], cov[2, 2])
    spec = FitSpec(steps=100, rate=0.2, penalty="l1", reg=0.01, threshold=1e-5)
    [(single, _)] = descend(ev, [spec])
    w, b, steps = descend_groups({"xbar": ev.xbar[None], "ybar": np.array([ev.ybar]), "cxx": ev.cxx[None],
                                  "cxy": ev.cxy[None], "vy": np.array([ev.vy])}, spec)
    assert steps[0] == single.steps and np.allclose(w[0], single.weights, atol=1e-13)


def test_divergence_is_reported_not_hidden(dense):
    # A far too large rate: the loss rises (which does not stop the fit) until it
    # overflows; the NaN ratio then stops it, with the huge weights visible.
    model = fit_dense(dense, FitSpec(steps=1000, rate=50.0, schedule="constant", threshold=1e-3), dim=20).model
    assert model.steps < 1000 and not np.max(np.abs(model.weights)) < 1e100


def test_wide_models_use_joined_weights_with_equal_results(spark, monkeypatch):
    from stepwise.operators import train
    rng = np.random.default_rng(17)
    rows = []
    for _ in range(200):
        k = int(rng.integers(0, 6))
        idx = [int(i) for i in rng.choice(30, size=k, replace=False)]
        vals = [float(v) for v in rng.normal(size=k)]
        rows.append((float(sum(vals) + rng.normal()), 30, idx, vals))
    df = spark.createDataFrame(rows, "label double, size int, indices array<int>, values array<double>")
    specs = [FitSpec(steps=5, rate=0.3), FitSpec(steps=5, rate=0.3, penalty="l1", reg=0.05, threshold=1e-6)]
    literal = fit_sparse(df, specs, dim=30).models
    monkeypatch.setattr(train, "LITERAL_WEIGHTS_LIMIT", 10)
    evaluator, _ = train.sparse_evaluator(df, 30)
    assert isinstance(evaluator, train.SparseJoinEvaluator)
    evaluator.release()
    joined = fit_sparse(df, specs, dim=30).models
    for a, b in zip(literal, joined):
        assert a.steps == b.steps
        _check(a, b.weights, b.intercept)


def test_wide_dense_vectors_train_through_positions(spark):
    rng = np.random.default_rng(23)
    x = rng.normal(size=(120, 80))
    y = x[:, :5].sum(axis=1) + rng.normal(size=120)
    df = spark.createDataFrame([(float(a), [float(v) for v in row]) for a, row in zip(y, x)],
                               "label double, features array<double>")
    spec = FitSpec(steps=4, rate=0.05)
    wide = fit_dense(df, spec, dim=80, method="passes").model
    moments = fit_dense(df, spec, dim=80, method="moments").model
    _check(wide, moments.weights, moments.intercept)


def _persisted_tables(spark):
    return spark.sparkContext._jsc.getPersistentRDDs().size()


def test_width_is_not_guessed_from_one_row(spark):
    rows = [(1.0, [1.0])] + [(float(i), [float(i), 1.0]) for i in range(8)]
    data = spark.createDataFrame(rows, "label double, features array<double>")
    with pytest.raises(TrainingError, match="give dim"):
        fit(data, 3, 0.1)
    assert fit(data, 3, 0.1, dim=2).rows == 8


def test_pass_based_fits_release_their_rows_and_see_new_files(spark, tmp_path):
    path = str(tmp_path / "examples")
    spec = FitSpec(steps=3, rate=0.1)
    before = _persisted_tables(spark)
    models = []
    for factor in (1.0, 5.0):
        rows = [(factor * i, [float(i), 1.0]) for i in range(6)]
        spark.createDataFrame(rows, "label double, features array<double>").write.mode("overwrite").parquet(path)
        got = fit_dense(spark.read.parquet(path), spec, dim=2, loss=huber(1.0))
        models.append(got.model.weights.tolist())
        assert _persisted_tables(spark) == before
    assert models[0] != models[1]
    with pytest.raises(TrainingError):
        fit_dense(spark.read.parquet(path), spec, dim=3, loss=huber(1.0))
    assert _persisted_tables(spark) == before


def test_sparse_rows_take_any_loss(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(30, 5)) * (rng.random((30, 5)) < 0.6)
    y = x @ np.arange(5.0) + 4 * rng.normal(size=30)
    dense = spark.createDataFrame([(float(b), a.tolist()) for a, b in zip(x, y)], "label double, features array<double>")
    sparse = spark.createDataFrame(
        [(float(b), 5, np.flatnonzero(a).tolist(), a[a != 0].tolist()) for a, b in zip(x, y)],
        "label double, size int, indices array<int>, values array<double>")
    loss = huber(1.0)
    own = replace(loss, value_sql=None, derivative_sql=None)
    want = fit(dense, 5, 0.3, dim=5, loss=loss).model
    for used in (loss, own):
        got = fit(sparse, 5, 0.3, dim=5, sparse=True, loss=used).model
        np.testing.assert_allclose([*got.weights, got.intercept], [*want.weights, want.intercept], rtol=1e-9)
    assert not np.allclose(want.weights, fit(sparse, 5, 0.3, dim=5, sparse=True).model.weights)


def test_wide_moments_keep_precision_at_large_means(spark):
    x = np.random.default_rng(6).normal(size=(200, 8)) + 1e8
    rows = [(float(i % 7), v.tolist()) for i, v in enumerate(x)]
    data = spark.createDataFrame(rows, "label double, features array<double>")
    for parts in (1, 3, 40):
        ev, _ = dense_evaluator(data.repartition(parts), 8, method="moments")
        np.testing.assert_allclose(np.diag(ev.cxx), x.var(axis=0), rtol=1e-6)


def test_resuming_a_converged_fit_changes_nothing(spark, tmp_path):
    rows = [(2.0 * i + 1, [float(i)]) for i in range(10)]
    data = spark.createDataFrame(rows, "label double, features array<double>")
    spec = FitSpec(steps=60, rate=0.02, threshold=0.05)
    whole = fit_dense(data, spec, dim=1).model
    store = str(tmp_path / "fit")
    for stop in (2, 3, None, None):
        last = fit_resumable(data, spec, store, dim=1, stop_after=stop)
    assert last.steps == whole.steps
    np.testing.assert_allclose(last.weights, whole.weights)


def test_sparse_job_with_the_squared_loss_is_the_plain_sparse_fit(spark, small):
    from stepwise.plans import examples
    want = dict(r[:2] for r in map(tuple, examples.fit_sparse(spark, small).collect()))
    got = examples.fit_sparse_custom_loss(spark, small, losses.SQUARED, examples.SPARSE_FIXED).collect()
    assert len(got) == len(want) == 4097 and all(math.isclose(r["value"], want[r["coef"]], abs_tol=1e-12) for r in got)


@pytest.mark.parametrize("loss", [losses.SQUARED, losses.huber(0.5)])
def test_sparse_passes_over_arrays_equal_those_over_columns(spark, loss):
    rows = [(float(i % 7), [i % 5, 5 + i % 3], [0.5 * i, -1.0]) for i in range(50)]
    rows += [(1.0, [], []), (None, [1], [1.0]), (2.0, [1], [None]), (2.0, [1, 2], [1.0])]
    df = spark.createDataFrame([(*row, 8) for row in rows], "label double, indices array<int>, values array<double>, size int")
    models = [LinearModel(np.linspace(-1, 1, 8), 0.25), LinearModel.zeros(8)]
    found = []
    for form in (loss, replace(loss, arrays=None)):
        evaluator, dropped = sparse_evaluator(df, 8, loss=form, check=False)
        assert (evaluator.rows, dropped) == (54, 0)
        found.append([np.hstack(parts) for parts in evaluator.evaluate(models, [True, True])])
        evaluator.release()
    np.testing.assert_allclose(found[0], found[1], rtol=1e-12)
