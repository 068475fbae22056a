"""Daily retraining and the choice of a penalty against plain row-by-row versions."""

from __future__ import annotations

import datetime
import tempfile
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.operators import daily, selection
from stepwise.operators.train import FitSpec, LinearModel, fit_sparse
from stepwise.plans import examples
from tests.conftest import duck_views


def _usable(con, dim: int) -> dict:
    """Usable dense examples by UTC date."""
    days: dict = {}
    for y, x, at in con.execute("SELECT label, features, recorded_at::TIMESTAMP FROM dense_examples").fetchall():
        if y is not None and y == y and x is not None and len(x) == dim and all(v is not None and v == v for v in x):
            days.setdefault(at.date(), []).append((y, x))
    return days


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_days_equal_descent_row_by_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    w, b, want = np.zeros(20), 0.0, []
    for day, rows in sorted(_usable(duck_views(data), 20).items()):
        y, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
        before = 0.5 * np.mean((x @ w + b - y) ** 2)
        for t in range(1, 21):
            apart = x @ w + b - y
            w, b = w - 0.1 / t ** 0.5 * (x.T @ apart) / len(y), b - 0.1 / t ** 0.5 * apart.mean()
        want.append((day, len(y), before, 0.5 * np.mean((x @ w + b - y) ** 2)))
    got = sorted(map(tuple, examples.retrain_daily(spark, data).collect()))
    assert [r[:2] for r in got] == [r[:2] for r in want]
    np.testing.assert_allclose([r[2:] for r in got], [r[2:] for r in want], rtol=1e-9)


def test_a_later_run_goes_on_after_the_last_saved_day(spark, small):
    rows = spark.read.parquet(f"{small}/dense_examples.parquet")
    days = sorted(d for d, in rows.where("label is not null").select(F.to_date("recorded_at")).distinct().collect())
    cut = F.lit(datetime.datetime.combine(days[len(days) // 2], datetime.time()))
    whole, parts = (tempfile.mkdtemp(prefix="daily-") + "/store" for _ in range(2))
    spec = FitSpec(steps=5, rate=0.1)
    want = sorted(daily.retrain_daily(rows, spec, whole, dim=20).collect())
    first = sorted(daily.retrain_daily(rows.where(F.col("recorded_at") < cut), spec, parts, dim=20).collect())
    assert 0 < len(first) < len(want)
    got = sorted(daily.retrain_daily(rows, spec, parts, dim=20).collect())
    assert got[:len(first)] == first
    np.testing.assert_allclose([r["loss_after"] for r in got], [r["loss_after"] for r in want], rtol=1e-9)
    assert sorted(daily.retrain_daily(rows, spec, parts, dim=20).collect()) == got


def _sparse_rows(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(-40, 160):
        at = draw.choice(12, draw.integers(0, 5), replace=False)
        values = draw.normal(size=len(at))
        label = float(2 * values[at == 3].sum() - values[at == 5].sum() + draw.normal(0, 0.3))
        rows.append((i, label, 12, at.tolist(), values.tolist()))
    rows += [(5, None, 12, [1], [1.0]), (6, 1.0, 12, [12], [1.0]), (7, 1.0, 13, [1], [1.0]), *rows[:3]]
    return spark.createDataFrame(rows, "example_id long, label double, size int, indices array<int>, values array<double>")


def test_losses_equal_those_of_separate_fits(spark):
    rows, spec, penalties = _sparse_rows(spark), FitSpec(steps=15, rate=0.5), [0.0, 0.05, 2.0, 3.0]
    found, model = selection.select_penalty(rows, penalties, spec, dim=12, folds=3)
    usable = [r for r in rows.collect() if r["label"] is not None and r["size"] == 12 and 12 not in r["indices"]]
    fold = F.pmod("example_id", F.lit(3))
    for penalty, loss, _ in found:
        single = replace(spec, penalty="l1", reg=penalty)
        total = 0.0
        for k in range(3):
            own: LinearModel = fit_sparse(rows.where(fold != k), single, dim=12).model
            total += sum(0.5 * (own.intercept + sum(own.weights[i] * v for i, v in zip(r["indices"], r["values"])) - r["label"]) ** 2
                         for r in usable if r["example_id"] % 3 == k)
        assert loss == pytest.approx(total / len(usable), rel=1e-9)
    [chosen] = [p for p, _, best in found if best]
    assert chosen == min(found, key=lambda r: (r[1], -r[0]))[0]
    assert found[2][1] == found[3][1]  # no weight survives either penalty
    np.testing.assert_allclose(model.weights, fit_sparse(rows, replace(spec, penalty="l1", reg=chosen), dim=12).model.weights, atol=1e-12)


def test_equal_losses_choose_the_largest_penalty(spark):
    found, _ = selection.select_penalty(_sparse_rows(spark), [4.0, 9.0, 6.0], FitSpec(steps=3, rate=0.1), dim=12)
    assert [best for *_, best in found] == [False, True, False]


def test_the_selection_job_saves_its_model(spark, small):
    out = tempfile.mkdtemp(prefix="model-") + "/m"
    rows = examples.sparse_penalty_selection(spark, small, out).collect()
    assert [r["lam"] for r in rows] == list(examples.SELECTION_PENALTIES) and sum(r["chosen"] for r in rows) == 1
    assert [len(r["weights"]) for r in spark.read.parquet(out).collect()] == [4096]
