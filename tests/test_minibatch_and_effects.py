"""Mini-batch fits, channel effects and popular positions of wide models against plain versions."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepwise.operators.least_squares import least_squares_by_group
from stepwise.operators.minibatch import fit_minibatch
from stepwise.operators.train import FitSpec, LinearModel, SparseJoinEvaluator, SparsePassEvaluator, TrainingError, fit_sparse
from stepwise.plans import advertising, examples

SCHEMA = "example_id long, label double, size int, indices array<int>, values array<double>"


def _rows(n: int = 150, dim: int = 12, seed: int = 5) -> list[tuple]:
    """Rows that all store position 0."""
    draw = np.random.default_rng(seed)
    out = []
    for i in range(-30, n - 30):
        at = [0, *(1 + draw.choice(dim - 1, draw.integers(0, 5), replace=False)).tolist()]
        out.append((i, float(draw.normal()), dim, at, draw.normal(size=len(at)).tolist()))
    return out


def _new(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"{name}-") + "/rows"


def _plain_minibatch(rows, dim, batches, passes, rate):
    w, b, t = np.zeros(dim), 0.0, 0
    for _ in range(passes):
        for k in range(batches):
            t += 1
            g, gb, n = np.zeros(dim), 0.0, 0
            for i, y, _, at, values in rows:
                if i % batches == k:
                    apart = w[at] @ np.array(values) + b - y
                    np.add.at(g, at, apart * np.array(values))
                    gb, n = gb + apart, n + 1
            if n:
                w, b = w - rate / t ** 0.5 * g / n, b - rate / t ** 0.5 * gb / n
    return w, b


def test_every_step_reads_the_next_batch(spark):
    rows = [r for r in _rows() if r[0] % 7 != 3]  # batch 3 is empty
    rows += rows[:4]
    unusable = [(1, None, 12, [1], [1.0]), (2, 1.0, 12, [12], [1.0]), (3, 1.0, 13, [1], [1.0]), (None, 1.0, 12, [1], [1.0])]
    spec = FitSpec(steps=21, rate=0.3)
    model = fit_minibatch(spark.createDataFrame(rows + unusable, SCHEMA), spec, _new("batches"), dim=12, batches=7)
    w, b = _plain_minibatch(rows, 12, 7, 3, 0.3)
    np.testing.assert_allclose(np.append(model.weights, model.intercept), np.append(w, b), rtol=1e-9, atol=1e-12)
    assert model.steps == 21


def test_one_batch_is_a_full_fit(spark):
    rows, spec = spark.createDataFrame(_rows(), SCHEMA), FitSpec(steps=6, rate=0.3, penalty="l1", reg=0.02)
    whole = fit_sparse(rows, spec, dim=12).model
    np.testing.assert_allclose(fit_minibatch(rows, spec, _new("one"), dim=12, batches=1).weights, whole.weights, rtol=1e-9, atol=1e-12)
    with pytest.raises(TrainingError):
        fit_minibatch(rows.limit(0), spec, _new("none"), dim=12, batches=2)


def test_the_minibatch_job_equals_a_plain_fit(spark, small):
    rows = spark.read.parquet(f"{small}/sparse_examples.parquet")
    usable = [(r["example_id"], r["label"], r["size"], r["indices"], r["values"]) for r in rows.collect()
              if r["label"] is not None and len(r["indices"]) == len(r["values"]) == len(set(r["indices"])) and max(r["indices"], default=0) < 4096]
    w, b = _plain_minibatch(usable, 4096, 10, 4, 0.5)
    got = {r["coef"]: r["value"] for r in examples.fit_minibatch(spark, small).collect()}
    np.testing.assert_allclose([got[i] for i in range(-1, 4096)], [b, *w], rtol=1e-8, atol=1e-11)


@pytest.mark.parametrize("popular, found", [(1, 0), (6, 1), (10_000, 12)])
def test_popular_positions_change_no_gradient(spark, popular, found):
    data = spark.createDataFrame(_rows(), SCHEMA).select(F.col("label").alias("y"), "indices", "values", F.lit(True).alias("ok"))
    models = [LinearModel(np.linspace(-1, 1, 12), 0.5), LinearModel.zeros(12)]
    joined = SparseJoinEvaluator(data, 150, 12, popular=popular)
    assert len(joined.popular) == found
    if found == 1:  # pairs of the position stored in every row stay out of the shuffled join
        assert joined.popular == {0} and joined.rare_pairs.where("j = 0").count() == 0
    single = SparsePassEvaluator(data, 150, 12)
    for (loss, g, gb), (loss2, g2, gb2) in zip(joined.evaluate(models, [True, True]), single.evaluate(models, [True, True])):
        np.testing.assert_allclose([loss, gb, *g], [loss2, gb2, *g2], rtol=1e-9, atol=1e-12)
    joined.release()
    single.release()


def _plain_effects(x: np.ndarray, y: np.ndarray):
    full = np.column_stack((x, np.ones(len(x))))
    value = np.linalg.lstsq(full, y, rcond=None)[0]
    apart = y - full @ value
    return value, np.sqrt(apart @ apart / (len(y) - full.shape[1]) * np.diag(np.linalg.inv(full.T @ full)))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_channel_effects_equal_least_squares_row_by_row(spark, folder, request):
    data = request.getfixturevalue(folder)
    judged = advertising.without_entry_errors(spark.read.parquet(f"{data}/ad_spend.parquet")).where("reason is null").toPandas()
    got = advertising.ad_channel_effects(spark, data).toPandas().set_index(["market", "coef"])
    assert len(got) == 4 * judged["market"].nunique()
    for market, rows in judged.groupby("market"):
        mine = got.loc[market].loc[[0, 1, 2, -1]]
        assert (mine["rows"] == len(rows)).all()
        if len(rows) < 10:
            assert mine["value"].isna().all() and mine["std_error"].isna().all()
        else:
            value, error = _plain_effects(rows[["tv", "radio", "newspaper"]].to_numpy(), rows["sales"].to_numpy())
            np.testing.assert_allclose(mine["value"], value, rtol=1e-7, atol=1e-9)
            np.testing.assert_allclose(mine["std_error"], error, rtol=1e-7)


def test_columns_that_cannot_be_told_apart(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group in ("free", "constant", "doubled", "few", None):
        for _ in range(3 if group == "few" else 40):
            a, b = draw.normal(size=2).tolist()
            rows.append((group, a * 1e-6, {"constant": 0.1, "doubled": 2 * a + 3}.get(group, b), a + b + float(draw.normal())))
    found = least_squares_by_group(spark.createDataFrame(rows, "g string, a double, b double, y double"), "g", ["a", "b"], "y").collect()
    assert {r["g"] for r in found if r["value"] is not None} == {"free", None}
    assert all((r["value"] is None) == (r["std_error"] is None) for r in found) and len(found) == 15
    value, error = _plain_effects(*np.split(np.array([r[1:] for r in rows if r[0] == "free"]), [2], axis=1)[:1],
                                  np.array([r[3] for r in rows if r[0] == "free"]))
    mine = {r["coef"]: r for r in found if r["g"] == "free"}
    np.testing.assert_allclose([mine[i]["value"] for i in (0, 1, -1)], value, rtol=1e-7)
    np.testing.assert_allclose([mine[i]["std_error"] for i in (0, 1, -1)], error, rtol=1e-7)
