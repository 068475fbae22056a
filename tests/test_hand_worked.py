"""Jobs on tables so small that their results can be worked out by hand."""

from __future__ import annotations

import math

import pytest

from stepwise.functions.schedules import step_rate
from stepwise.plans import advertising, examples

NAN = float("nan")


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def ads(spark, tmp_path_factory) -> str:
    """Made-up advertising rows and one saved model: 1 tv + 2 radio + 3 newspaper + 0.5."""
    folder = str(tmp_path_factory.mktemp("ads"))
    _write(spark, folder, "ad_spend", [
        ("151", "A", 1.0, 1.0, 1.0, 7.5),     # predicted 6.5
        ('"152"', "A", 2.0, 0.0, 0.0, 2.5),   # predicted 2.5
        ("150", "B", 0.0, 1.0, 0.0, 0.5),     # predicted 2.5
        ("153", "B", 0.0, 0.0, 1.0, None),    # predicted 3.5, nothing to compare with
        ("154", "A", 1.0, None, 1.0, 1.0),
        ("n/a", "B", 1.0, 1.0, 1.0, 1.0),
    ], "row_id string, market string, tv double, radio double, newspaper double, sales double")
    _write(spark, folder, "start_models", [(1, "ad_spend", [1.0, 2.0, 3.0], 0.5, "2026-01-01 00:00:00")],
           "model_id long, target string, weights array<double>, intercept double, saved_at string")
    return folder


def test_forecasts(spark, ads):
    got = {tuple(r) for r in advertising.predict_ad_spend(spark, ads).collect()}
    assert got == {(151, "A", 6.5), (152, "A", 2.5), (150, "B", 2.5), (153, "B", 3.5)}


def test_losses_of_a_saved_model(spark, ads):
    # Residuals of rows 151 and 152: -1 and 0; without the intercept -1.5 and -0.5.
    row = advertising.holdout_loss(spark, ads).first()
    assert row["test_rows"] == 2
    assert row["holdout_mean"] == pytest.approx(0.25)
    assert row["holdout_ref"] == pytest.approx((1.125 + 0.125) / 50)
    by_market = {tuple(r) for r in advertising.mean_loss_by_market(spark, ads).collect()}
    assert by_market == {("A", 2, 0.25), ("B", 1, 2.0)}


def test_reasons_of_rejected_ad_rows(spark, ads):
    got = {r["row_id"]: r["reason"] for r in advertising.ad_rows_quarantine(spark, ads).collect()}
    assert got == {"n/a": "bad_id", "153": "missing_value", "154": "missing_value"}


def test_reasons_of_rejected_examples(spark, tmp_path):
    folder = str(tmp_path)
    dense = [(1, None, None), (2, NAN, None), (3, 1.0, None), (4, 1.0, [1.0]), (5, 1.0, [None, NAN]),
             (6, 1.0, [NAN, 1.0]), (7, 1.0, [1.0, 1.0])]
    _write(spark, folder, "dense_examples", dense, "example_id long, label double, features array<double>")
    got = {tuple(r) for r in examples.dense_examples_validate(spark, folder, d=2).collect()}
    assert got == {(1, "null_label"), (2, "nan_label"), (3, "null_features"), (4, "bad_length"),
                   (5, "null_element"), (6, "nan_element")}

    sparse = [(1, None, 3, [9], [1.0]), (2, NAN, 3, [9], [1.0]), (3, 1.0, 3, [9], [1.0, 1.0]),
              (4, 1.0, 3, [3, 3], [1.0, 1.0]), (4, 1.0, 3, [3, 3], [1.0, 1.0]), (5, 1.0, 3, [-1], [1.0]),
              (6, 1.0, 3, [1, 1], [None, 1.0]), (7, 1.0, 3, [0, 1], [NAN, None]), (8, 1.0, 3, [0], [NAN]),
              (9, 1.0, 3, [2, 0], [1.0, 1.0]), (10, 1.0, 3, [], [])]
    _write(spark, folder, "sparse_examples", sparse,
           "example_id long, label double, size int, indices array<int>, values array<double>")
    got = sorted(tuple(r) for r in examples.sparse_examples_validate(spark, folder).collect())
    assert got == [(1, "null_label"), (2, "nan_label"), (3, "length_mismatch"), (4, "index_out_of_range"),
                   (5, "index_out_of_range"), (6, "repeated_index"), (7, "null_value"), (8, "nan_value")]


# One example with x = (1, 0, ..., 0) and y = 1. From zeros the first weight and the intercept
# stay equal, so each step of rate e multiplies the residual, at first -1, by 1 - 2e.

@pytest.fixture(scope="module")
def single(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("single"))
    _write(spark, folder, "dense_examples", [(1, 1.0, [1.0] + [0.0] * 19)],
           "example_id long, label double, features array<double>")
    return folder


def _left(spec, steps: int, factor: float = 2.0) -> float:
    """Share of the first residual that is left after ``steps`` steps."""
    return math.prod(1 - factor * step_rate(spec.schedule, spec.rate, t, spec.reg, spec.decay)
                     for t in range(1, steps + 1))


def _check_fit(rows, spec):
    half = (1 - _left(spec, spec.steps)) / 2
    assert {r["coef"]: r["value"] for r in rows} == pytest.approx({-1: half, 0: half} | dict.fromkeys(range(1, 20), 0.0))
    assert {r["steps"] for r in rows} == {spec.steps}


def test_decaying_rate():
    # 0.5 * (1 + 2 * 0.5 * t) ** -1
    assert [step_rate("xu", 0.5, t, 2.0, 1.0) for t in (1, 2, 3)] == pytest.approx([1 / 4, 1 / 6, 1 / 8])


def test_decaying_rate_fit(spark, single):
    _check_fit(examples.fit_xu_schedule(spark, single).collect(), examples.XU_RATE)


def test_stopped_and_resumed_fit(spark, single):
    _check_fit(examples.fit_restart_after_stop(spark, single).collect(), examples.RESTART)


def test_loss_after_every_step(spark, single):
    spec = examples.LOSS_TRACE
    want = [0.5]
    for t in range(1, spec.steps + 1):
        want.append(0.5 * _left(spec, t) ** 2)
        if (want[-2] - want[-1]) / want[-2] < spec.threshold:
            break
    got = sorted(map(tuple, examples.fit_loss_trace(spark, single).collect()))
    assert [step for step, _ in got] == list(range(len(want)))
    assert [loss for _, loss in got] == pytest.approx(want)


def test_penalties_that_keep_and_remove_the_weight(spark, single):
    """A constant above the largest gradient, 1, leaves the intercept alone to fit the label."""
    spec = examples.PATH_SPEC
    rows = examples.lasso_path(spark, single, lams=(0.0, 2.0)).collect()
    half = (1 - _left(spec, spec.steps)) / 2
    got = {(r["lam"], r["coef"]): (r["value"], r["kept"]) for r in rows if r["coef"] < 1}
    assert got[0.0, 0] == (pytest.approx(half), 1) and got[0.0, -1] == (pytest.approx(half), 1)
    assert got[2.0, 0] == (0.0, 0) and got[2.0, -1] == (pytest.approx(1 - _left(spec, spec.steps, 1.0)), 0)
