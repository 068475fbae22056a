"""The settings sweep: run planning, failures and agreement with single fits."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stepwise.operators import scoring
from stepwise.operators.advertising import labeled_vectors
from stepwise.operators.train import FitSpec, LinearModel, fit_dense
from stepwise.plans import advertising, examples, sweep
from stepwise.plans.sweep import plan_runs
from tests.conftest import close


def _setting(**kw):
    base = {"setting_id": 1, "target": "dense_examples", "penalty": "none", "reg": 0.0, "rate": 0.1,
            "schedule": "inv_sqrt", "decay": None, "max_steps": 5, "threshold": None, "warm_model_id": None}
    base.update(kw)
    return base


def test_planning_records_failures():
    models = {7: {"weights": [0.0] * 20, "intercept": None, "target": "dense_examples"},
              8: {"weights": [0.0] * 3, "intercept": 1.0, "target": "ad_spend"},
              9: {"weights": [0.0] * 20, "intercept": 1.0, "target": "dense_examples"}}
    settings = [_setting(setting_id=1, warm_model_id=7), _setting(setting_id=2, warm_model_id=8),
                _setting(setting_id=3, warm_model_id=99), _setting(setting_id=4, penalty="l3"),
                _setting(setting_id=5, schedule="xu"), _setting(setting_id=6, warm_model_id=9),
                _setting(setting_id=7, threshold=float("nan"), decay=float("nan"))]
    runs, failures = plan_runs(settings, models)
    assert dict(failures) == {1: "null_intercept", 2: "weight_count", 3: "missing_model", 4: "unknown_rule",
                              5: "missing_decay"}
    [(sid6, spec6), (sid7, spec7)] = runs["dense_examples"]
    assert (sid6, sid7) == (6, 7) and spec6.initial.intercept == 1.0 and spec7.threshold is None


def test_sweep_runs_equal_single_fits(spark, small):
    from stepwise.plans.sweep import fit_settings_sweep
    got = {}
    for r in fit_settings_sweep(spark, small).collect():
        got.setdefault(r["setting_id"], {})[r["coef"]] = (r["value"], r["steps"])
    settings = {r["setting_id"]: r for r in spark.read.parquet(f"{small}/fit_settings.parquet").collect()}
    models = {r["model_id"]: r for r in spark.read.parquet(f"{small}/start_models.parquet").collect()}
    checked = 0
    for sid, s in settings.items():
        if s["target"] == "sparse_examples" or sid not in got:
            continue
        initial = None
        if s["warm_model_id"] is not None:
            m = models[s["warm_model_id"]]
            initial = LinearModel.of(m["weights"], m["intercept"])
        threshold = None if s["threshold"] is None or math.isnan(s["threshold"]) else s["threshold"]
        decay = None if s["decay"] is None or math.isnan(s["decay"]) else s["decay"]
        spec = FitSpec(steps=s["max_steps"], rate=s["rate"], penalty=s["penalty"], reg=s["reg"],
                       schedule=s["schedule"], decay=decay, threshold=threshold, initial=initial)
        if s["target"] == "ad_spend":
            model = fit_dense(labeled_vectors(spark.read.parquet(f"{small}/ad_spend.parquet")), spec, dim=3,
                              check=False).model
        else:
            model = fit_dense(spark.read.parquet(f"{small}/dense_examples.parquet"), spec, dim=20).model
        for c, v in model.coefficients():
            value, steps = got[sid][c]
            assert steps == model.steps
            assert (math.isnan(v) and math.isnan(value)) or value == v or math.isclose(value, v, rel_tol=1e-12)
        checked += 1
    assert checked >= 6


def test_sweep_matches_its_sql(spark, small):
    from conftest import assert_matches_sql, duck_views
    from stepwise.plans.sweep import SWEEP_SQL, fit_settings_sweep
    assert_matches_sql(fit_settings_sweep(spark, small), duck_views(small), SWEEP_SQL, rel=1e-9, abs_=1e-9)


def test_every_run_scores_its_whole_table(spark, small):
    rows = sweep.predict_with_sweep_models(spark, small).persist()
    found = {r["setting_id"]: r for r in rows.groupBy("setting_id").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id", "label").cast("decimal(20,0)")).alias("same")).collect()}
    models = {}
    for sid, coef, value, _ in sweep.fit_settings_sweep(spark, small).collect():
        models.setdefault(sid, {})[coef] = value
    assert found.keys() == models.keys()
    targets = dict(spark.read.parquet(f"{small}/fit_settings.parquet").select("setting_id", "target").collect())
    single = {"ad_spend": advertising.predict_ad_spend, "dense_examples": examples.predict_dense, "sparse_examples": examples.predict_sparse}
    for target, job in single.items():
        runs = [found[sid] for sid in found if targets[sid] == target]
        assert {r["n"] for r in runs} == {job(spark, small).count()} and len({r["same"] for r in runs}) == 1
    # One run of each example table against its single-model job.
    tables = {"dense_examples": scoring.predict_dense, "sparse_examples": scoring.predict_sparse}
    for target, predict in tables.items():
        sid = min(s for s in found if targets[s] == target)
        weights = [models[sid][i] for i in range(len(models[sid]) - 1)]
        want = dict(predict(spark.read.parquet(f"{small}/{target}.parquet"), LinearModel.of(weights, models[sid][-1])).collect())
        got = dict(rows.where(F.col("setting_id") == sid).select("id", "prediction").collect())
        assert got.keys() == want.keys() and all(close(got[i], want[i]) for i in want)
    rows.unpersist()
