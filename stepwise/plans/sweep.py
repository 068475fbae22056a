"""Run every training run listed in ``fit_settings`` and keep each run's final model.

``fit_settings``: ``setting_id, target, penalty, reg, rate, schedule, decay, max_steps,
threshold, warm_model_id``. The run list and the start models it names are small
configuration tables read to the driver; the training rows never are. Runs on the
same table share its scans: dense tables (``ad_spend`` with three features,
``dense_examples`` with twenty) are trained from one moment pass each, and all
sparse runs step together, one aggregation per step for all of them.

A run whose start model is missing, has the wrong number of weights or a null
intercept, or whose settings name an unknown rule or schedule, fails alone: it is
recorded with its reason and gives no model rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.schedules import NAMES as SCHEDULES
from stepwise.functions.updates import RULES
from stepwise.operators import advertising as ads
from stepwise.operators import scoring
from stepwise.operators.models import check_model
from stepwise.operators.train import FitSpec, LinearModel, dense_evaluator, descend, sparse_evaluator
from stepwise.plans.descent_sql import SPARSE_OK_SQL, ad_valid_sql
from stepwise.session import work_path
from stepwise.sinks.tables import write_table
from stepwise.sources.tables import read_table

# Feature count of each target table.
DIMS = {"ad_spend": 3, "dense_examples": 20, "sparse_examples": 4096}


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def plan_runs(settings: list, models: dict) -> tuple[dict[str, list], list]:
    """Turn settings rows into ``FitSpec`` per target, and failures ``(setting_id, reason)``."""
    runs: dict[str, list] = {}
    failures = []
    for s in settings:
        sid, target = s["setting_id"], s["target"]
        if target not in DIMS:
            failures.append((sid, "unknown_target"))
            continue
        if s["penalty"] not in RULES or s["schedule"] not in SCHEDULES:
            failures.append((sid, "unknown_rule"))
            continue
        decay = None if _missing(s["decay"]) else float(s["decay"])
        if s["schedule"] == "xu" and decay is None:
            failures.append((sid, "missing_decay"))
            continue
        initial = None
        if s["warm_model_id"] is not None:
            row = models.get(s["warm_model_id"])
            reason = check_model(row, dim=DIMS[target])
            if reason is None and row["target"] != target:
                reason = "wrong_target"
            if reason:
                failures.append((sid, reason))
                continue
            initial = LinearModel.of(row["weights"], row["intercept"])
        try:
            spec = FitSpec(steps=int(s["max_steps"]), rate=float(s["rate"]), penalty=s["penalty"],
                           reg=float(s["reg"]), schedule=s["schedule"], decay=decay,
                           threshold=None if _missing(s["threshold"]) else float(s["threshold"]),
                           initial=initial)
        except ValueError:
            failures.append((sid, "bad_setting"))
            continue
        runs.setdefault(target, []).append((sid, spec))
    return runs, failures


def _evaluator(spark: SparkSession, data_dir: str, target: str):
    if target == "ad_spend":
        examples = ads.labeled_vectors(read_table(spark, data_dir, "ad_spend"))
        return dense_evaluator(examples, DIMS[target], check=False)[0]
    if target == "dense_examples":
        return dense_evaluator(read_table(spark, data_dir, target), DIMS[target])[0]
    return sparse_evaluator(read_table(spark, data_dir, target), DIMS[target])[0]


def fit_settings_sweep(spark: SparkSession, data_dir: str, models_out: str | None = None,
                       failures_out: str | None = None) -> DataFrame:
    """Fit every configured run; returns ``setting_id, coef, value, steps``.

    The models are written to ``models_out`` and failed runs with their reason to
    ``failures_out``.
    """
    settings = read_table(spark, data_dir, "fit_settings").collect()
    wanted = sorted({s["warm_model_id"] for s in settings if s["warm_model_id"] is not None})
    models = {}
    if wanted:
        models = {r["model_id"]: r for r in read_table(spark, data_dir, "start_models")
                  .where(F.col("model_id").isin(wanted)).collect()}
    runs, failures = plan_runs(settings, models)
    rows = []
    for target, items in runs.items():
        evaluator = _evaluator(spark, data_dir, target)
        try:
            outcome = descend(evaluator, [spec for _, spec in items])
        finally:
            evaluator.release()
        for (sid, _), (model, _) in zip(items, outcome, strict=True):
            rows += [(sid, c, v, model.steps) for c, v in model.coefficients()]
    models_out = models_out or work_path(spark, "sweep_models")
    failures_out = failures_out or work_path(spark, "sweep_failures")
    write_table(spark.createDataFrame(failures, "setting_id bigint, reason string").coalesce(1), failures_out)
    write_table(spark.createDataFrame(rows, "setting_id bigint, coef int, value double, steps int"),
                models_out)
    return spark.read.parquet(models_out)


def _scored(rows: DataFrame, target: str, models: dict[int, LinearModel]) -> DataFrame:
    """``id, label, found``: all runs' predictions of a row as one array of ``setting_id, prediction``."""
    if target == "ad_spend":
        rows = ads.valid_rows(rows, need_label=False).select(
            "id", F.col(ads.LABEL).alias("label"), F.array(*[F.col(c).cast("double") for c in ads.FEATURES]).alias("features"))
    else:
        rows = rows.withColumn("id", F.col("example_id"))
    one = scoring.sparse_prediction if target == "sparse_examples" else scoring.dense_prediction
    found = F.array(*[F.struct(F.lit(sid).cast("bigint").alias("setting_id"), one(model).alias("prediction"))
                      for sid, model in models.items()])
    scored = rows.select(F.col("id").cast("bigint").alias("id"), F.col("label").cast("double").alias("label"), found.alias("found"))
    return scored.dropDuplicates(["id"]) if target == "sparse_examples" else scored


def predict_with_sweep_models(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every row of each target table scored by every run on it: ``setting_id, id, label, prediction``.

    Each table is read once for all its runs. Failed runs give no rows. Repeated
    advertising rows stay; copies of a sparse example are scored once. The predictions
    are written to ``out``.
    """
    targets = dict(read_table(spark, data_dir, "fit_settings").select("setting_id", "target").collect())
    models: dict[str, dict[int, LinearModel]] = {}
    coefficients = fit_settings_sweep(spark, data_dir).groupBy("setting_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("coef", "value"))), lambda c: c["value"]).alias("values"))
    for sid, values in coefficients.orderBy("setting_id").collect():  # the intercept is number -1 and so comes first
        models.setdefault(targets[sid], {})[sid] = LinearModel.of(values[1:], values[0])
    out = out or work_path(spark, "sweep_predictions")
    for target, runs in models.items():
        scored = _scored(read_table(spark, data_dir, target), target, runs)
        write_table(scored.select("id", "label", F.inline("found")).select("setting_id", "id", "label", "prediction"), f"{out}/target={target}")
    if not models:
        return spark.createDataFrame([], "setting_id bigint, id bigint, label double, prediction double")
    return spark.read.parquet(out).select("setting_id", "id", "label", "prediction")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): every run of fit_settings as one recursive CTE
# ---------------------------------------------------------------------------
# Rows of every target become (position, value) lists, dense rows at positions
# 0..d-1; each state row holds one run's weights as a list, and each step sums
# every row's residual contributions per position, row by row, with the run's
# own rule, schedule, threshold and start model. Runs that fail are left out.

_DENSE_OK = ("label IS NOT NULL AND NOT isnan(label) AND features IS NOT NULL AND len(features) = 20 "
             "AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0")
_e = ("(CASE run.schedule WHEN 'inv_sqrt' THEN run.rate / sqrt(f.t + 1) WHEN 'constant' THEN run.rate "
      "ELSE run.rate * pow(1 + run.reg * run.rate * (f.t + 1), -run.decay) END)")
_g = "(g.gw[i + 1] / c.n)"
_w = "f.w[i + 1]"
_z = f"({_w} - {_e} * {_g})"
_rule = (f"CASE run.penalty WHEN 'none' THEN {_z} WHEN 'l2' THEN ({_w} - {_e} * ({_g} + run.reg * {_w})) "
         f"ELSE sign({_z}) * greatest(0.0, abs({_z}) - run.reg * {_e}) END")
_loss = "(g.loss / c.n)"
_ratio = f"abs((f.lw - {_loss}) / f.lw)"
_stop = (f"CASE WHEN run.threshold IS NULL OR isnan(run.threshold) THEN false WHEN f.t = 0 THEN false "
         f"WHEN f.lw <= 0 THEN true WHEN isnan({_ratio}) THEN true ELSE {_ratio} < run.threshold END")
_resid = ("f.b + coalesce(list_sum(list_transform(range(1, len(indices) + 1), "
          "lambda k: f.w[indices[k] + 1] * vals[k])), 0.0) - y")
SWEEP_SQL = f"""
WITH RECURSIVE
train AS (
  SELECT 'ad_spend' AS target, sales AS y, [0, 1, 2] AS indices, [tv, radio, newspaper] AS vals
  FROM ({ad_valid_sql()})
  UNION ALL
  SELECT 'dense_examples', label, range(0, 20), features FROM dense_examples WHERE {_DENSE_OK}
  UNION ALL
  SELECT 'sparse_examples', label, indices, "values" FROM sparse_examples WHERE size = 4096 AND {SPARSE_OK_SQL}),
counts AS (SELECT target, CAST(count(*) AS DOUBLE) AS n FROM train GROUP BY target),
dims AS (SELECT * FROM (VALUES ('ad_spend', 3), ('dense_examples', 20), ('sparse_examples', 4096)) d(target, dim)),
runs AS (
  SELECT s.setting_id, s.target, s.penalty, s.reg, s.rate, s.schedule, s.decay, s.max_steps, s.threshold,
         d.dim, m.weights AS w0, m.intercept AS b0
  FROM fit_settings s JOIN dims d ON d.target = s.target
  LEFT JOIN start_models m ON m.model_id = s.warm_model_id
  WHERE (s.warm_model_id IS NULL OR (m.model_id IS NOT NULL AND m.target = s.target AND len(m.weights) = d.dim
         AND list_count(m.weights) = d.dim AND m.intercept IS NOT NULL))
    AND s.penalty IN ('none', 'l2', 'l1') AND s.schedule IN ('inv_sqrt', 'constant', 'xu')
    AND NOT (s.schedule = 'xu' AND (s.decay IS NULL OR isnan(s.decay)))),
fit AS (
  SELECT setting_id, 0 AS t,
         coalesce(CAST(w0 AS DOUBLE[]), list_transform(range(dim), lambda i: CAST(0.0 AS DOUBLE))) AS w,
         CAST(coalesce(b0, 0.0) AS DOUBLE) AS b, CAST(NULL AS DOUBLE) AS lw, false AS stop
  FROM runs
  UNION ALL
  SELECT f.setting_id, f.t + 1, list_transform(range(run.dim), lambda i: {_rule}),
         f.b - {_e} * g.gb / c.n, {_loss}, {_stop}
  FROM fit f JOIN runs run ON run.setting_id = f.setting_id JOIN counts c ON c.target = run.target,
  LATERAL (
    WITH rr AS (SELECT indices, vals, {_resid} AS r FROM train WHERE train.target = run.target),
         pairs AS (SELECT unnest(indices) AS j, unnest(vals) AS v, r FROM rr),
         sums AS (SELECT j, sum(v * r) AS c FROM pairs GROUP BY j)
    SELECT (SELECT list(coalesce(sums.c, 0.0) ORDER BY pos.j)
            FROM range(run.dim) pos(j) LEFT JOIN sums ON sums.j = pos.j) AS gw,
           (SELECT sum(r) FROM rr) AS gb, (SELECT sum(0.5 * r * r) FROM rr) AS loss
  ) g
  WHERE NOT f.stop AND f.t < run.max_steps),
last AS (
  SELECT f.setting_id, coalesce(min(f.t) FILTER (WHERE f.stop) - 1, any_value(run.max_steps)) AS steps
  FROM fit f JOIN runs run USING (setting_id) GROUP BY f.setting_id)
SELECT f.setting_id, CAST(generate_subscripts(f.w, 1) - 1 AS INTEGER) AS coef, unnest(f.w) + 0.0 AS value,
       CAST(last.steps AS INTEGER) AS steps
FROM fit f JOIN last ON last.setting_id = f.setting_id AND f.t = last.steps
UNION ALL
SELECT f.setting_id, -1, f.b + 0.0, CAST(last.steps AS INTEGER)
FROM fit f JOIN last ON last.setting_id = f.setting_id AND f.t = last.steps
"""
