"""Training, scoring and validation jobs over the labelled example tables.

``dense_examples``: ``example_id, label, features array<double> (normally 20 values),
recorded_at``. ``sparse_examples``: ``example_id, label, size, indices, values`` over a
4096-wide space; rows sharing an ``example_id`` are copies. Saved models come from
``start_models``; without an explicit ``model_id`` a job uses the latest saved model
for the table that has the right number of weights and an intercept.

Every fit returns one row per coefficient: ``coef`` (0-based feature position, -1
for the intercept), ``value`` and ``steps`` taken. The module-level ``FitSpec``
constants are the settings each job runs with; the ``*_SQL`` constants state the
same results in DuckDB SQL, fits as row-by-row recursive CTEs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions import losses
from stepwise.functions.updates import lasso_step
from stepwise.functions.vectors import dense_reason, sparse_reason
from stepwise.operators import daily, scoring, selection
from stepwise.operators.checkpointed import fit_resumable
from stepwise.operators.minibatch import fit_minibatch as train_minibatch
from stepwise.operators.models import load_model, models_frame
from stepwise.operators.train import FitSpec, LinearModel, dense_evaluator, fit_dense, gradient_step
from stepwise.operators.train import fit_sparse as train_sparse
from stepwise.plans.descent_sql import (dense_source_sql, descent_sql, latest_model_sql, num,
                                         sparse_descent_sql)
from stepwise.session import work_path
from stepwise.sinks.tables import write_table
from stepwise.sources.tables import read_table

DENSE = "dense_examples"
SPARSE = "sparse_examples"
DENSE_DIM = 20
SPARSE_DIM = 4096

# Settings of the dense fits: base rate 0.1, decaying as 1/sqrt(t) unless stated.
FIXED = FitSpec(steps=100, rate=0.1)
CONVERGE = FitSpec(steps=300, rate=0.1, threshold=0.005)
RIDGE = FitSpec(steps=100, rate=0.1, penalty="l2", reg=0.05)
LASSO = FitSpec(steps=100, rate=0.1, penalty="l1", reg=0.02)
RIDGE_CONVERGE = FitSpec(steps=300, rate=0.1, penalty="l2", reg=0.05, threshold=0.005)
LASSO_CONVERGE = FitSpec(steps=300, rate=0.1, penalty="l1", reg=0.02, threshold=0.005)
CONSTANT_RATE = FitSpec(steps=50, rate=0.05, schedule="constant")
XU_RATE = FitSpec(steps=100, rate=0.1, schedule="xu", reg=0.5, decay=0.75)
WARM = FitSpec(steps=50, rate=0.1)
LOSS_TRACE = FitSpec(steps=300, rate=0.1, threshold=0.005, trace=True)
LASSO_PATH = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2)
PATH_SPEC = FitSpec(steps=100, rate=0.1, penalty="l1")
RESTART = FitSpec(steps=40, rate=0.1)
RESTART_STOPS = (15, 30)
HUBER_DELTA = 1.0
CUSTOM_LOSS = FitSpec(steps=30, rate=0.1)
ELASTIC_MIX = 0.5
GD_STEP_RATE, GD_STEP_RULE, GD_STEP_REG = 0.1, "l1", 0.02
# Sparse fits: base rate 0.5 decaying as 1/sqrt(t).
SPARSE_FIXED = FitSpec(steps=25, rate=0.5)
SPARSE_CUSTOM_LOSS = FitSpec(steps=40, rate=0.5)
SPARSE_LASSO = FitSpec(steps=25, rate=0.5, penalty="l1", reg=0.01)
BATCHES, BATCH_PASSES = 10, 4
MINIBATCH = FitSpec(steps=BATCHES * BATCH_PASSES, rate=0.5)
DAILY = FitSpec(steps=20, rate=0.1)
SELECTION = FitSpec(steps=40, rate=0.5)
SELECTION_PENALTIES = (0.0, 0.003, 0.01, 0.03, 0.1)


def elastic_net_step(w: np.ndarray, g: np.ndarray, lam: float, e: float) -> np.ndarray:
    """A caller-style rule: ridge shrinkage on half the penalty, soft thresholding on the other."""
    return lasso_step(w - e * lam * (1 - ELASTIC_MIX) * w, g, lam * ELASTIC_MIX, e)


CUSTOM_UPDATE = FitSpec(steps=100, rate=0.1, penalty=elastic_net_step, reg=0.05)


def _dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DENSE)


def _sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SPARSE)


def _model(spark: SparkSession, data_dir: str, target: str, dim: int, model_id: int | None, *,
           strict: bool = True) -> LinearModel:
    """A saved model. Fits need exactly ``dim`` weights and an intercept; scoring
    (``strict=False``) takes any model given by id and scores rows it cannot score as
    null. Without an id the latest model fit for the table is used either way."""
    if strict or model_id is None:
        return load_model(read_table(spark, data_dir, "start_models"), target=target, model_id=model_id,
                          dim=dim)
    return load_model(read_table(spark, data_dir, "start_models"), target=target, model_id=model_id,
                      need_intercept=False)


def model_frame(spark: SparkSession, model: LinearModel) -> DataFrame:
    """``coef, value, steps`` rows of one model (its size, not the data's)."""
    rows = [(c, v, model.steps) for c, v in model.coefficients()]
    return spark.createDataFrame(rows, "coef int, value double, steps int")


def _fit(spark: SparkSession, data_dir: str, spec: FitSpec, **kw) -> DataFrame:
    result = fit_dense(_dense(spark, data_dir), spec, dim=DENSE_DIM, **kw)
    return model_frame(spark, result.model)


# --- validation --------------------------------------------------------------

def dense_examples_validate(spark: SparkSession, data_dir: str, out: str | None = None,
                            d: int = DENSE_DIM) -> DataFrame:
    """Dense examples a fit leaves out, with the first failing check, as a quarantine table;
    ``d`` is the expected vector length."""
    bad = (_dense(spark, data_dir)
           .select("example_id", dense_reason("label", "features", d).alias("reason"))
           .where(F.col("reason").isNotNull()))
    out = out or work_path(spark, "dense_quarantine")
    write_table(bad, out)
    return spark.read.parquet(out)


def sparse_examples_validate(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Sparse examples (once per id) a fit leaves out, with the first failing check."""
    # Copies share their reason, so only the failing (id, reason) pairs are deduplicated.
    bad = (_sparse(spark, data_dir)
           .select("example_id", sparse_reason("label", "indices", "values", "size").alias("reason"))
           .where(F.col("reason").isNotNull())
           .dropDuplicates(["example_id"]))
    out = out or work_path(spark, "sparse_quarantine")
    write_table(bad, out)
    return spark.read.parquet(out)


# --- scoring -----------------------------------------------------------------

def predict_dense(spark: SparkSession, data_dir: str, model_id: int | None = None,
                  out: str | None = None) -> DataFrame:
    """``example_id, prediction`` for every dense example, written to a table."""
    model = _model(spark, data_dir, DENSE, DENSE_DIM, model_id, strict=False)
    out = out or work_path(spark, "dense_predictions")
    write_table(scoring.predict_dense(_dense(spark, data_dir), model), out)
    return spark.read.parquet(out)


def predict_sparse(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """``example_id, prediction`` once per sparse example id."""
    model = _model(spark, data_dir, SPARSE, SPARSE_DIM, model_id, strict=False)
    return scoring.predict_sparse(_sparse(spark, data_dir), model)


def mean_loss(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """``rows, loss``: mean 1/2 r^2 of a saved model over the usable dense examples."""
    return scoring.mean_loss_dense(_dense(spark, data_dir),
                                   _model(spark, data_dir, DENSE, DENSE_DIM, model_id, strict=False))


def mean_gradient(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """``coef, g``: mean squared-loss gradient of a saved model over usable dense examples."""
    return scoring.mean_gradient_dense(_dense(spark, data_dir),
                                       _model(spark, data_dir, DENSE, DENSE_DIM, model_id, strict=False))


def mean_gradient_sparse(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """``coef, g`` over all 4096 positions and the intercept, dividing by all usable rows."""
    return scoring.mean_gradient_sparse(_sparse(spark, data_dir),
                                        _model(spark, data_dir, SPARSE, SPARSE_DIM, model_id))


def gd_step(spark: SparkSession, data_dir: str, model_id: int | None = None, rate: float = GD_STEP_RATE,
            rule: str = GD_STEP_RULE, reg: float = GD_STEP_REG) -> DataFrame:
    """``coef, value``: a saved model after one full-batch step with the chosen rule."""
    model = _model(spark, data_dir, DENSE, DENSE_DIM, model_id)
    evaluator, _ = dense_evaluator(_dense(spark, data_dir), DENSE_DIM)
    out = gradient_step(evaluator, model, rate, rule, reg)
    return spark.createDataFrame(out.coefficients(), "coef int, value double")


# --- dense fits ----------------------------------------------------------------

def fit_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain descent for a fixed number of steps from zero; unusable rows are counted and left out."""
    return _fit(spark, data_dir, FIXED)


def fit_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain descent until the relative loss change falls below the threshold."""
    return _fit(spark, data_dir, CONVERGE)


def fit_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge descent for a fixed number of steps; the intercept is not penalised."""
    return _fit(spark, data_dir, RIDGE)


def fit_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso descent (soft thresholding) for a fixed number of steps; exact zeros."""
    return _fit(spark, data_dir, LASSO)


def fit_l2_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge descent with early stopping on the unpenalised mean loss."""
    return _fit(spark, data_dir, RIDGE_CONVERGE)


def fit_l1_converge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso descent with early stopping on the unpenalised mean loss."""
    return _fit(spark, data_dir, LASSO_CONVERGE)


def fit_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain descent with a constant learning rate."""
    return _fit(spark, data_dir, CONSTANT_RATE)


def fit_xu_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain descent with the rate ``e0 * (1 + lam * e0 * t) ** -c``; no penalty."""
    return _fit(spark, data_dir, XU_RATE)


def fit_warm_start(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Plain descent from a saved model; the step counter starts again at 1."""
    start = _model(spark, data_dir, DENSE, DENSE_DIM, model_id)
    return _fit(spark, data_dir, FitSpec(steps=WARM.steps, rate=WARM.rate, initial=start))


def fit_custom_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descent on a caller's loss: here the Huber loss, one aggregation per step."""
    return _fit(spark, data_dir, CUSTOM_LOSS, loss=losses.huber(HUBER_DELTA))


def fit_custom_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descent with a caller's update rule: here an elastic-net step."""
    return _fit(spark, data_dir, CUSTOM_UPDATE)


def fit_loss_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """``step, loss``: the mean training loss after every step of a converging fit (0: start)."""
    result = fit_dense(_dense(spark, data_dir), LOSS_TRACE, dim=DENSE_DIM)
    rows = [(i, float(v)) for i, v in enumerate(result.traces[0])]
    return spark.createDataFrame(rows, "step int, loss double")


def lasso_path(spark: SparkSession, data_dir: str, lams: tuple[float, ...] = LASSO_PATH) -> DataFrame:
    """``lam, coef, value, kept`` for each penalty constant; all fits share one scan."""
    specs = [FitSpec(steps=PATH_SPEC.steps, rate=PATH_SPEC.rate, penalty="l1", reg=lam) for lam in lams]
    result = fit_dense(_dense(spark, data_dir), specs, dim=DENSE_DIM)
    rows = []
    for lam, model in zip(lams, result.models, strict=True):
        kept = int(np.count_nonzero(model.weights))
        rows += [(float(lam), c, v, kept) for c, v in model.coefficients()]
    return spark.createDataFrame(rows, "lam double, coef int, value double, kept int")


def fit_restart_after_stop(spark: SparkSession, data_dir: str, store: str | None = None,
                           stops: tuple[int, ...] = RESTART_STOPS) -> DataFrame:
    """A fixed-step fit that saves every step, interrupted after each of ``stops`` and resumed."""
    store = store or work_path(spark, "resumable_fit")
    examples = _dense(spark, data_dir)
    for stop in stops:
        fit_resumable(examples, RESTART, store, dim=DENSE_DIM, stop_after=stop)
    return model_frame(spark, fit_resumable(examples, RESTART, store, dim=DENSE_DIM))


def retrain_daily(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Train on from day to day: ``day, rows, loss_before, loss_after``, the losses on the day's examples.

    The days' models are kept in ``store``; with the same store a later run takes up new days only.
    """
    days = daily.retrain_daily(_dense(spark, data_dir), DAILY, store or work_path(spark, "daily"), dim=DENSE_DIM)
    return days.select("day", "rows", "loss_before", "loss_after")


# --- sparse fits -------------------------------------------------------------

def fit_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain descent on the 4096-wide sparse examples, one aggregation per step."""
    return model_frame(spark, train_sparse(_sparse(spark, data_dir), SPARSE_FIXED, dim=SPARSE_DIM).model)


def fit_sparse_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso descent on the sparse examples; positions never stored stay exactly 0."""
    return model_frame(spark, train_sparse(_sparse(spark, data_dir), SPARSE_LASSO, dim=SPARSE_DIM).model)


def fit_sparse_custom_loss(spark: SparkSession, data_dir: str, loss: losses.Loss | None = None,
                           spec: FitSpec = SPARSE_CUSTOM_LOSS) -> DataFrame:
    """Descent on the sparse examples with a caller's loss; the Huber loss unless another is given."""
    loss = loss or losses.huber(HUBER_DELTA)
    return model_frame(spark, train_sparse(_sparse(spark, data_dir), spec, dim=SPARSE_DIM, loss=loss).model)


def fit_minibatch(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Mini-batch descent on the sparse examples: four passes over the rows make forty steps."""
    return model_frame(spark, train_minibatch(_sparse(spark, data_dir), MINIBATCH, store or work_path(spark, "batches"),
                                              dim=SPARSE_DIM, batches=BATCHES))


def sparse_penalty_selection(spark: SparkSession, data_dir: str, out: str | None = None,
                             penalties: tuple[float, ...] = SELECTION_PENALTIES) -> DataFrame:
    """Cross-validated loss of each L1 constant: ``lam, loss, chosen``.

    The chosen constant's model, trained on all usable rows, is written to the model table ``out``.
    """
    found, model = selection.select_penalty(_sparse(spark, data_dir), penalties, SELECTION, dim=SPARSE_DIM)
    write_table(models_frame(spark, SPARSE, model), out or work_path(spark, "sparse_model"))
    return spark.createDataFrame(found, "lam double, loss double, chosen boolean")


# --- reference SQL -------------------------------------------------------------

_SRC = dense_source_sql(DENSE, DENSE_DIM)


def _fit_sql(spec: FitSpec, start: str | None = None, output: str = "coefficients") -> str:
    return descent_sql(_SRC, dim=DENSE_DIM, steps=spec.steps, rate=spec.rate, penalty=spec.penalty,
                       reg=spec.reg, schedule=spec.schedule, decay=spec.decay, threshold=spec.threshold,
                       output=output)


FIT_FIXED_SQL = _fit_sql(FIXED)
FIT_CONVERGE_SQL = _fit_sql(CONVERGE)
FIT_L2_SQL = _fit_sql(RIDGE)
FIT_L1_SQL = _fit_sql(LASSO)
FIT_L2_CONVERGE_SQL = _fit_sql(RIDGE_CONVERGE)
FIT_L1_CONVERGE_SQL = _fit_sql(LASSO_CONVERGE)
FIT_SCHEDULE_SQL = _fit_sql(CONSTANT_RATE)
FIT_XU_SCHEDULE_SQL = _fit_sql(XU_RATE)
FIT_LOSS_TRACE_SQL = _fit_sql(LOSS_TRACE, output="trace")
FIT_RESTART_SQL = _fit_sql(RESTART)


FIT_WARM_START_SQL = descent_sql(_SRC, dim=DENSE_DIM, steps=WARM.steps, rate=WARM.rate,
                                 start_sql=latest_model_sql(DENSE, DENSE_DIM))

_HUBER = losses.huber(HUBER_DELTA)
FIT_CUSTOM_LOSS_SQL = descent_sql(_SRC, dim=DENSE_DIM, steps=CUSTOM_LOSS.steps, rate=CUSTOM_LOSS.rate,
                                  derivative_sql=_HUBER.derivative_sql, loss_sql=_HUBER.value_sql)


def _elastic_sql(w: str, g: str, lam: str, e: str) -> str:
    shrunk = f"({w} - {e} * {lam} * {num(1 - ELASTIC_MIX)} * {w})"
    z = f"({shrunk} - {e} * {g})"
    return f"(sign({z}) * greatest(0.0, abs({z}) - {lam} * {num(ELASTIC_MIX)} * {e}))"


FIT_CUSTOM_UPDATE_SQL = descent_sql(_SRC, dim=DENSE_DIM, steps=CUSTOM_UPDATE.steps, rate=CUSTOM_UPDATE.rate,
                                    penalty=_elastic_sql, reg=CUSTOM_UPDATE.reg)

LASSO_PATH_SQL = "\nUNION ALL\n".join(
    f"SELECT {num(lam)} AS lam, coef, value, CAST(count(*) FILTER (WHERE coef >= 0 AND value <> 0) "
    f"OVER () AS INTEGER) AS kept FROM ("
    + descent_sql(_SRC, dim=DENSE_DIM, steps=PATH_SPEC.steps, rate=PATH_SPEC.rate, penalty="l1", reg=lam)
    + ")"
    for lam in LASSO_PATH)

FIT_SPARSE_SQL = sparse_descent_sql(dim=SPARSE_DIM, steps=SPARSE_FIXED.steps, rate=SPARSE_FIXED.rate)
FIT_SPARSE_L1_SQL = sparse_descent_sql(dim=SPARSE_DIM, steps=SPARSE_LASSO.steps, rate=SPARSE_LASSO.rate,
                                       penalty="l1", reg=SPARSE_LASSO.reg)

_DENSE_MODEL = latest_model_sql(DENSE, DENSE_DIM)
_SPARSE_MODEL = latest_model_sql(SPARSE, SPARSE_DIM)
_DENSE_OK = ("label IS NOT NULL AND NOT isnan(label) AND features IS NOT NULL AND len(features) = 20 "
             "AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0")

DENSE_VALIDATE_SQL = """
SELECT example_id, CASE WHEN label IS NULL THEN 'null_label' WHEN isnan(label) THEN 'nan_label'
  WHEN features IS NULL THEN 'null_features' WHEN len(features) <> 20 THEN 'bad_length'
  WHEN len(list_filter(features, lambda v: v IS NULL)) > 0 THEN 'null_element'
  ELSE 'nan_element' END AS reason
FROM dense_examples WHERE NOT coalesce(""" + _DENSE_OK + """, false)
"""

_SPARSE_REASON = """CASE WHEN label IS NULL THEN 'null_label' WHEN isnan(label) THEN 'nan_label'
  WHEN len(indices) <> len("values") THEN 'length_mismatch'
  WHEN len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) > 0 THEN 'index_out_of_range'
  WHEN len(list_distinct(indices)) <> len(indices) THEN 'repeated_index'
  WHEN len(list_filter("values", lambda v: v IS NULL)) > 0 THEN 'null_value'
  WHEN len(list_filter("values", lambda v: isnan(v))) > 0 THEN 'nan_value' END"""

SPARSE_VALIDATE_SQL = f"""
SELECT example_id, reason FROM (
  SELECT example_id, {_SPARSE_REASON} AS reason
  FROM (SELECT DISTINCT ON (example_id) * FROM sparse_examples))
WHERE reason IS NOT NULL
"""

PREDICT_DENSE_SQL = f"""
WITH m AS ({_DENSE_MODEL})
SELECT example_id,
       CASE WHEN features IS NOT NULL AND len(features) = len(m.weights)
            THEN list_sum(list_transform(range(1, len(m.weights) + 1),
                                         lambda j: features[j] * m.weights[j]))
                 + CASE WHEN len(list_filter(features, lambda v: v IS NULL)) > 0 THEN NULL ELSE 0 END
                 + m.intercept END AS prediction
FROM dense_examples, m
"""

PREDICT_SPARSE_SQL = f"""
WITH m AS ({_SPARSE_MODEL})
SELECT example_id,
       CASE WHEN len(indices) = len("values") AND size = len(m.weights)
             AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) = 0
             AND len(list_distinct(indices)) = len(indices)
             AND len(list_filter("values", lambda v: v IS NULL)) = 0
            THEN m.intercept + coalesce(list_sum(list_transform(range(1, len(indices) + 1),
                        lambda p: m.weights[indices[p] + 1] * "values"[p])), 0) END AS prediction
FROM (SELECT DISTINCT ON (example_id) * FROM sparse_examples), m
"""

MEAN_LOSS_SQL = f"""
WITH m AS ({_DENSE_MODEL})
SELECT CAST(count(*) AS BIGINT) AS rows,
       avg(0.5 * pow(list_sum(list_transform(range(1, 21), lambda j: features[j] * m.weights[j]))
                     + m.intercept - label, 2)) AS loss
FROM dense_examples, m WHERE {_DENSE_OK}
"""

MEAN_GRADIENT_SQL = f"""
WITH m AS ({_DENSE_MODEL}),
     r AS (SELECT features, list_sum(list_transform(range(1, 21), lambda j: features[j] * m.weights[j]))
                            + m.intercept - label AS r
           FROM dense_examples, m WHERE {_DENSE_OK}),
     g AS (SELECT unnest(range(0, 20)) AS coef, unnest(features) * r AS c FROM r
           UNION ALL SELECT -1 AS coef, r AS c FROM r)
SELECT CAST(coef AS INTEGER) AS coef, avg(c) AS g FROM g GROUP BY coef
"""

_SPARSE_OK = ("label IS NOT NULL AND NOT isnan(label) AND len(indices) = len(\"values\") AND size = 4096 "
              "AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) = 0 "
              "AND len(list_distinct(indices)) = len(indices) "
              "AND len(list_filter(\"values\", lambda v: v IS NULL OR isnan(v))) = 0")

MEAN_GRADIENT_SPARSE_SQL = f"""
WITH m AS ({_SPARSE_MODEL}),
     r AS (SELECT indices, "values",
                  m.intercept + coalesce(list_sum(list_transform(range(1, len(indices) + 1),
                        lambda p: m.weights[indices[p] + 1] * "values"[p])), 0) - label AS r
           FROM sparse_examples, m WHERE {_SPARSE_OK}),
     n AS (SELECT count(*) AS n FROM r),
     pairs AS (SELECT unnest(indices) AS coef, unnest("values") * r AS c FROM r
               UNION ALL SELECT -1 AS coef, r AS c FROM r),
     sums AS (SELECT coef, sum(c) AS s FROM pairs GROUP BY coef),
     positions AS (SELECT unnest(range(-1, 4096)) AS coef)
SELECT CAST(p.coef AS INTEGER) AS coef, coalesce(s.s, 0) / n.n AS g
FROM positions p CROSS JOIN n LEFT JOIN sums s ON s.coef = p.coef
WHERE n.n > 0
"""

_GD_UPDATE = {"none": "w - {e} * g", "l2": "w - {e} * (g + {lam} * w)",
              "l1": "sign(w - {e} * g) * greatest(0.0, abs(w - {e} * g) - {lam} * {e})"}

GD_STEP_SQL = f"""
WITH m AS ({_DENSE_MODEL}),
     r AS (SELECT features, list_sum(list_transform(range(1, 21), lambda j: features[j] * m.weights[j]))
                            + m.intercept - label AS r
           FROM dense_examples, m WHERE {_DENSE_OK}),
     g AS (SELECT coef, avg(c) AS g FROM (
             SELECT unnest(range(0, 20)) AS coef, unnest(features) * r AS c FROM r
             UNION ALL SELECT -1 AS coef, r AS c FROM r) GROUP BY coef),
     cur AS (SELECT unnest(range(0, 20)) AS coef, unnest(weights) AS w FROM m
             UNION ALL SELECT -1 AS coef, intercept AS w FROM m)
SELECT CAST(coef AS INTEGER) AS coef,
       CASE WHEN coef = -1 THEN w - {num(GD_STEP_RATE)} * g
            ELSE {_GD_UPDATE[GD_STEP_RULE].format(e=num(GD_STEP_RATE), lam=num(GD_STEP_REG))} END + 0.0 AS value
FROM cur JOIN g USING (coef)
"""
