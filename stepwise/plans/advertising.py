"""Advertising jobs over ``ad_spend`` (``row_id, market, tv, radio, newspaper, sales``).

The regression job reads headed CSV files, splits rows by row number (not at
random), fits sales on the three spend channels by gradient descent with early
stopping and reports the hold-out loss twice: as a true mean with the intercept,
and in a fixed-divisor form, which leaves the intercept out and
divides by a fixed 50.

Job functions take ``(spark, data_dir)`` and read ``{data_dir}/ad_spend.parquet``
(and ``start_models.parquet`` where a saved model is used); jobs that must leave a
table behind write it under the session's checkpoint folder and return it.
The ``*_SQL`` constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import column_dot
from stepwise.operators import advertising as ads
from stepwise.operators.least_squares import least_squares_by_group
from stepwise.operators.models import load_model, models_frame
from stepwise.operators.ranks import median, value_at_rank
from stepwise.operators.train import (FitSpec, LinearModel, MomentEvaluator, TrainingError, descend,
                                      fit_groups)
from stepwise.plans.descent_sql import AD_ID_SQL, ad_valid_sql, descent_sql, latest_model_sql
from stepwise.session import work_path
from stepwise.sinks.tables import write_table
from stepwise.sources.csv import AD_SCHEMA, ad_rows_with_reason, read_headed_csv
from stepwise.sources.tables import read_table

CUTOFF = 150
# The regression job's settings: zero start, at most 1000 steps, base rate
# 0.0001 decaying as 1/sqrt(t), stop when the relative loss change is below 0.001.
REGRESSION = FitSpec(steps=1000, rate=0.0001, threshold=0.001)
# The fixed-divisor form divides the summed hold-out loss by this fixed count.
REFERENCE_DIVISOR = 50
TARGET = "ad_spend"
DIM = len(ads.FEATURES)


def _ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_spend")


def _model(spark: SparkSession, data_dir: str, model_id: int | None) -> LinearModel:
    return load_model(read_table(spark, data_dir, "start_models"), target=TARGET, model_id=model_id,
                      dim=DIM)


def clean_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-null raw row id with its integer ``id`` (null when invalid)."""
    return ads.clean_row_ids(_ads(spark, data_dir))


def ad_rows_quarantine(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rows the regression job rejects, all columns plus ``reason``, written to a table."""
    out = out or work_path(spark, "ad_quarantine")
    write_table(ads.quarantine(_ads(spark, data_dir)), out)
    return spark.read.parquet(out)


def holdout_split(spark: SparkSession, data_dir: str, cutoff: int = CUTOFF,
                  out: str | None = None) -> DataFrame:
    """Valid rows with ``side`` by row-number cutoff, written as two tables.

    The tables are ``train`` and ``test`` below ``out``. Both exist even if a side has no rows.
    """
    out = out or work_path(spark, "ad_split")
    rows = ads.holdout_split(_ads(spark, data_dir), cutoff)
    train, test = (spark.read.parquet(write_table(rows.where(F.col("side") == side), f"{out}/{side}"))
                   for side in ("train", "test"))
    return train.unionByName(test).select("id", "market", *ads.FEATURES, ads.LABEL, "side")


def labeled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows as ``label, features`` examples in fixed order, unscaled."""
    return ads.labeled_vectors(_ads(spark, data_dir))


def predict_ad_spend(spark: SparkSession, data_dir: str, model_id: int | None = None,
                     out: str | None = None) -> DataFrame:
    """Forecast sales for every row with a valid id and spend: ``id, market, prediction``."""
    model = _model(spark, data_dir, model_id)
    rows = ads.valid_rows(_ads(spark, data_dir), need_label=False)
    out = out or work_path(spark, "ad_predictions")
    write_table(rows.select("id", "market", (column_dot(ads.FEATURES, model.weights)
                                             + F.lit(model.intercept)).alias("prediction")), out)
    return spark.read.parquet(out)


def holdout_metrics(test: DataFrame, model: LinearModel, *, divisor: float = REFERENCE_DIVISOR,
                    use_intercept: bool = False) -> DataFrame:
    """``test_rows, holdout_mean, holdout_ref`` of a model on test rows.

    ``holdout_mean`` is the true mean loss with the intercept; ``holdout_ref`` is the
    summed loss divided by ``divisor``, scored without the intercept unless
    ``use_intercept`` (the fixed-divisor figure by default).
    """
    p = column_dot(ads.FEATURES, model.weights)
    r = p + F.lit(model.intercept) - F.col(ads.LABEL)
    r0 = p + F.lit(model.intercept if use_intercept else 0.0) - F.col(ads.LABEL)
    return test.agg(F.count(F.lit(1)).alias("test_rows"),
                    F.avg(F.lit(0.5) * r * r).alias("holdout_mean"),
                    (F.coalesce(F.sum(F.lit(0.5) * r0 * r0), F.lit(0.0)) / F.lit(float(divisor)))
                    .alias("holdout_ref"))


def holdout_loss(spark: SparkSession, data_dir: str, model_id: int | None = None,
                 cutoff: int = CUTOFF) -> DataFrame:
    """Hold-out loss of a saved model on rows with ``id > cutoff``."""
    model = _model(spark, data_dir, model_id)
    test = ads.valid_rows(_ads(spark, data_dir)).where(F.col("id") > cutoff)
    return holdout_metrics(test, model)


def mean_loss_by_market(spark: SparkSession, data_dir: str, model_id: int | None = None) -> DataFrame:
    """Per market: ``rows`` and mean 1/2 r^2 of a saved model over its valid rows."""
    model = _model(spark, data_dir, model_id)
    r = column_dot(ads.FEATURES, model.weights) + F.lit(model.intercept) - F.col(ads.LABEL)
    return (ads.valid_rows(_ads(spark, data_dir)).groupBy("market")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.lit(0.5) * r * r).alias("loss")))


def fit_per_market(spark: SparkSession, data_dir: str, spec: FitSpec = REGRESSION) -> DataFrame:
    """One model per market with the regression job's settings, over all its valid rows."""
    rows = ads.valid_rows(_ads(spark, data_dir))
    return fit_groups(rows, "market", ads.FEATURES, ads.LABEL, spec)


# ---------------------------------------------------------------------------
# The regression job
# ---------------------------------------------------------------------------

RESULT_SCHEMA = ("w_tv double, w_radio double, w_newspaper double, intercept double, steps int, "
                 "train_rows bigint, test_rows bigint, holdout_ref double, holdout_mean double")


def regression_result(valid: DataFrame, cutoff: int = CUTOFF, spec: FitSpec = REGRESSION) -> dict:
    """Fit on ``id <= cutoff`` and evaluate on the rest, from one scan of ``valid``.

    One grouped aggregation gives the moments of both sides. The train side's drive
    the descent; the test side's give the hold-out losses of the final model, since
    for squared loss the mean loss is a quadratic form in ``(w, b)``.
    """
    side = F.when(F.col("id") <= cutoff, F.lit("train")).otherwise(F.lit("test")).alias("side")
    xs = [F.col(c) for c in ads.FEATURES]
    sums = {r["side"]: r for r in valid.groupBy(side).agg(
        *MomentEvaluator.moment_aggregates(xs, F.col(ads.LABEL))).collect()}
    if "train" not in sums:
        raise TrainingError("no training rows at or below the cutoff")
    train = MomentEvaluator.from_sums(sums["train"], DIM)
    [(model, _)] = descend(train, [spec])
    test_rows, mean, ref = 0, None, 0.0
    if "test" in sums:
        test = MomentEvaluator.from_sums(sums["test"], DIM)
        test_rows = test.rows
        [(mean, _, _)] = test.evaluate([model], [True])
        [(no_b, _, _)] = test.evaluate([LinearModel(model.weights, 0.0)], [True])
        ref = no_b * test_rows / REFERENCE_DIVISOR
    w = model.weights
    return {"w_tv": float(w[0]) + 0.0, "w_radio": float(w[1]) + 0.0, "w_newspaper": float(w[2]) + 0.0,
            "intercept": model.intercept + 0.0, "steps": model.steps, "train_rows": train.rows,
            "test_rows": test_rows, "holdout_ref": ref, "holdout_mean": mean}


def regression_holdout(spark: SparkSession, csv_path: str, out: str | None = None,
                       quarantine_out: str | None = None, cutoff: int = CUTOFF,
                       spec: FitSpec = REGRESSION) -> DataFrame:
    """The regression job: CSV files under ``csv_path`` in, one result row out.

    Rows with a bad id or a missing value are written to ``quarantine_out`` with
    their reason; the result row (weights, intercept, steps, row counts and both
    hold-out losses) is written to ``out`` and returned.
    """
    out = out or work_path(spark, "ad_regression")
    quarantine_out = quarantine_out or work_path(spark, "ad_regression_quarantine")
    rows = ad_rows_with_reason(read_headed_csv(spark, csv_path, AD_SCHEMA)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(rows.where(F.col("reason").isNotNull())
                    .select("row_id", *ads.FEATURES, ads.LABEL, "reason"), quarantine_out)
        result = regression_result(rows.where(F.col("reason").isNull()), cutoff, spec)
    finally:
        rows.unpersist()
    write_table(spark.createDataFrame([result], RESULT_SCHEMA).coalesce(1), out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# The sales model: entry errors set aside, channels on one scale
# ---------------------------------------------------------------------------

SALES = FitSpec(steps=1000, rate=0.1, threshold=0.001)
SALES_SCHEMA = ("w_tv double, w_radio double, w_newspaper double, intercept double, steps int, train_rows bigint, "
                "test_rows bigint, error_rows bigint, holdout_mean double")
# A spend above this many times its channel's median is an entry error.
MEDIAN_LIMIT = 10


def _finite(name: str) -> Column:
    return ~F.isnan(name) & (F.abs(name) != float("inf"))


def entry_error(limits: dict[str, float | None]) -> Column:
    """``not_finite``, ``negative_spend`` or ``spend_too_high``, else null, for a row with all its numbers.

    ``limits`` has the highest plausible spend of each channel, or None where nothing is known.
    """
    finite = reduce(and_, [_finite(name) for name in (*ads.FEATURES, ads.LABEL)])
    negative = reduce(or_, [F.col(name) < 0 for name in ads.FEATURES])
    high = reduce(or_, [F.col(name) > F.lit(limit) for name, limit in limits.items() if limit is not None], F.lit(False))
    return F.when(~finite, "not_finite").when(negative, "negative_spend").when(high, "spend_too_high")


def fit_scaled(train: MomentEvaluator, spec: FitSpec) -> LinearModel:
    """Fit on features with mean 0 and deviation 1, and return the model for the features as they are.

    Scaled moments follow from the unscaled ones, so the rows are not read again. A
    constant feature is 0 throughout and gets no weight.
    """
    deviation = np.sqrt(np.diag(train.cxx))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 0)
    scaled = MomentEvaluator(train.rows, np.zeros(train.dim), train.ybar, train.cxx * np.outer(scale, scale), train.cxy * scale, train.vy)
    [(model, _)] = descend(scaled, [spec])
    weights = model.weights * scale
    return LinearModel(weights, model.intercept - float(weights @ train.xbar), model.steps)


def without_entry_errors(rows: DataFrame) -> DataFrame:
    """Advertising rows with ``id``, numbers as doubles, and the ``reason`` to leave a row out, null for usable ones."""
    numbers = [F.col(name).cast("double").alias(name) for name in (*ads.FEATURES, ads.LABEL)]
    found = ads.with_ids(rows).select("row_id", "market", "id", "reason", *numbers)
    valid = found.where(F.col("reason").isNull())
    middle = {name: median(valid.where(_finite(name)), name) for name in ads.FEATURES}
    reason = F.coalesce("reason", entry_error({name: m and m * MEDIAN_LIMIT for name, m in middle.items()}))
    return found.withColumn("reason", reason)


def ad_sales_model(spark: SparkSession, data_dir: str, quarantine_out: str | None = None, model_out: str | None = None,
                   spec: FitSpec = SALES) -> DataFrame:
    """One usable sales model from all advertising rows: weights for unscaled spend, row counts and hold-out loss.

    Invalid rows and entry errors go to ``quarantine_out`` with their reason. The lower
    row numbers, three quarters of the other rows, train; the rest tell the hold-out loss.
    The model is added to a model table at ``model_out``.
    """
    judged = without_entry_errors(_ads(spark, data_dir))
    write_table(judged.where(F.col("reason").isNotNull()).drop("id"), quarantine_out or work_path(spark, "ad_sales_quarantine"))

    usable = judged.where(F.col("reason").isNull())
    n = usable.count()
    if not n:
        raise TrainingError("no usable training rows")
    cutoff = value_at_rank(usable, "id", -(-3 * n // 4))
    sums = {row["train"]: row for row in usable.groupBy((F.col("id") <= cutoff).alias("train")).agg(
        *MomentEvaluator.moment_aggregates([F.col(name) for name in ads.FEATURES], F.col(ads.LABEL))).collect()}
    train = MomentEvaluator.from_sums(sums[True], DIM)
    model = fit_scaled(train, spec)
    holdout = None
    if False in sums:
        [(holdout, _, _)] = MomentEvaluator.from_sums(sums[False], DIM).evaluate([model], [True])
    write_table(models_frame(spark, TARGET, model), model_out or work_path(spark, "ad_sales_model"))
    errors = judged.where(F.col("reason").isin("not_finite", "negative_spend", "spend_too_high")).count()
    result = (*map(float, model.weights), float(model.intercept), model.steps, train.rows, n - train.rows, errors, holdout)
    return spark.createDataFrame([result], SALES_SCHEMA)


def ad_channel_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel adds to sales in each market: ``market, coef, value, std_error, rows``.

    Least squares over the usable rows (see ``without_entry_errors``); ``coef`` -1 is the
    intercept. Markets with fewer than ten usable rows, or whose channels can't be told
    apart, have null for value and error.
    """
    judged = without_entry_errors(_ads(spark, data_dir))
    return least_squares_by_group(judged.where(F.col("reason").isNull()), "market", ads.FEATURES, ads.LABEL, least_rows=10)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the tables)
# ---------------------------------------------------------------------------

CLEAN_ROW_IDS_SQL = f"SELECT DISTINCT row_id, {AD_ID_SQL} AS id FROM ad_spend WHERE row_id IS NOT NULL"

AD_QUARANTINE_SQL = f"""
SELECT row_id, market, tv, radio, newspaper, sales,
       CASE WHEN {AD_ID_SQL} IS NULL THEN 'bad_id' ELSE 'missing_value' END AS reason
FROM ad_spend
WHERE {AD_ID_SQL} IS NULL OR tv IS NULL OR radio IS NULL OR newspaper IS NULL OR sales IS NULL
"""

HOLDOUT_SPLIT_SQL = f"""
SELECT id, market, tv, radio, newspaper, sales,
       CASE WHEN id <= {CUTOFF} THEN 'train' ELSE 'test' END AS side
FROM ({ad_valid_sql()})
"""

LABELED_VECTORS_SQL = f"SELECT sales AS label, [tv, radio, newspaper] AS features FROM ({ad_valid_sql()})"

PREDICT_AD_SPEND_SQL = f"""
WITH m AS ({latest_model_sql(TARGET, DIM)})
SELECT id, market,
       m.weights[1] * tv + m.weights[2] * radio + m.weights[3] * newspaper + m.intercept AS prediction
FROM ({ad_valid_sql(need_label=False)}), m
"""

HOLDOUT_LOSS_SQL = f"""
WITH m AS ({latest_model_sql(TARGET, DIM)}),
     t AS (SELECT tv, radio, newspaper, sales FROM ({ad_valid_sql()}) WHERE id > {CUTOFF})
SELECT CAST(count(t.sales) AS BIGINT) AS test_rows,
       avg(0.5 * pow(m.weights[1] * tv + m.weights[2] * radio + m.weights[3] * newspaper
                     + m.intercept - sales, 2)) AS holdout_mean,
       coalesce(sum(0.5 * pow(m.weights[1] * tv + m.weights[2] * radio + m.weights[3] * newspaper
                              - sales, 2)), 0) / {REFERENCE_DIVISOR} AS holdout_ref
FROM m LEFT JOIN t ON true
"""

MEAN_LOSS_BY_MARKET_SQL = f"""
WITH m AS ({latest_model_sql(TARGET, DIM)})
SELECT market, CAST(count(*) AS BIGINT) AS rows,
       avg(0.5 * pow(m.weights[1] * tv + m.weights[2] * radio + m.weights[3] * newspaper
                     + m.intercept - sales, 2)) AS loss
FROM ({ad_valid_sql()}), m
GROUP BY market
"""

_AD_XY = "sales AS y, tv AS x0, radio AS x1, newspaper AS x2"

FIT_PER_MARKET_SQL = f"""
WITH fits AS ({descent_sql(f"SELECT market, {_AD_XY} FROM ({ad_valid_sql()})", dim=DIM,
                           steps=REGRESSION.steps, rate=REGRESSION.rate,
                           threshold=REGRESSION.threshold, group="market")}),
     counts AS (SELECT market, CAST(count(*) AS BIGINT) AS rows FROM ({ad_valid_sql()}) GROUP BY market)
SELECT fits.market, coef, value, steps, rows FROM fits JOIN counts USING (market)
"""

_REGRESSION_FIT_SQL = descent_sql(f"SELECT {_AD_XY} FROM ({ad_valid_sql()}) WHERE id <= {CUTOFF}",
                                  dim=DIM, steps=REGRESSION.steps, rate=REGRESSION.rate,
                                  threshold=REGRESSION.threshold)

REGRESSION_HOLDOUT_SQL = f"""
WITH fit AS ({_REGRESSION_FIT_SQL}),
     m AS (SELECT max(value) FILTER (WHERE coef = 0) AS w0, max(value) FILTER (WHERE coef = 1) AS w1,
                  max(value) FILTER (WHERE coef = 2) AS w2, max(value) FILTER (WHERE coef = -1) AS b,
                  max(steps) AS steps FROM fit),
     v AS ({ad_valid_sql()})
SELECT m.w0 AS w_tv, m.w1 AS w_radio, m.w2 AS w_newspaper, m.b AS intercept, m.steps,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE id <= {CUTOFF}) AS train_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM v WHERE id > {CUTOFF}) AS test_rows,
       (SELECT coalesce(sum(0.5 * pow(m.w0 * tv + m.w1 * radio + m.w2 * newspaper - sales, 2)), 0)
        FROM v WHERE id > {CUTOFF}) / {REFERENCE_DIVISOR} AS holdout_ref,
       (SELECT avg(0.5 * pow(m.w0 * tv + m.w1 * radio + m.w2 * newspaper + m.b - sales, 2))
        FROM v WHERE id > {CUTOFF}) AS holdout_mean
FROM m
"""

AD_CSV_SCAN_SQL = f"SELECT id, tv, radio, newspaper, sales FROM ({ad_valid_sql()})"
