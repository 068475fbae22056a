"""A model kept current day by day.

Each day's examples train the model that the day before left, and only these: the day's
moments, gathered once for all new days in a single pass, are all that its steps need.
Every day's model is saved as one small record. A later run starts behind the last saved
day and reads no older examples; examples that arrive for a saved day change nothing.
"""

from __future__ import annotations

import datetime
import json

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepwise.functions.vectors import dense_reason
from stepwise.operators.train import FitSpec, LinearModel, MomentEvaluator, merged_moments, descend, with_initial
from stepwise.sinks.tables import write_record

DAY_SCHEMA = "day date, rows bigint, loss_before double, loss_after double, weights array<double>, intercept double"


def _moments_by_day(dim: int):
    """Moments of a task's rows for each day, packed as ``merged_moments`` reads them."""
    import pyarrow as pa

    k = dim + 1

    def run(batches):
        days: dict = {}
        for batch in batches:
            values = np.hstack([batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim),
                                batch["y"].to_numpy(zero_copy_only=False)[:, None]])
            numbers = batch["day"].to_numpy(zero_copy_only=False)
            for day in np.unique(numbers):
                own = values[numbers == day]
                centred = own - own.mean(axis=0)
                part = np.concatenate([(centred.T @ centred).ravel(), own.mean(axis=0), [len(own), 0]])
                days[day] = _packed([days[day], part], k) if day in days else part
        yield pa.RecordBatch.from_arrays([pa.array(list(days), pa.int64()),
                                          pa.array([s.tolist() for s in days.values()], pa.list_(pa.float64()))], ["day", "s"])

    return run


def _packed(parts: list[np.ndarray], k: int) -> np.ndarray:
    n, dropped, mean, products = merged_moments(parts, k)
    return np.concatenate([products.ravel(), mean, [n, dropped]])


def day_moments(examples: DataFrame, dim: int, *, label: str = "label", features: str = "features",
                time: str = "recorded_at") -> dict[int, MomentEvaluator]:
    """Moments of the usable examples of each UTC day (days since 1970), in date order."""
    import pyarrow as pa

    k = dim + 1
    day = F.floor(F.unix_seconds(F.col(time).cast("timestamp")) / 86400)
    usable = examples.where(dense_reason(label, features, dim).isNull() & F.col(time).isNotNull()).select(
        day.alias("day"), F.col(label).cast("double").alias("y"), F.col(features).cast("array<double>").alias("x"))

    def merge(table: pa.Table) -> pa.Table:
        parts = [np.array(s) for s in table["s"].to_pylist()]
        return pa.table({"day": table["day"][:1], "s": pa.array([_packed(parts, k).tolist()], pa.list_(pa.float64()))})

    kind = "day long, s array<double>"
    days = usable.mapInArrow(_moments_by_day(dim), kind).groupBy("day").applyInArrow(merge, kind)
    out = {}
    for row in sorted(days.collect()):
        n, _, mean, products = merged_moments([np.array(row["s"])], k)
        cov = products / n
        out[row["day"]] = MomentEvaluator(n, mean[:dim], mean[dim], cov[:dim, :dim], cov[:dim, dim], cov[dim, dim])
    return out


def saved_days(spark: SparkSession, store: str) -> DataFrame:
    """The model table: one row per trained day with its losses and model."""
    try:
        return spark.read.schema(DAY_SCHEMA).json(f"{store}/days")
    except AnalysisException:
        return spark.createDataFrame([], DAY_SCHEMA)


def retrain_daily(examples: DataFrame, spec: FitSpec, store: str, *, dim: int, time: str = "recorded_at") -> DataFrame:
    """Train through all days after the last one in ``store``; returns :func:`saved_days`.

    The first day starts from ``spec.initial`` or zeros. Every day takes ``spec.steps``
    steps of its own, so the learning rate starts anew.
    """
    spark = examples.sparkSession
    last = saved_days(spark, store).orderBy(F.desc("day")).first()
    model = spec.initial or LinearModel.zeros(dim)
    if last is not None:
        model = LinearModel.of(last["weights"], last["intercept"])
        after = datetime.datetime.combine(last["day"], datetime.time(), datetime.UTC) + datetime.timedelta(days=1)
        examples = examples.where(F.col(time) >= F.timestamp_seconds(F.lit(int(after.timestamp()))))
    for number, moments in day_moments(examples, dim, time=time).items():
        [(before, _, _)] = moments.evaluate([model], [True])
        [(model, _)] = descend(moments, [with_initial(spec, model)])
        [(after, _, _)] = moments.evaluate([model], [True])
        day = (datetime.date(1970, 1, 1) + datetime.timedelta(days=int(number))).isoformat()
        record = {"day": day, "rows": moments.rows, "loss_before": before, "loss_after": after,
                  "weights": model.weights.tolist(), "intercept": model.intercept}
        write_record(spark, json.dumps(record), f"{store}/days", f"{day}.json")
    return saved_days(spark, store)
