"""Ordinary least squares with standard errors, one regression per group."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepwise.operators.train import MomentEvaluator

#: Columns whose correlation matrix has an eigenvalue below this can't be told apart.
LEAST_EIGENVALUE = 1e-10


def coefficients(n: int, xbar: np.ndarray, ybar: float, cxx: np.ndarray, cxy: np.ndarray,
                 vy: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Weights then intercept, and their standard errors; None if more than one solution fits.

    Works on the correlation matrix, so that a column's unit changes only its own figures.
    """
    deviation = np.sqrt(np.diag(cxx))
    if n <= len(xbar) + 1 or not (deviation > 0).all():
        return None
    size, directions = np.linalg.eigh(cxx / np.outer(deviation, deviation))
    if size[0] < LEAST_EIGENVALUE:
        return None
    inverse = (directions / size) @ directions.T / np.outer(deviation, deviation)
    weights = inverse @ cxy
    unexplained = max(vy - 2 * weights @ cxy + weights @ cxx @ weights, 0.0)
    spread = np.append(np.diag(inverse), 1 + xbar @ inverse @ xbar)
    return np.append(weights, ybar - weights @ xbar), np.sqrt(unexplained / (n - len(xbar) - 1) * spread)


def least_squares_by_group(rows: DataFrame, key: str, columns: Sequence[str], label: str, least_rows: int = 0) -> DataFrame:
    """Regress ``label`` on ``columns`` in every group: ``key, coef, value, std_error, rows``.

    ``coef`` numbers the columns from 0; -1 is the intercept. Value and error are null for
    groups with fewer than ``least_rows`` rows, too few to have errors, or without a unique
    solution. Rows are summed up inside each task before the shuffle, so a group with most
    of the rows sends one row per task; the regressions then need one row per group.
    """
    d = len(columns)
    sums = rows.groupBy(key).agg(*MomentEvaluator.moment_aggregates([F.col(c) for c in columns], F.col(label)))
    schema = f"`{key}` {rows.schema[key].dataType.simpleString()}, coef int, value double, std_error double, rows bigint"

    def solve(batches):
        import pyarrow as pa

        for batch in batches:
            out = []
            for row in batch.to_pylist():
                found = None
                if row["n"] >= least_rows:
                    group = MomentEvaluator.from_sums(row, d)
                    found = coefficients(group.rows, group.xbar, group.ybar, group.cxx, group.cxy, group.vy)
                values, errors = ([None] * (d + 1),) * 2 if found is None else (part.tolist() for part in found)
                out += zip([row[key]] * (d + 1), [*range(d), -1], values, errors, [row["n"]] * (d + 1))
            names, kinds = (key, "coef", "value", "std_error", "rows"), (batch.schema.field(key).type, pa.int32(), pa.float64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names)

    return sums.where(F.col("n") > 0).mapInArrow(solve, schema)
