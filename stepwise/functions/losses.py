"""Losses of a prediction ``p`` against a label ``y``, as Spark column functions.

A loss supplies its value ``L(p, y)`` and its derivative ``D(p, y)`` with respect to
``p``. The gradient of the mean loss is then ``mean(D * x)`` for the weights and
``mean(D)`` for the intercept. Both are column expressions, so a custom loss runs
inside the JVM aggregation like the built-in one. A loss may also come as a function of
NumPy arrays, which makes passes over large sparse tables several times faster.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnFn = Callable[[Column, Column], Column]
#: ``(p, y)`` to ``(derivative, value)``.
ArrayFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Loss:
    """A loss as column functions; optionally also as SQL templates over ``{p}`` and
    ``{y}``, which let a training pass be sent to Spark as one SQL statement."""

    name: str
    value: ColumnFn
    derivative: ColumnFn
    value_sql: str | None = None
    derivative_sql: str | None = None
    arrays: ArrayFn | None = None

    @property
    def is_squared(self) -> bool:
        return self is SQUARED


def _squared_value(p: Column, y: Column) -> Column:
    r = p - y
    return F.lit(0.5) * r * r


def _squared_derivative(p: Column, y: Column) -> Column:
    return p - y


def _squared_arrays(p: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    r = p - y
    return r, 0.5 * r * r


# 1/2 (p - y)^2 with derivative p - y.
SQUARED = Loss("squared", _squared_value, _squared_derivative,
               "0.5 * ({p} - {y}) * ({p} - {y})", "({p} - {y})", _squared_arrays)


def _huber(delta: float) -> Loss:
    def value(p: Column, y: Column) -> Column:
        r = p - y
        return F.when(F.abs(r) <= delta, F.lit(0.5) * r * r).otherwise(
            F.lit(delta) * (F.abs(r) - F.lit(0.5 * delta)))

    def derivative(p: Column, y: Column) -> Column:
        r = p - y
        return F.when(F.abs(r) <= delta, r).otherwise(F.lit(delta) * F.signum(r))

    def arrays(p: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        r = p - y
        near = np.abs(r) <= delta
        return np.where(near, r, delta * np.sign(r)), np.where(near, 0.5 * r * r, delta * (np.abs(r) - 0.5 * delta))

    d = f"CAST('{delta!r}' AS DOUBLE)"
    value_sql = (f"CASE WHEN abs({{p}} - {{y}}) <= {d} THEN 0.5 * ({{p}} - {{y}}) * ({{p}} - {{y}}) "
                 f"ELSE {d} * (abs({{p}} - {{y}}) - 0.5 * {d}) END")
    derivative_sql = f"CASE WHEN abs({{p}} - {{y}}) <= {d} THEN {{p}} - {{y}} ELSE {d} * sign({{p}} - {{y}}) END"
    return Loss(f"huber({delta})", value, derivative, value_sql, derivative_sql, arrays)


def huber(delta: float = 1.0) -> Loss:
    """Huber loss: squared near zero, linear beyond ``delta``; robust to outliers."""
    return _huber(float(delta))
