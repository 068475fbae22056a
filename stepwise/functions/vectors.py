"""Feature vectors as arrays, dot products with a model, and validity checks.

Dense vectors are ``array<double>``; sparse vectors are parallel ``indices
array<int>`` and ``values array<double>`` arrays with a ``size``. A model's weights
are a driver-side list of floats (the model must fit in one task anyway), placed in
the plan as literals: short dot products are unrolled into plain arithmetic, which
whole-stage code generation compiles, and long ones look weights up in one literal
array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Widest dense vector whose dot product is unrolled into one expression per weight.
UNROLL_LIMIT = 64


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_array(values: Sequence[float]) -> Column:
    """A constant ``array<double>`` from driver-side floats.

    Built from one string literal that Catalyst folds into a single array constant:
    one plan node however long the array, instead of one literal node per element.
    ``repr`` gives the shortest decimal that parses back to the same double.
    """
    text = ",".join(repr(float(v)) for v in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def element(features: Column | str, j: int) -> Column:
    """Element ``j`` (0-based), null when out of range (never an error)."""
    return F.get(col(features), j)


def dense_dot(features: Column | str, weights: Sequence[float]) -> Column:
    """``sum_j w_j * x_j``; null when an element is null or the vector is too short."""
    feats = col(features)
    weights = [float(w) for w in weights]
    if len(weights) <= UNROLL_LIMIT:
        total = F.lit(0.0)
        for j, w in enumerate(weights):
            total = total + element(feats, j) * F.lit(w)
        return total
    lit_w = literal_array(weights)
    return F.aggregate(F.zip_with(feats, lit_w, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


def column_dot(columns: Sequence[Column | str], weights: Sequence[float]) -> Column:
    """Dot product of numeric columns with literal weights, unrolled."""
    total = F.lit(0.0)
    for c, w in zip(columns, weights, strict=True):
        total = total + col(c) * F.lit(float(w))
    return total


def sparse_dot(indices: Column | str, values: Column | str, weights: Sequence[float]) -> Column:
    """``sum over stored pairs of w[index] * value`` for a validated sparse vector."""
    lit_w = literal_array(weights)
    return F.aggregate(
        F.zip_with(col(indices), col(values), lambda i, v: F.get(lit_w, i) * v),
        F.lit(0.0), lambda a, b: a + b)


# Reasons a dense example is left out of training, in the order they are checked.
DENSE_REASONS = ("null_label", "nan_label", "null_features", "bad_length", "null_element",
                 "nan_element")

# Reasons a sparse example is left out of training, in the order they are checked.
SPARSE_REASONS = ("null_label", "nan_label", "length_mismatch", "index_out_of_range",
                  "repeated_index", "null_value", "nan_value")


def dense_reason(label: Column | str, features: Column | str, dim: int) -> Column:
    """First failing check of a dense example, or null when it is usable."""
    y, x = col(label), col(features)
    return (F.when(y.isNull(), F.lit("null_label"))
            .when(F.isnan(y), F.lit("nan_label"))
            .when(x.isNull(), F.lit("null_features"))
            .when(F.size(x) != dim, F.lit("bad_length"))
            .when(F.exists(x, lambda e: e.isNull()), F.lit("null_element"))
            .when(F.exists(x, lambda e: F.isnan(e)), F.lit("nan_element")))


def sparse_reason(label: Column | str, indices: Column | str, values: Column | str,
                  size: Column | str) -> Column:
    """First failing check of a sparse example, or null when it is usable.

    Unordered indices and empty vectors are valid.
    """
    y, idx, val, n = col(label), col(indices), col(values), col(size)
    return (F.when(y.isNull(), F.lit("null_label"))
            .when(F.isnan(y), F.lit("nan_label"))
            .when(idx.isNull() | val.isNull() | (F.size(idx) != F.size(val)), F.lit("length_mismatch"))
            .when(F.exists(idx, lambda i: i.isNull() | (i < 0) | (i >= n)), F.lit("index_out_of_range"))
            .when(F.size(F.array_distinct(idx)) != F.size(idx), F.lit("repeated_index"))
            .when(F.exists(val, lambda v: v.isNull()), F.lit("null_value"))
            .when(F.exists(val, lambda v: F.isnan(v)), F.lit("nan_value")))
