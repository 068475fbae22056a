"""Weight-update rules ``U(w, g, lam, e) -> new weights``.

The intercept never goes through a rule: it is always ``b - e * g_b``.

- ``none``: ``w - e*g``; ``lam`` is ignored.
- ``l2``:   ``w - e*(g + lam*w)``, the step of the penalty ``lam/2 * |w|^2``.
- ``l1``:   soft thresholding: ``z = w - e*g``, then ``sign(z) * max(0, |z| - lam*e)``,
  which gives exact zeros.

Any callable with the same signature, working on NumPy arrays, may be passed instead.
Results are normalised so that a zero weight is ``0.0``, never ``-0.0``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Rule = Callable[[np.ndarray, np.ndarray, float, float], np.ndarray]


def plain_step(w: np.ndarray, g: np.ndarray, lam: float, e: float) -> np.ndarray:
    return w - e * g


def ridge_step(w: np.ndarray, g: np.ndarray, lam: float, e: float) -> np.ndarray:
    return w - e * (g + lam * w)


def lasso_step(w: np.ndarray, g: np.ndarray, lam: float, e: float) -> np.ndarray:
    z = w - e * g
    return np.sign(z) * np.maximum(0.0, np.abs(z) - lam * e)


RULES: dict[str, Rule] = {"none": plain_step, "l2": ridge_step, "l1": lasso_step}


def resolve(penalty: str | Rule) -> Rule:
    if callable(penalty):
        return penalty
    try:
        return RULES[penalty]
    except KeyError:
        raise ValueError(f"unknown penalty {penalty!r}; expected one of {sorted(RULES)}") from None


def apply_rule(rule: Rule, w: np.ndarray, g: np.ndarray, lam: float, e: float) -> np.ndarray:
    new = np.asarray(rule(w, g, lam, e), dtype=np.float64)
    if new.shape != w.shape:
        raise ValueError(f"update rule returned shape {new.shape}, expected {w.shape}")
    return new + 0.0
