"""Learning-rate schedules: the rate of step ``t`` (counted from 1).

- ``inv_sqrt`` (default): ``rate / sqrt(t)``
- ``constant``: ``rate``
- ``xu``: ``rate * (1 + reg * rate * t) ** (-decay)``; a positive decay shrinks the
  rate (W. Xu, 2011, arXiv:1107.2490). ``reg`` enters only the rate.

A callable ``(rate, t, reg) -> float`` may be passed instead of a name.
"""

from __future__ import annotations

import math
from collections.abc import Callable

Schedule = str | Callable[[float, int, float], float]

NAMES = ("inv_sqrt", "constant", "xu")


def step_rate(schedule: Schedule, rate: float, t: int, reg: float = 0.0,
              decay: float | None = None) -> float:
    if callable(schedule):
        return float(schedule(rate, t, reg))
    if schedule == "inv_sqrt":
        return rate / math.sqrt(t)
    if schedule == "constant":
        return rate
    if schedule == "xu":
        if decay is None:
            raise ValueError("the xu schedule needs a decay exponent")
        return rate * (1.0 + reg * rate * t) ** (-decay)
    raise ValueError(f"unknown learning-rate schedule {schedule!r}")
