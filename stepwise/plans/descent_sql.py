"""Reference SQL for gradient-descent fits, as DuckDB recursive CTEs.

These state what a fit returns the slow, literal way: every step aggregates the
residuals of every training row at the current weights, with no moment algebra,
so they check the Spark jobs rather than mirror them. One state row per step (and
per group) carries ``t``, the weights, the intercept, ``lw`` (the mean loss of the
previous step's weights, computed in the same aggregate as the gradient) and
``stop``, the stopping decision for the previous step.

The source query must return ``y`` and ``x0..x{d-1}`` (and the group column).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence


def num(x: float) -> str:
    """A DOUBLE literal that parses to exactly ``x`` (plain decimals would be DECIMAL)."""
    return f"'{float(x)!r}'::DOUBLE"


def rate_sql(schedule: str, rate: float, step: str, reg: float = 0.0, decay: float | None = None) -> str:
    if schedule == "inv_sqrt":
        return f"({num(rate)} / sqrt({step}))"
    if schedule == "constant":
        return num(rate)
    if schedule == "xu":
        return f"({num(rate)} * pow(1 + {num(reg)} * {num(rate)} * {step}, -{num(decay)}))"
    raise ValueError(schedule)


SqlRule = Callable[[str, str, str, str], str]


def rule_sql(penalty: str | SqlRule, w: str, g: str, lam: str, e: str) -> str:
    if callable(penalty):
        return penalty(w, g, lam, e)
    if penalty == "none":
        return f"({w} - {e} * {g})"
    if penalty == "l2":
        return f"({w} - {e} * ({g} + {lam} * {w}))"
    if penalty == "l1":
        z = f"({w} - {e} * {g})"
        return f"(sign({z}) * greatest(0.0, abs({z}) - {lam} * {e}))"
    raise ValueError(penalty)


def descent_sql(source_sql: str, *, dim: int, steps: int, rate: float, penalty: str | SqlRule = "none",
                reg: float = 0.0, schedule: str = "inv_sqrt", decay: float | None = None,
                threshold: float | None = None, start: tuple[Sequence[float], float] | None = None,
                start_sql: str | None = None, group: str | None = None, output: str = "coefficients",
                derivative_sql: str = "({p} - {y})", loss_sql: str = "0.5 * ({p} - {y}) * ({p} - {y})") -> str:
    """SQL for one fit (per group): ``output`` is ``coefficients`` (``[group,] coef,
    value, steps``) or ``trace`` (``step, loss`` for steps 0..T).

    ``start_sql`` selects a start model (``weights``, ``intercept``) instead of the
    literal ``start``; ``derivative_sql`` and ``loss_sql`` are the loss's templates
    over the prediction ``{p}`` and the label ``{y}`` (squared loss by default)."""
    d = dim
    ws = [f"w{j}" for j in range(d)]
    init_w, init_b = start if start is not None else ([0.0] * d, 0.0)
    pred = "(" + " + ".join([f"f.w{j} * x{j}" for j in range(d)] + ["f.b"]) + ")"
    r = derivative_sql.format(p=pred, y="y")
    step = "(f.t + 1)"
    e = rate_sql(schedule, rate, step, reg, decay)
    lam = num(reg)
    updates = [rule_sql(penalty, f"f.w{j}", f"avg({r} * x{j})", lam, e) + f" AS w{j}" for j in range(d)]
    loss = f"avg({loss_sql.format(p=pred, y='y')})"
    if threshold is None:
        stop = "false"
    else:
        ratio = f"abs((f.lw - {loss}) / f.lw)"
        stop = (f"CASE WHEN f.t = 0 THEN false WHEN f.lw <= 0 THEN true WHEN isnan({ratio}) THEN true "
                f"ELSE {ratio} < {num(threshold)} END")
    extra = 1 if output == "trace" else 0
    g_sel = f"{group}, " if group else ""
    g_f = f"f.{group}, " if group else ""
    join = f"JOIN train ON train.{group} = f.{group}" if group else ", train"
    state_cols = ", ".join([f"f.{c}" for c in ["t", *ws, "b", "lw", "stop"]])
    if start_sql is not None:
        init_cols = ", ".join([f"CAST(weights[{j + 1}] AS DOUBLE) AS w{j}" for j in range(d)])
        init_b_sql = "CAST(intercept AS DOUBLE)"
        init_from = f"({start_sql})"
    else:
        init_cols = ", ".join([f"{num(v)} AS w{j}" for j, v in enumerate(init_w)])
        init_b_sql = num(init_b)
        init_from = f"(SELECT DISTINCT {group} FROM train)" if group else "(SELECT 1)"
    body = f"""
WITH RECURSIVE train AS ({source_sql}),
fit AS (
  SELECT {g_sel}0 AS t, {init_cols}, {init_b_sql} AS b, CAST(NULL AS DOUBLE) AS lw, false AS stop
  FROM {init_from}
  UNION ALL
  SELECT {g_f}f.t + 1 AS t, {", ".join(updates)}, f.b - {e} * avg({r}) AS b,
         {loss} AS lw, {stop} AS stop
  FROM fit f {join}
  WHERE NOT f.stop AND f.t < {steps + extra}
  GROUP BY {g_f}{state_cols}
),
last AS (
  SELECT {g_sel}coalesce(min(t) FILTER (WHERE stop) - 1, {steps}) AS steps
  FROM fit {"GROUP BY " + group if group else ""}
)"""
    if output == "trace":
        return body + f"""
SELECT CAST(f.t - 1 AS INTEGER) AS step, f.lw AS loss
FROM fit f, last
WHERE f.t >= 1 AND f.t - 1 <= last.steps
"""
    coefs = ", ".join([str(j) for j in range(d)] + ["-1"])
    vals = ", ".join([f"f.w{j}" for j in range(d)] + ["f.b"])
    on = f"f.{group} = last.{group} AND " if group else ""
    return body + f"""
SELECT {g_f}CAST(unnest([{coefs}]) AS INTEGER) AS coef, unnest([{vals}]) + 0.0 AS value,
       CAST(last.steps AS INTEGER) AS steps
FROM fit f JOIN last ON {on}f.t = last.steps
"""


def dense_source_sql(table: str = "dense_examples", dim: int = 20) -> str:
    """Usable dense examples as ``y, x0..x{d-1}``."""
    xs = ", ".join(f"features[{j + 1}] AS x{j}" for j in range(dim))
    return (f"SELECT label AS y, {xs} FROM {table} WHERE label IS NOT NULL AND NOT isnan(label) "
            f"AND features IS NOT NULL AND len(features) = {dim} "
            f"AND len(list_filter(features, lambda v: v IS NULL OR isnan(v))) = 0")


# A valid advertising row id: quotes deleted, an optional sign and digits, 32 bits.
AD_ID_SQL = ("CASE WHEN regexp_full_match(replace(row_id, '\"', ''), '[+-]?[0-9]+') "
             "THEN TRY_CAST(replace(row_id, '\"', '') AS INTEGER) END")


def ad_valid_sql(columns: str = "*", need_label: bool = True) -> str:
    label = " AND sales IS NOT NULL" if need_label else ""
    return (f"SELECT {columns} FROM (SELECT *, {AD_ID_SQL} AS id FROM ad_spend) "
            f"WHERE id IS NOT NULL AND tv IS NOT NULL AND radio IS NOT NULL AND newspaper IS NOT NULL{label}")


def latest_model_sql(target: str, dim: int) -> str:
    """The latest saved model for ``target`` with ``dim`` weights, no null, and an intercept."""
    return (f"SELECT weights, intercept FROM start_models WHERE target = '{target}' "
            f"AND len(weights) = {dim} AND list_count(weights) = {dim} AND intercept IS NOT NULL "
            f"ORDER BY saved_at DESC, model_id DESC LIMIT 1")


# Usable sparse examples: label present, parallel arrays of equal length, indices
# inside the vector and distinct, values present and not NaN.
SPARSE_OK_SQL = ("label IS NOT NULL AND NOT isnan(label) AND len(indices) = len(\"values\") "
                 "AND len(list_filter(indices, lambda i: i IS NULL OR i < 0 OR i >= size)) = 0 "
                 "AND len(list_distinct(indices)) = len(indices) "
                 "AND len(list_filter(\"values\", lambda v: v IS NULL OR isnan(v))) = 0")


def sparse_descent_sql(*, dim: int, steps: int, rate: float, penalty: str = "none", reg: float = 0.0,
                       schedule: str = "inv_sqrt", decay: float | None = None,
                       table: str = "sparse_examples") -> str:
    """SQL for a fixed-step fit on sparse examples: ``coef, value, steps``.

    The state row carries the weights as one list. Each step computes every row's
    residual from the stored pairs, sums ``value * residual`` per position (missing
    positions count 0) and divides by the number of usable rows.
    """
    e = rate_sql(schedule, rate, "(f.t + 1)", reg, decay)
    w = "f.w[i + 1]"
    g = "(g.gw[i + 1] / n.n)"
    update = rule_sql(penalty, w, g, num(reg), e)
    resid = ("f.b + coalesce(list_sum(list_transform(range(1, len(indices) + 1), "
             "lambda k: f.w[indices[k] + 1] * vals[k])), 0.0) - y")
    return f"""
WITH RECURSIVE train AS (
  SELECT label AS y, indices, "values" AS vals FROM {table} WHERE size = {dim} AND {SPARSE_OK_SQL}),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM train),
fit AS (
  SELECT 0 AS t, list_transform(range({dim}), lambda i: CAST(0.0 AS DOUBLE)) AS w, CAST(0.0 AS DOUBLE) AS b
  UNION ALL
  SELECT f.t + 1, list_transform(range({dim}), lambda i: {update}), f.b - {e} * g.gb / n.n
  FROM fit f, n, LATERAL (
    WITH rr AS (SELECT indices, vals, {resid} AS r FROM train),
         pairs AS (SELECT unnest(indices) AS j, unnest(vals) AS v, r FROM rr),
         sums AS (SELECT j, sum(v * r) AS c FROM pairs GROUP BY j)
    SELECT (SELECT list(coalesce(sums.c, 0.0) ORDER BY pos.j)
            FROM range({dim}) pos(j) LEFT JOIN sums ON sums.j = pos.j) AS gw,
           (SELECT sum(r) FROM rr) AS gb
  ) g
  WHERE f.t < {steps}
)
SELECT CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS coef, unnest(w) + 0.0 AS value,
       CAST(t AS INTEGER) AS steps FROM fit WHERE t = {steps}
UNION ALL
SELECT -1 AS coef, b + 0.0 AS value, CAST(t AS INTEGER) AS steps FROM fit WHERE t = {steps}
"""
