"""Exponential smoothing with an additive trend (Holt's linear method).

The daily update, with ``error = value - (level + trend)``, is:

    level <- level + trend + alpha * error
    trend <- trend + alpha * beta * error

Both operators rely on this update being linear in the observations and the initial state.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    datediff,
    explode,
    get,
    inline,
    least,
    lit,
    max_by,
    sin,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from saleslake.operators.series import fill_days
from saleslake.operators.versions import first_per_key

# Grid search values for alpha and beta, and the multipliers used to refine the best pair.
COARSE_GRID = (0.0001, 0.01, 0.03, 0.1, 0.2, 0.3, 0.45, 0.6, 0.9, 1.0)
REFINING_FACTORS = (0.5, 0.7, 0.85, 1.0, 1.15, 1.35, 1.8)

# The accumulator tracks three states: the observed series, and two all-zero series initialized
# with a unit level ("u") and a unit trend ("v"). The other fields sum products of the u and v
# predictions and the series' error ("e"), forming the normal equations for the best initial state.
_FOLD_FIELDS = (
    *("level", "trend", "u_level", "u_trend", "v_level", "v_trend"),
    *("uu", "uv", "vv", "ue", "ve", "ee"),
)


def fit_trend_smoothing(
    df: DataFrame, date_col: str, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fit each daily series by minimizing squared one-step-ahead error. Missing days count as 0.

    Returns one row per series of two days or more: the keys, ``last_day``, ``series_total``,
    ``alpha``, ``beta``, ``initial_level`` and ``initial_trend`` (the state before the first day),
    the final ``level`` and ``trend``, and ``squared_error``.

    alpha and beta are chosen by a coarse-to-fine grid search with one candidate per row, so even a
    single series is fitted in parallel. Each candidate's optimal initial state is solved in closed
    form.
    """
    filled = fill_days(df.select(*keys, date_col, value_col), date_col, keys)
    series = filled.groupBy(*keys).agg(
        F.max(date_col).alias("last_day"),
        F.sum(value_col).alias("series_total"),
        sort_array(collect_list(struct(date_col, value_col)))[value_col].alias(
            "values"
        ),
    )
    best = series.filter(size("values") >= 2).withColumns(
        {"alpha": lit(1.0), "beta": lit(1.0)}
    )
    base_cols = best.columns
    final_state = _fold(col("values"), col("alpha"), col("beta"))
    for factors in (COARSE_GRID, REFINING_FACTORS):
        candidates = _expand_parameter_grid(
            _expand_parameter_grid(best.select(*base_cols), "alpha", factors),
            "beta",
            factors,
        )
        partitioned = candidates if keys else candidates.repartition(len(factors))
        scored = _optimize_initial_state(
            partitioned.select("*", inline(array(final_state)))
        )
        scored = scored.withColumn("_merit", struct("squared_error", "alpha", "beta"))
        best = first_per_key(scored, [*keys, "last_day"], "_merit")
    return best.drop("values", "_merit")


def smooth_to_day(
    df: DataFrame,
    date_col: str,
    value_col: str,
    keys: Sequence[str],
    last_day: Column,
    alpha: float,
    beta: float,
) -> DataFrame:
    """Smooth each daily series with fixed parameters, from its first day through ``last_day``.

    The level is initialized to the first value and the trend to 0; missing days count as 0.
    Returns the keys, ``days`` and the final ``level`` and ``trend``.

    The final state is a weighted sum of the values, with weights that depend only on age. A single
    aggregation is therefore enough: no series is sorted, collected or zero-filled.
    """
    if not (0 <= alpha <= 1 and 0 <= beta <= 1):
        raise ValueError(
            f"alpha and beta must lie from 0 to 1, not at {alpha} and {beta}"
        )
    with_age = df.withColumn("_age", datediff(last_day, date_col)).filter("_age >= 0")
    level_weight, trend_weight = _advance_over_zero_days(
        (alpha, alpha * beta), col("_age"), alpha, beta
    )
    sums = with_age.groupBy(*keys).agg(
        F.max("_age").alias("_age"),
        max_by(value_col, "_age").alias("first"),
        F.sum(level_weight * col(value_col)).alias("level"),
        F.sum(trend_weight * col(value_col)).alias("trend"),
    )
    # Correct the first value's (level, trend) weights from (alpha, alpha * beta) to (1, 0).
    level_correction, trend_correction = _advance_over_zero_days(
        (1 - alpha, -alpha * beta), col("_age"), alpha, beta
    )
    return sums.select(
        *keys,
        (col("_age") + 1).alias("days"),
        (col("level") + level_correction * col("first")).alias("level"),
        (col("trend") + trend_correction * col("first")).alias("trend"),
    )


def _expand_parameter_grid(
    df: DataFrame, parameter: str, factors: Sequence[float]
) -> DataFrame:
    current = col(parameter)
    upper_bound = lit(1.0)
    values = transform(lit(list(factors)), lambda x: least(x * current, upper_bound))
    return df.withColumn(parameter, explode(array_distinct(values)))


def _fold(values: Column, alpha: Column, beta: Column) -> Column:
    def build_state(fields: Sequence[Column]) -> Column:
        named_fields = zip(_FOLD_FIELDS, fields, strict=True)
        return struct(*[value.alias(name) for name, value in named_fields])

    def update_state(acc: Column, observed: Column) -> Column:
        predicted = acc["level"] + acc["trend"]
        u = acc["u_level"] + acc["u_trend"]
        v = acc["v_level"] + acc["v_trend"]
        e = observed - predicted
        gain = alpha * beta
        products = {
            "uu": u * u,
            "uv": u * v,
            "vv": v * v,
            "ue": u * e,
            "ve": v * e,
            "ee": e * e,
        }
        return build_state(
            [
                *(predicted + alpha * e, acc["trend"] + gain * e),
                *(u - alpha * u, acc["u_trend"] - gain * u),
                *(v - alpha * v, acc["v_trend"] - gain * v),
                *[acc[name] + product for name, product in products.items()],
            ]
        )

    initial = {
        "level": get(values, 0).cast("double"),
        "u_level": lit(1.0),
        "v_trend": lit(1.0),
    }
    return aggregate(
        values,
        build_state([initial.get(name, lit(0.0)) for name in _FOLD_FIELDS]),
        update_state,
    )


def _optimize_initial_state(df: DataFrame) -> DataFrame:
    """Solve for the least-squares initial state and adjust the final state to match."""
    with_shifts = df.selectExpr(
        "*",
        "(ue * vv - ve * uv) / (uu * vv - uv * uv) AS level_shift",
        "(ve * uu - ue * uv) / (uu * vv - uv * uv) AS initial_trend",
    )
    exprs = {
        "initial_level": "get(values, 0) + level_shift",
        "level": "level + level_shift * u_level + initial_trend * v_level",
        "trend": "trend + level_shift * u_trend + initial_trend * v_trend",
        "squared_error": "greatest(ee - level_shift * ue - initial_trend * ve, 0)",
    }
    solved = with_shifts.withColumns(
        {name: F.expr(expr) for name, expr in exprs.items()}
    )
    return solved.drop(
        "level_shift", *[name for name in _FOLD_FIELDS if name not in exprs]
    )


def _advance_over_zero_days(
    state: tuple[float, float], days: Column, alpha: float, beta: float
) -> tuple[Column, Column]:
    """Return the level and trend after updating ``state`` with ``days`` zero observations.

    Each update multiplies the state by a 2x2 transition matrix A. By the Cayley-Hamilton theorem,
    A^k = s(k + 1) * I + s(k) * (A - trace(A) * I), with s as in ``_power_sequence``.
    """
    level, trend = state
    trace = 2 - alpha - alpha * beta
    determinant = 1 - alpha
    next_level = (1 - alpha) * (level + trend)
    next_trend = trend - alpha * beta * (level + trend)
    s_k = _power_sequence(days, trace, determinant)
    s_k_plus_1 = _power_sequence(days + 1, trace, determinant)
    return (
        s_k_plus_1 * level + s_k * (next_level - trace * level),
        s_k_plus_1 * trend + s_k * (next_trend - trace * trend),
    )


def _power_sequence(k: Column, trace: float, determinant: float) -> Column:
    """Compute (p^k - q^k) / (p - q) for eigenvalues p, q, which may be equal, complex or real."""
    half_trace = trace / 2
    discriminant = half_trace**2 - determinant
    delta = math.sqrt(abs(discriminant))
    if delta < 1e-7:
        return when(k == 0, 0.0).otherwise(k * F.pow(lit(half_trace), k - 1))
    if discriminant < 0:
        return (
            F.pow(lit(math.sqrt(determinant)), k)
            * sin(k * math.atan2(delta, half_trace))
            / delta
        )
    return (F.pow(lit(half_trace + delta), k) - F.pow(lit(half_trace - delta), k)) / (
        2 * delta
    )
