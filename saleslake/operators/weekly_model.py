"""A linear trend model with weekly seasonality, fitted to any number of daily series at once.

    value = base + slope * day + offset[weekday]

The fit is a closed-form ridge regression on sufficient statistics per series and weekday, so no
series is collected or passed to Python. Regularization scales with each series' noise: a regular
series is extrapolated almost exactly, and a short or noisy one shrinks toward its mean. Missing
days are treated as unobserved, not as 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    try_divide,
    try_element_at,
    unix_date,
    weekday,
)

# Priors: the spread of weekday offsets as a fraction of the series level, and the number of days
# the trend takes to change the level by 100%.
WEEKDAY_SPREAD = 0.2
TREND_DAYS = 730


def fit_weekly_model(
    df: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """Fit one model per ``key``; return observed ``days``, ``mean``, ``last_day`` and ``model``."""
    time = unix_date(date_col).cast("double")
    # Per weekday: the day count n, mean time t, mean value y, and centered sums of squares.
    weekday_stats = df.groupBy(key, weekday(date_col).alias("weekday")).agg(
        count("*").alias("n"),
        F.max(date_col).alias("last_day"),
        avg(time).alias("t"),
        avg(value_col).alias("y"),
        regr_sxx(value_col, time).alias("tt"),
        regr_sxy(value_col, time).alias("ty"),
        regr_syy(value_col, time).alias("yy"),
    )
    # A weekday's offset is its mean residual from the trend line times this shrinkage factor. The
    # remainder of the residual contributes to the trend fit, with weight w.
    shrinkage_factor = col("n") / (col("n") + col("noise") / WEEKDAY_SPREAD**2)
    weighted = _with_residual_variance(weekday_stats, key).withColumns(
        {"kept": shrinkage_factor, "w": col("n") * (1 - shrinkage_factor)}
    )
    series_stats = weighted.groupBy(key).agg(
        F.sum("n").alias("days"),
        F.expr("sum(n * y) / sum(n) AS mean"),
        F.max("last_day").alias("last_day"),
        F.max("noise").alias("noise"),
        F.expr("sum(w * t) / sum(w) AS t"),
        F.expr("sum(w * y) / sum(w) AS y"),
        F.expr("sum(tt + w * t * t) - sum(w * t) * sum(w * t) / sum(w) AS tt"),
        F.expr("sum(ty + w * t * y) - sum(w * t) * sum(w * y) / sum(w) AS ty"),
        F.expr("map_from_entries(collect_list((weekday, (kept, t, y)))) AS weekdays"),
    )
    slope = col("ty") / (col("tt") + col("noise") * TREND_DAYS**2)
    model = struct("t", "y", slope.alias("slope"), "weekdays")
    return series_stats.select(key, "days", "mean", "last_day", model.alias("model"))


def predict(model: Column, day: Column) -> Column:
    """Return the model's prediction for ``day``. Unobserved weekdays have an offset of 0."""

    def predict_trend(time: Column) -> Column:
        return model["y"] + model["slope"] * (time - model["t"])

    weekday_stats = try_element_at(model["weekdays"], weekday(day))
    offset = weekday_stats["kept"] * (
        weekday_stats["y"] - predict_trend(weekday_stats["t"])
    )
    return predict_trend(unix_date(day)) + coalesce(offset, lit(0.0))


def _with_residual_variance(weekday_stats: DataFrame, key: str) -> DataFrame:
    """Add the residual variance of an unregularized fit, relative to the series' mean square.

    One pseudo-observation of pure noise is included, so a series too short to have residuals isn't
    treated as a perfect fit. Each window partition has at most seven rows.
    """

    def sum_by_key(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy(key))

    explained_ss = coalesce(
        try_divide(sum_by_key("ty") ** 2, sum_by_key("tt")), lit(0.0)
    )
    mean_square = sum_by_key("yy + n * y * y") / sum_by_key("n")
    scaled_rss = coalesce(
        try_divide(sum_by_key("yy") - explained_ss, mean_square), lit(0.0)
    )
    degrees_of_freedom = greatest(sum_by_key("n - 1") - 1, lit(0))
    return weekday_stats.withColumn(
        "noise", (scaled_rss + 1) / (degrees_of_freedom + 1)
    )
