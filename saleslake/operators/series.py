"""Operators for daily time series.

A series has at most one row per calendar day, regardless of how many documents were aggregated
into it. This bound makes it safe to hold a whole series in one window partition or array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    when,
)


def fill_days(df: DataFrame, date_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Add a zero-filled row for each missing date between a series' first and last date."""
    measures = [name for name in df.columns if name != date_col and name not in keys]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    intervals = df.withColumn("_until", coalesce(next_date - 1, date_col))
    exploded = intervals.withColumn("_day", explode(sequence(date_col, "_until")))
    is_observed = col("_day") == col(date_col)
    filled = {name: when(is_observed, col(name)).otherwise(0) for name in measures}
    return exploded.withColumns({**filled, date_col: col("_day")}).drop(
        "_until", "_day"
    )


def with_days_after(
    df: DataFrame, last_day: Column | str, horizon: int, date_col: str
) -> DataFrame:
    """Repeat each row for ``horizon`` days after ``last_day``, adding ``step`` and ``date_col``."""
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, not {horizon}")
    steps = df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn(date_col, date_add(last_day, "step"))
