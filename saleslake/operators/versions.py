"""Deduplicate rows by key and filter tables by run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr
from pyspark.sql.types import ArrayType


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` per key. Tied rows must be exact duplicates.

    Each task keeps one row per key before the shuffle, so a key with millions of duplicates causes
    no skew, and unused columns are pruned.

    Flat rows are deduplicated by aggregation. That tells Spark the keys are unique, so it can
    eliminate a left join whose columns are unused. Rows with arrays use a window instead, which is
    nearly twice as fast as copying the arrays through aggregation buffers.
    """
    if _has_array_columns(df):
        return first_n_per_key(df, keys, [desc_nulls_last(order_col)], 1)
    return _deduplicate_by_aggregation(df, keys, "max_by", order_col)


def first_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the smallest ``order_col`` per key. See ``latest_per_key``."""
    if _has_array_columns(df):
        return first_n_per_key(df, keys, [asc_nulls_last(order_col)], 1)
    return _deduplicate_by_aggregation(df, keys, "min_by", order_col)


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``.

    For ``n`` up to 1000 Spark also applies the limit before the shuffle (a partial window group
    limit), so each task shuffles at most ``n`` rows of a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n:d}").drop("_place")


def filter_latest_run(df: DataFrame, run_col: str = "creationdate") -> DataFrame:
    """Return the rows with the greatest ``run_col``. The filter is pushed down to the scan."""
    return df.filter(col(run_col) == df.agg(F.max(run_col)).scalar())


def since_first_match(
    df: DataFrame, condition: Column, run_col: str = "creationdate"
) -> DataFrame:
    """Keep the earliest run containing a row that matches ``condition``, and all later runs.

    A predicate on the latest versions can't be applied before deduplication, as superseded versions
    would reappear. This filter is safe to apply first: it keeps every matching version and
    everything newer. Older history is dropped before any shuffle, and is skipped by partition
    pruning if the table is partitioned by run.
    """
    return df.filter(col(run_col) >= df.filter(condition).agg(F.min(run_col)).scalar())


def _has_array_columns(df: DataFrame) -> bool:
    return any(isinstance(field.dataType, ArrayType) for field in df.schema)


def _deduplicate_by_aggregation(
    df: DataFrame, keys: Sequence[str], agg_func: str, order_col: str
) -> DataFrame:
    non_key_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *[
            expr(f"{agg_func}(`{name}`, `{order_col}`) AS `{name}`")
            for name in non_key_cols
        ]
    )
