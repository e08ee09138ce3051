"""Skew-tolerant lookup joins against tables with one row per key, so joins never fan out."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lead,
    sequence,
    when,
)

from saleslake.functions.text import match_key
from saleslake.operators.versions import first_per_key

MAX_BROADCAST_ROWS = 200_000


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, Column | str],
    how: str = "left",
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` onto ``df``. Null keys never match.

    ``on`` maps each join key of ``lookup_df`` to the column or expression in ``df`` it must equal.

    No broadcast hint is used, because lookup tables grow with the data. Spark broadcasts small
    ones automatically; otherwise adaptive query execution (AQE) splits skewed partitions across
    tasks. AQE only does so if both sides come directly from a shuffle, but ``lookup_df`` has
    usually just been grouped by the key and would reuse that partitioning. Using a hash of the key
    as the first join key forces a separate shuffle, and makes keys with a long common prefix cheap
    to sort.
    """
    right_keys = {name: f"_stored_{name}" for name in on}
    left_keys = {
        f"_sought_{name}": _to_column(value).try_cast(lookup_df.schema[name].dataType)
        for name, value in on.items()
    }
    conditions = [
        f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys.values())})"
    ]
    conditions += [f"_sought_{name} = _stored_{name}" for name in on]
    joined = df.withColumns(left_keys).join(
        lookup_df.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*left_keys, *right_keys.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows.

    Intended for narrow tables with low-cardinality join keys, where a shuffle would leave most
    tasks idle. Triggers a count; larger tables are returned unchanged.
    """
    is_small = df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
    return broadcast(df) if is_small else df


def lookup_by_name(
    df: DataFrame,
    left_on: str,
    lookup_df: DataFrame,
    right_on: str,
    prefer: str,
    take: Sequence[str],
) -> DataFrame:
    """Add the ``take`` columns from the ``lookup_df`` row whose ``right_on`` matches ``left_on``.

    Matching ignores case and leading or trailing spaces. If several rows match, the one with the
    smallest ``prefer`` is used.
    """
    candidates = lookup_df.select(
        match_key(right_on).alias("_match"), col(prefer).alias("_prefer"), *take
    )
    deduplicated = first_per_key(candidates, ["_match"], "_prefer").drop("_prefer")
    return lookup(df, deduplicated, {"_match": match_key(left_on)})


def join_run_as_of(
    df: DataFrame, date_col: str, runs: DataFrame, run_col: str
) -> DataFrame:
    """Add ``run_col``: the latest timestamp in ``runs`` dated on or before the row's ``date_col``.

    This is an as-of join without a range condition. Each run is exploded to the dates on which it
    is effective, which gives at most one row per calendar day, so that side is safe to broadcast.
    """
    daily_runs = runs.groupBy(col(run_col).cast("date").alias("_from")).agg(
        F.max(run_col).alias(run_col)
    )
    valid_until = coalesce(lead("_from").over(Window.orderBy("_from")) - 1, "_from")
    calendar = daily_runs.withColumn("_until", valid_until).select(
        explode(sequence("_from", "_until")).alias("_day"), run_col
    )
    last_day = daily_runs.agg(F.max("_from")).scalar()
    clamped = df.withColumn(
        "_day", when(col(date_col) > last_day, last_day).otherwise(col(date_col))
    )
    return clamped.join(broadcast(calendar), "_day", "left").drop("_day")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
