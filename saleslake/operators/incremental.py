"""Incremental table updates that read and rewrite only the partitions affected by a load.

All operations are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from saleslake.operators.versions import since_first_match
from saleslake.sources.scratch import Intermediates, materialize
from saleslake.sources.tables import Progress, Table

# Session config key and default for the number of partitions in new keyed tables.
BUCKETS_SETTING = "spark.saleslake.buckets"
DEFAULT_BUCKETS = "32"


def bucketed_by(table: Table, key: str) -> Table:
    """Return the table partitioned by a hash of ``key``, ignoring up to four trailing digits.

    Sequentially numbered documents therefore share a partition, so loading recent ones affects
    few partitions. Other keys are distributed evenly.
    """
    n_buckets = int(table.spark.conf.get(BUCKETS_SETTING, DEFAULT_BUCKETS))
    key_prefix_expr = f"regexp_replace(string(`{key}`), '[0-9]{{1,4}}$', '')"
    table = table.split_by(f"pmod(hash({key_prefix_expr}), {n_buckets})")
    if table.split and key_prefix_expr not in table.split:
        raise ValueError(f"{table.path} is not keyed by {key}")
    return table


def month_number(date_expr: str) -> str:
    """Return a SQL partition expression that maps a date to a yyyyMM integer, or 0 if null."""
    return f"coalesce(year({date_expr}) * 100 + month({date_expr}), 0)"


def upsert(
    table: Table,
    df: DataFrame,
    key: str,
    version: str | None = None,
    progress: Progress | None = None,
) -> None:
    """Insert or replace all rows for each key in ``df``; with ``version``, replace only older ones.

    A key may have any number of rows, and key comparison is null-safe.
    """
    table = bucketed_by(table, key)
    if not table.exists():
        table.append(df, progress)
        return
    with Intermediates(table.spark):
        incoming = materialize(df)
        if version:
            incoming = materialize(filter_new_records(incoming, table, [key], version))
        affected_partitions = table.partitions_of(incoming)
        incoming_keys = incoming.select(col(key).alias("_replaced")).distinct()
        key_condition = col(key).eqNullSafe(col("_replaced"))
        unchanged = table.read(affected_partitions).join(
            incoming_keys, key_condition, "left_anti"
        )
        table.replace_partitions(
            affected_partitions, unchanged.unionByName(incoming, True), progress
        )


def replace_where(table: Table, df: DataFrame, condition: Column) -> None:
    """Replace the existing rows that match ``condition`` with the matching rows of ``df``."""
    df, affected_partitions = df.filter(condition), ()
    if table.exists():
        affected_partitions = table.partitions_of(table.read().filter(condition))
        df = (
            table.read(affected_partitions)
            .filter(~condition.eqNullSafe(True))
            .unionByName(df, True)
        )
    table.replace_partitions(affected_partitions, df)


def append_new(table: Table, df: DataFrame, keys: Sequence[str]) -> None:
    """Append the rows whose keys are not yet in the table, bucketing by the first key column."""
    table = bucketed_by(table, keys[0])
    table.append(filter_new_records(df, table, keys))


def filter_new_records(
    df: DataFrame, table: Table, keys: Sequence[str], version: str | None = None
) -> DataFrame:
    """Return the rows whose key is not in the table or whose ``version``, if given, is newer.

    Key comparison is null-safe. ``df`` is read up to three times so that the much larger table can
    be pruned to the incoming partitions and keys before any shuffle.
    """
    if not table.exists():
        return df
    compare_cols = [*keys, version] if version else keys
    existing = table.read(table.partitions_of(df))
    existing = existing.select(
        *[col(name).alias(f"_stored_{name}") for name in compare_cols]
    )
    key_conditions = [col(key).eqNullSafe(col(f"_stored_{key}")) for key in keys]
    matched = existing.join(
        df.select(*keys).distinct(), key_conditions, "left_semi"
    ).distinct()
    not_newer = [col(version) <= col(f"_stored_{version}")] if version else []
    return df.join(matched, key_conditions + not_newer, "left_anti")


def rebuild_if_stale(
    table: Table, inputs: Sequence[Table], build_fn: Callable[..., DataFrame]
) -> Table:
    """Rebuild ``table`` with ``build_fn`` unless it was built from the current input versions."""
    input_versions = {source.path: source.version() for source in inputs}
    if table.progress() != input_versions:
        table.overwrite(build_fn(*[source.read() for source in inputs]), input_versions)
    return table


def high_water_mark(table: Table, column: str) -> str | None:
    """Return a column's maximum value, or None if it has no values or the table doesn't exist.

    The table is scanned only if no load has recorded a watermark under the column's name. The
    value is returned as a string to avoid time zone conversion of timestamps.
    """
    progress = table.progress()
    if column in progress or not table.exists():
        return progress.get(column)
    return table.read().agg(F.max(column).cast("string")).first()[0]


def filter_after_watermark(
    df: DataFrame, column: str, watermark: str | None
) -> DataFrame:
    """Return rows whose ``column`` is strictly after ``watermark``, or all rows if it is None."""
    return (
        df
        if watermark is None
        else df.filter(_is_after_watermark(df, column, watermark))
    )


def prune_runs_by_watermark(
    versions: DataFrame, column: str, watermark: str | None
) -> DataFrame:
    """Keep only the runs needed to find the latest versions after ``watermark``."""
    if watermark is None:
        return versions
    return since_first_match(versions, _is_after_watermark(versions, column, watermark))


def _is_after_watermark(df: DataFrame, column: str, watermark: str) -> Column:
    return col(column) > lit(watermark).cast(df.schema[column].dataType)
