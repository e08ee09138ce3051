"""Versioned record history (slowly changing dimension, type 2).

A history table has the key, the tracked attributes, ``version_no`` (starting at 1 per key),
``version_from``, and ``version_to``, which is null while a version is open. Open and closed
versions are stored in separate partitions, and a merge rewrites only the open partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from saleslake.operators.versions import latest_per_key
from saleslake.sources.tables import PART, Table

_OPEN_PARTITION = f"{PART}=0"


def merge_scd2_snapshot(
    history: Table,
    snapshot: DataFrame,
    run_ts: str,
    key: str,
    tracked_cols: Sequence[str],
    close_missing: bool = False,
) -> None:
    """Merge one run's snapshot into an SCD2 history table.

    ``snapshot`` has one row per key, with the tracked attributes and the ``version_from`` to use
    for a new version. ``run_ts`` is the run's timestamp string, recorded in the table's progress.
    Previously merged runs are skipped, and a new run must be later than all of them. With
    ``close_missing``, versions of keys missing from the snapshot are closed at ``run_ts``.
    """
    merged_runs = history.progress()
    if run_ts in merged_runs:
        return
    if run_ts < max(merged_runs, default=""):
        raise ValueError(
            f"{history.path} has later runs than {run_ts}, which it never got"
        )
    time_type = snapshot.schema["version_from"].dataType
    versions = snapshot.select(
        key,
        lit(1).alias("version_no"),
        "version_from",
        lit(None).cast(time_type).alias("version_to"),
        *tracked_cols,
    )
    if history.exists():
        missing_since = lit(run_ts if close_missing else None).cast(time_type)
        latest = latest_per_key(history.read(), [key], "version_no")
        versions = _apply_snapshot(latest, versions, key, tracked_cols, missing_since)
    partitioned_history = history.split_by("int(version_to IS NOT NULL)")
    partitioned_history.replace_partitions(
        [_OPEN_PARTITION], versions, progress={run_ts: "merged"}
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Return the open versions, at most one per key."""
    return history.filter(col("version_to").isNull())


def versions_at(history: DataFrame, as_of: Column) -> DataFrame:
    """Return the versions that were valid at ``as_of``."""
    is_expired = (col("version_to") <= as_of).eqNullSafe(True)
    return history.filter((col("version_from") <= as_of) & ~is_expired)


def _apply_snapshot(
    latest: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    missing_since: Column,
) -> DataFrame:
    """Return the versions a snapshot closes, with ``version_to`` set, and all open versions."""
    row = struct(*snapshot.columns)
    existing = latest.select(key, row.alias("old"))
    incoming = snapshot.select(key, row.alias("new"))

    old, new = col("old"), col("new")
    is_open = old.isNotNull() & old["version_to"].isNull()
    values_match = expr(
        " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in tracked_cols)
    )
    is_unchanged = is_open & new.isNotNull() & values_match
    version_to = when(new.isNull(), missing_since).when(
        ~is_unchanged, new["version_from"]
    )

    existing_version = when(is_open, old.withField("version_to", version_to))
    next_version_no = coalesce(old["version_no"] + 1, lit(1))
    new_version = when(~is_unchanged, new.withField("version_no", next_version_no))
    merged = existing.join(incoming, key, "full").select(
        inline(array(existing_version, new_version))
    )
    return merged.filter("version_no IS NOT NULL")
