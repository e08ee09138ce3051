"""Flatten a document's nested arrays into rows.

In both operators ``columns`` maps each output column to a field of the array's structs, and
``pos_col`` holds the element's 1-based position. A document with a null or empty array keeps one
row, with position 0 and null fields.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode_outer

from saleslake.operators.versions import latest_per_key

# An optional transform, such as a lookup, applied to documents before they are flattened.
DocumentTransform = Callable[[DataFrame], DataFrame] | None


def flatten_child(
    df: DataFrame, array_col: str, columns: Mapping[str, str], pos_col: str
) -> DataFrame:
    """Explode ``array_col`` into one row per element."""
    fields = {name: col(f"_element.{field}") for name, field in columns.items()}
    return _explode_with_position(df, array_col, fields, pos_col).drop(array_col)


def flatten_latest(
    versions: DataFrame,
    key: str,
    order_col: str,
    array_col: str,
    columns: Mapping[str, str],
    pos_col: str,
    document_transform: DocumentTransform = None,
) -> DataFrame:
    """Keep each document's latest version and explode ``array_col`` into one row per element.

    Spark can't prune nested fields from an array of structs that passes through a window, so the
    array is first split into one array per field. Unused fields are then neither read nor
    shuffled. The first entry in ``columns`` is always read and should be a small field.
    """
    arrays = {name: col(f"{array_col}.{field}") for name, field in columns.items()}
    latest = latest_per_key(
        versions.withColumns(arrays).drop(array_col), [key], order_col
    )
    if document_transform:
        latest = document_transform(latest)
    index = col("_index")
    fields = {name: get(name, index) for name in columns}
    return _explode_with_position(latest, next(iter(columns)), fields, pos_col)


def _explode_with_position(
    df: DataFrame, array_col: str, fields: Mapping[str, Column], pos_col: str
) -> DataFrame:
    return (
        df.select("*", posexplode_outer(array_col).alias("_index", "_element"))
        .withColumns({pos_col: expr("coalesce(_index + 1, 0)"), **fields})
        .drop("_index", "_element")
    )
