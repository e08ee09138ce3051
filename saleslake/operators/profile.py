"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import AtomicType, NumericType, StructField


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count, min and max, in a single pass.

    Numeric columns populate ``min_number`` and ``max_number``; other atomic types populate
    ``min_text`` and ``max_text``. All four are null for complex types such as arrays and structs.
    """
    summary = df.agg(
        count("*").alias("row_count"),
        array(*map(_column_stats, df.schema)).alias("columns"),
    )
    return summary.select(
        inline("columns"), "row_count", lit(len(df.columns)).alias("column_count")
    )


def _column_stats(column: StructField) -> Column:
    value = col(f"`{column.name}`")
    is_numeric = isinstance(column.dataType, NumericType)
    is_text = isinstance(column.dataType, AtomicType) and not is_numeric
    bounds = {"min": F.min(value), "max": F.max(value)}
    return struct(
        lit(column.name).alias("column_name"),
        lit(column.dataType.simpleString()).alias("data_type"),
        count_if(value.isNull()).alias("null_count"),
        *[
            (bound if applies else lit(None)).cast(dtype).alias(f"{stat}_{suffix}")
            for suffix, dtype, applies in (
                ("text", "string", is_text),
                ("number", "double", is_numeric),
            )
            for stat, bound in bounds.items()
        ],
    )
