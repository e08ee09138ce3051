"""Helpers for transforming DataFrame columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, trim
from pyspark.sql.types import DataType

from saleslake.functions.parsing import parse_as


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename columns to lower case with underscores: ``Due Date`` becomes ``due_date``."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def trim_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given string columns."""
    return df.withColumns({name: trim(name) for name in names})


def parse_columns(df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    """Parse string columns as the given types; unparseable values become null."""
    return df.withColumns(
        {name: parse_as(col(name), dtype) for name, dtype in types.items()}
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, such as a parsed document.

    Predicate pushdown inlines a regular column's expression into every filter that uses it.
    Exploding a single-element array prevents this, as those filters can't be pushed below the
    generator.
    """
    return df.withColumn(name, explode(array(value)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
