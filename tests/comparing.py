"""Helpers for order-insensitive result comparison, with a tolerance for floating-point sums."""

import csv
import importlib
import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def get_reference_sql(job: Callable) -> str | None:
    """Return a job's DuckDB reference query from its sibling ``_sql`` module, if there is one."""
    try:
        module = importlib.import_module(f"{job.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, job.__name__.upper(), None)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the query result."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        expected_types = [
            DUCKDB_TO_SPARK_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in relation.types
        ]
        assert result_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        assert_same_rows(result_df, relation.fetchall())


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_query_plan(df: DataFrame) -> str:
    """Return the query plan that ``df.explain("formatted")`` would print."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def read_csv_rows(folder: str) -> tuple[list[str], list[list[str]]]:
    """Read the header and rows of a CSV folder without Spark, as an external consumer would."""
    header, rows = [], []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *file_rows = csv.reader(file)
        rows += file_rows
    return header, rows


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=_order)


def _order(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error does not affect the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    rounded_floats = [
        (i, round(value, 6)) for i, value in enumerate(row) if isinstance(value, float)
    ]
    return exact_values, rounded_floats


def _same(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-8)
    return got == wanted
