"""Declarative data quality tests. Failures are returned, not raised, so all tests always run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from saleslake.operators.columns import union_all

# Model name -> columns to check for a given test type.
ColumnsByModel = Mapping[str, Sequence[str]]


class DataTestError(Exception):
    """Raised when data tests fail and the caller has chosen to treat failures as errors."""


@dataclass(frozen=True)
class DataTestResult:
    """The results of a set of data tests.

    ``rows`` holds all results and ``failures`` the failing subset. ``missing_columns`` lists the
    declared ``(model, column)`` pairs that could not be tested because the model lacks the column.
    """

    rows: DataFrame
    failures: DataFrame
    missing_columns: list[tuple[str, str]]

    def passed(self) -> bool:
        return not self.missing_columns and self.failures.isEmpty()


def missing_columns(
    models: Mapping[str, DataFrame], checks: ColumnsByModel
) -> list[tuple[str, str]]:
    """Return the declared ``(model, column)`` pairs missing from the schemas. No data is read."""
    return [
        (model, column)
        for model, columns in checks.items()
        for column in columns
        if column not in models[model].columns
    ]


def check_not_null(
    models: Mapping[str, DataFrame], checks: ColumnsByModel
) -> DataTestResult:
    """Count the nulls in each declared column, in one pass per model.

    Result rows are ``(model, column_name, row_count, failures, passed)``. A missing column fails
    the test, with ``failures`` set to null.
    """
    counts = union_all(
        _null_counts(name, models[name], checks[name]) for name in checks
    )
    return _per_column_result(counts, missing_columns(models, checks))


def check_unique(
    models: Mapping[str, DataFrame], checks: ColumnsByModel
) -> DataTestResult:
    """Find the duplicate values in each declared column, ignoring nulls.

    Result rows are ``(model, column_name, value, occurrences)``; a passing test returns no rows.
    """
    duplicates = union_all(
        _value_counts(models[name], column)
        .filter(_is_duplicate())
        .select(lit(name).alias("model"), lit(column).alias("column_name"), "*")
        for name in checks
        for column in checks[name]
    )
    return DataTestResult(duplicates, duplicates, missing_columns(models, checks))


def summarize_unique(
    models: Mapping[str, DataFrame], checks: ColumnsByModel
) -> DataTestResult:
    """Summarize uniqueness per column, using the same result schema as ``check_not_null``.

    ``failures`` is the number of distinct non-null values that occur more than once.
    """
    missing = missing_columns(models, checks)
    counts = union_all(
        _value_counts(models[name], column).agg(
            lit(name).alias("model"),
            lit(column).alias("column_name"),
            coalesce(F.sum("occurrences"), lit(0)).alias("row_count"),
            when(lit((name, column) not in missing), count_if(_is_duplicate())).alias(
                "failures"
            ),
        )
        for name in checks
        for column in checks[name]
    )
    return _per_column_result(counts, missing)


def _per_column_result(
    counts: DataFrame, missing: list[tuple[str, str]]
) -> DataTestResult:
    results = counts.withColumn("passed", col("failures").eqNullSafe(0))
    return DataTestResult(results, results.filter(~col("passed")), missing)


def _null_counts(model_name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    def count_nulls(column: str) -> Column:
        null_count = count_if(isnull(column)) if column in df.columns else lit(None)
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            null_count.cast("bigint").alias("failures"),
        )

    counts = df.agg(array(*map(count_nulls, columns)).alias("results"))
    return counts.select(lit(model_name).alias("model"), inline("results"))


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    value = col(column) if column in df.columns else lit(None)
    return df.groupBy(value.cast("string").alias("value")).agg(
        count("*").alias("occurrences")
    )


def _is_duplicate() -> Column:
    return col("value").isNotNull() & (col("occurrences") > 1)
