"""Check that every job with reference SQL returns the same columns and rows as DuckDB.

A single job leaves most cores idle on these small datasets, so the selected cases run concurrently
and each test waits for its own result.
"""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from saleslake.catalog import discover_jobs
from tests.comparing import assert_matches_sql, get_query_plan, get_reference_sql

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}

# Joins without a join key, and operators that move rows from the JVM to Python workers.
DISALLOWED_PLAN_OPERATORS = re.compile(
    r"CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow"
)


def with_checked_plan(df):
    assert not DISALLOWED_PLAN_OPERATORS.findall(get_query_plan(df))
    return df


def check(spark, job, data_dir):
    assert_matches_sql(
        with_checked_plan(job(spark, data_dir)), data_dir, get_reference_sql(job)
    )


@pytest.fixture(scope="module")
def checks(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future per selected case, patching DataFrame.write to also check plans on write."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    dataframe_cls = type(spark.range(0))
    original_write = dataframe_cls.write.fget
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(
            dataframe_cls,
            "write",
            property(lambda df: original_write(with_checked_plan(df))),
        )
        yield {
            (name, data): pool.submit(
                check, spark, JOBS_WITH_SQL[name], request.getfixturevalue(data)
            )
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql_using_only_equi_joins(checks, name, data):
    checks[name, data].result()
