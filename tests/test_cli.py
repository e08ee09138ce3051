"""Tests for the command-line interface."""

from datetime import date

import pytest

from saleslake import cli
from saleslake.catalog import discover_jobs
from saleslake.operators.quality import DataTestError
from saleslake.plans.marts.quotations import quotation_status
from saleslake.plans.marts.selection import Selection
from tests.comparing import assert_same_rows
from tests.made_up import RUN_TIMESTAMPS


def test_all_jobs_are_listed_in_help_and_documented(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_filter_options_are_parsed_into_selection(spark, awkward, tmp_path):
    options = ["--customers", "Acme", "Shop 1", "Shop 2", "--today", "2025-05-01"]
    cli.main(["quotation_status", awkward, *options, "--parquet", f"{tmp_path}/result"])
    selection = Selection(
        customers=["Acme", "Shop 1", "Shop 2"], today=date(2025, 5, 1)
    )
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert not result_df.isEmpty()
    assert_same_rows(result_df, quotation_status(spark, awkward, selection))


@pytest.mark.parametrize(
    "name", ["warehouse_not_null_tests", "warehouse_unique_tests", "warehouse_build"]
)
def test_strict_mode_raises_when_data_tests_fail(spark, awkward, name):
    with pytest.raises(DataTestError):
        cli.main([name, awkward, "--strict"])


def test_strict_mode_succeeds_when_data_tests_pass(spark, empty):
    cli.main(["warehouse_unique_tests", empty, "--strict"])


def test_ingest_filters_by_run_and_doctype(awkward, lake):
    options = [
        "--out-dir",
        lake.root,
        "--run",
        str(RUN_TIMESTAMPS[4]),
        "--doctypes",
        "Sales Order",
    ]
    cli.main(["bronze_ingest", awkward, *options])
    log_df = lake.table("bronze/ingest_log").read()
    assert log_df.select("doctype", "creationdate").collect() == [
        ("Sales Order", RUN_TIMESTAMPS[4])
    ]


def test_scheduled_run_writes_single_load_dated_today(awkward, lake, capsys):
    cli.main(["dim_date", awkward, "--out-dir", lake.root, "--rows", "1"])
    assert "date_key" in capsys.readouterr().out
    table = lake.table("core/dim_date")
    assert len(table.live_folders()) == 1
    assert table.read().select("start_date").distinct().collect() == [(date.today(),)]
