"""Tests that loads are idempotent and resume after a failure without losing or duplicating rows."""

from datetime import date
from pathlib import Path

import pytest

from saleslake.catalog import discover_jobs
from saleslake.plans.ingest import bronze
from saleslake.plans.nightly import daily_refresh
from saleslake.plans.warehouse import build, checks, maintenance, staging
from saleslake.sources.extracts import read_extract
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
)
from tests.made_up import RUN_TIMESTAMPS, read_rows, write_extract

# Maps each incremental job to its target table.
LOADS = {
    "stg_customer_load": "stg_customer",
    "stg_item_load": "stg_item",
    "stg_sales_order_load": "stg_sales_order",
    "stg_quotation_load": "stg_quotation",
    "stg_sales_invoice_load": "stg_sales_invoice",
    "item_history_snapshot": "item",
    "customer_history_snapshot": "customer",
    "company_history_snapshot": "company",
    "order_upsert": "lines",
    "order_range_overwrite": "reported",
    "dim_date": "dim_date",
}


@pytest.mark.parametrize("name", LOADS)
def test_load_is_resumable_and_idempotent(
    spark, awkward, lake, stop_before_commit, name
):
    job = discover_jobs()[name]
    # The second load has no new companies, so it has no commit to interrupt.
    stop_before_commit(LOADS[name], after_loads=int(name != "company_history_snapshot"))
    with pytest.raises(InterruptedError):
        job(spark, awkward, lake.root)
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward, lake.root), awkward, get_reference_sql(job)
        )


def test_lookback_window_loads_late_arriving_order(spark, tmp_path, lake):
    dates = {
        "first": date(2025, 3, 10),
        "same day": date(2025, 3, 10),
        "too old": date(2025, 3, 9),
    }
    rows = [
        {"name": n, "transaction_date": d, "creationdate": RUN_TIMESTAMPS[1]}
        for n, d in dates.items()
    ]
    orders_df = read_extract(
        spark, write_extract(tmp_path, "sales_orders", rows), "sales_orders"
    )
    table = lake.table("orders")
    staging.load_orders(table, orders_df.filter("name = 'first'"))
    staging.load_orders(table, orders_df)
    assert table.read().count() == 1
    staging.load_orders(table, orders_df, look_back_days=1)
    assert_same_rows(table.read().select("sales_order_id"), [("first",), ("same day",)])


def test_warehouse_export_is_idempotent(spark, awkward, lake):
    job = discover_jobs()["warehouse_export"]
    job(spark, awkward, lake.root, tables=["item_masters"])
    assert_matches_sql(job(spark, awkward, lake.root), awkward, get_reference_sql(job))
    source_df = spark.read.parquet(f"{awkward}/sales_invoices.parquet")
    exported_df = spark.read.parquet(lake.path("exports/sales_invoices"))
    assert (
        exported_df.schema == source_df.schema
        and source_df.exceptAll(exported_df).isEmpty()
    )


def test_current_item_versions_match_latest_snapshot(spark, awkward):
    discover_jobs()["item_history_snapshot"](spark, awkward)
    latest_snapshot_sql = "SELECT DISTINCT item_code, item_name FROM item_masters"
    latest_snapshot_sql += (
        " WHERE creationdate = (SELECT max(creationdate) FROM item_masters)"
    )
    current_df = spark.table("current_item_versions").select("item_code", "item_name")
    assert_same_rows(current_df, query_duckdb(awkward, latest_snapshot_sql))


def test_invoice_loads_merge_schemas_in_either_order(spark, lake):
    key_ddl = "sales_invoice_id string, creationdate timestamp_ntz"
    due_date = date(2025, 7, 1)
    old_df = spark.createDataFrame(
        [("A", RUN_TIMESTAMPS[0], "note")] * 2, f"{key_ddl}, remarks string"
    )
    new_df = spark.createDataFrame(
        [(due_date, "A", RUN_TIMESTAMPS[3])], f"due_date date, {key_ddl}"
    )
    for name, loads in {
        "forward": [old_df, new_df, old_df],
        "backward": [new_df, old_df],
    }.items():
        stored_df = maintenance.append_invoice_loads(lake.table(name), loads)
        actual_df = stored_df.select(
            "sales_invoice_id", "creationdate", "remarks", "due_date"
        )
        assert_same_rows(
            actual_df,
            [
                ("A", RUN_TIMESTAMPS[0], "note", None),
                ("A", RUN_TIMESTAMPS[3], None, due_date),
            ],
        )


def test_restarted_build_produces_complete_warehouse(
    spark, awkward, lake, stop_before_commit
):
    stop_before_commit("dim_item")
    with pytest.raises(InterruptedError):
        build.warehouse_build(spark, awkward, lake.root)
    report_df = build.warehouse_data_tests(spark, awkward, lake.root)

    for name in (
        "dim_customer",
        "fact_sales_order",
        "fact_sales_invoice",
        "fact_quotation",
    ):
        sql = get_reference_sql(discover_jobs()[name])
        columns = [column for column, *_ in query_duckdb(awkward, f"DESCRIBE {sql}")]
        assert_matches_sql(
            lake.table(f"core/{name}").read().select(columns), awkward, sql
        )
    for name in ("item", "customer"):
        history = lake.table(f"history/{name}")
        job = discover_jobs()[f"{name}_history_snapshot"]
        version_after_build = history.version()
        assert_matches_sql(
            job(spark, awkward, lake.root), awkward, get_reference_sql(job)
        )
        assert history.version() == version_after_build
    companies = lake.table("history/company").read().select("company").collect()
    assert companies and len(set(companies)) == len(companies)

    results = {
        (row.test, row.model, row.column_name): row[3:] for row in report_df.collect()
    }
    assert len(results) == 39
    for model, column, *expected in query_duckdb(
        awkward, get_reference_sql(checks.warehouse_not_null_tests)
    ):
        assert results["not_null", model, column] == tuple(expected)
    unique_failures = [
        test
        for test, *_ in query_duckdb(
            awkward, get_reference_sql(checks.warehouse_unique_tests)
        )
    ]
    key = "fact_quotation_item_key"
    assert results["unique", "fact_quotation", key][1:] == (
        unique_failures.count(key),
        False,
    )
    assert results["unique", "stg_quotation", "quotation_id"][1:] == (0, True)


def test_daily_refresh_recovers_in_each_layer(
    spark, awkward, tmp_path, lake, stop_before_commit
):
    fetches = read_rows(awkward, "source_documents")
    initial_fetches = [
        fetch for fetch in fetches if fetch["creationdate"] <= RUN_TIMESTAMPS[2]
    ]
    initial_data_dir = write_extract(tmp_path, "source_documents", initial_fetches)
    sql = get_reference_sql(daily_refresh)
    assert_matches_sql(
        daily_refresh(spark, initial_data_dir, lake.root), initial_data_dir, sql
    )
    initial_dates_df = lake.table("core/dim_date").read()

    for table_name in ("ingest_log", "sales_invoice", "stg_item"):
        stop_before_commit(table_name)
        with pytest.raises(InterruptedError):
            daily_refresh(spark, awkward, lake.root, today=date(2025, 7, 1))
    silver_paths = set(Path(lake.path("silver")).glob("*/*"))
    result_df = daily_refresh(
        spark, awkward, lake.root, today=date(2025, 7, 1), dashboards=True
    )
    assert_matches_sql(result_df, awkward, sql)
    assert set(Path(lake.path("silver")).glob("*/*")) == silver_paths

    lines_df = (
        lake.table("core/fact_sales_invoice")
        .read()
        .select("sales_invoice_id", "line_no")
    )
    assert 0 < lines_df.count() == lines_df.distinct().count()
    status_df = (
        lake.table("dashboards/invoices/invoice_status")
        .read()
        .select("sales_invoice_id")
    )
    assert_same_rows(status_df, lines_df.select("sales_invoice_id").distinct())
    assert (
        not lake.table("history/item").read().filter("version_to IS NOT NULL").isEmpty()
    )
    assert (
        list(lake.table("history/item").progress())
        == bronze.get_stored_runs(lake)["Item"]
    )
    assert initial_dates_df.exceptAll(lake.table("core/dim_date").read()).isEmpty()

    paths_before = set(Path(lake.root).rglob("*"))
    daily_refresh(spark, awkward, lake.root, today=date(2025, 7, 2))
    assert set(Path(lake.root).rglob("*")) == paths_before


def test_build_preserves_loaded_dates_and_appended_invoices(spark, awkward, lake):
    dates = discover_jobs()["dim_date"](spark, awkward, lake.root).collect()
    n_lines = staging.stg_sales_invoice_load(spark, awkward, lake.root).count()
    build.warehouse_build(spark, awkward, lake.root, today=date(2026, 1, 1))
    assert_same_rows(lake.table("core/dim_date").read(), dates)
    assert (
        staging.get_staging_table(lake, "stg_sales_invoice").read().count() == n_lines
    )


def test_late_arriving_snapshot_is_backfilled_into_history(
    spark, awkward, tmp_path, lake
):
    job = discover_jobs()["item_history_snapshot"]
    rows = read_rows(awkward, "item_masters")
    late_rows = [row for row in rows if row["creationdate"] == RUN_TIMESTAMPS[1]]
    on_time_rows = [row for row in rows if row["creationdate"] != RUN_TIMESTAMPS[1]]
    job(
        spark,
        write_extract(tmp_path / "on time", "item_masters", on_time_rows),
        lake.root,
    )
    with pytest.raises(ValueError, match="never got"):
        job(
            spark,
            write_extract(tmp_path / "alone", "item_masters", late_rows),
            lake.root,
        )
    assert_matches_sql(job(spark, awkward, lake.root), awkward, get_reference_sql(job))
