"""Tests for dashboard filters, backlog options, approximate counts and the full refresh."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from saleslake.catalog import discover_jobs
from saleslake.operators.columns import union_all
from saleslake.plans.dashboards import dashboard_refresh, refresh_dashboards
from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES
from saleslake.plans.marts import (
    backlog,
    invoices,
    order_lines,
    quotations,
    saved_selections_sql,
)
from saleslake.plans.marts.selection import NO_FILTERS, Selection
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse.build import build_warehouse
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.session import run_concurrently
from saleslake.sources.scratch import materialize
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
)
from tests.made_up import read_rows


@pytest.fixture(scope="module")
def fact(spark, awkward):
    return materialize(read_order_fact(spark, awkward))


@pytest.fixture(scope="module")
def waiting(fact):
    return order_lines.backlog_lines(fact, NO_FILTERS)


def assert_saved_filters_match_sql(filter_fn, df, data_dir, sql):
    filtered_dfs = []
    for saved_filter in read_rows(data_dir, "dashboard_filters"):
        filter_id = saved_filter.pop("filter_id")
        search = saved_filter.pop("so_search")
        filtered_df = filter_fn(df, Selection(search=search, **saved_filter))
        filtered_dfs.append(filtered_df.select(lit(filter_id).alias("id")))
    expected = [row[:2] for row in query_duckdb(data_dir, sql) if row[1] > 0]
    assert len(expected) > 5
    assert_same_rows(union_all(filtered_dfs).groupBy("id").count(), expected)


@pytest.mark.parametrize(
    ("select", "sql"),
    [
        (order_lines.overview_lines, saved_selections_sql.FILTERED_ORDER_OVERVIEW),
        (order_lines.backlog_lines, saved_selections_sql.FILTERED_BACKLOG),
        (order_lines.delivery_lines, saved_selections_sql.FILTERED_DELIVERY),
    ],
    ids=["overview", "backlog", "delivery"],
)
def test_order_line_filters_match_sql(fact, awkward, select, sql):
    assert_saved_filters_match_sql(select, fact, awkward, sql)


def test_quotation_filters_match_sql(spark, awkward):
    quotations_df = materialize(quotations.read_quotations(spark, awkward, NO_FILTERS))
    sql = saved_selections_sql.FILTERED_QUOTATIONS
    assert_saved_filters_match_sql(quotations.selected, quotations_df, awkward, sql)


def test_invoice_filters_with_custom_report_date(spark, awkward):
    selection = Selection(
        start_date=date(2025, 4, 1), search="inv-1", today=date(2025, 6, 21)
    )
    result_df = invoices.invoice_status(spark, awkward, selection)
    expected_sql = f"""
        SELECT sales_invoice_id, aging_days + 1 FROM ({get_reference_sql(invoices.invoice_status)})
        WHERE posting_date >= DATE '2025-04-01' AND sales_invoice_id LIKE 'INV-1%'
    """
    assert not result_df.isEmpty()
    assert_same_rows(
        result_df.select("sales_invoice_id", "aging_days"),
        query_duckdb(awkward, expected_sql),
    )


def test_invoice_status_accepts_title_case_column_names(spark, awkward, tmp_path):
    extract_df = spark.read.parquet(f"{awkward}/sales_invoices.parquet")
    title_case_df = extract_df.toDF(
        *[name.replace("_", " ").title() for name in extract_df.columns]
    )
    title_case_df.write.parquet(f"{tmp_path}/sales_invoices.parquet")
    result_df = invoices.invoice_status(spark, str(tmp_path))
    assert_matches_sql(result_df, awkward, get_reference_sql(invoices.invoice_status))


@pytest.mark.parametrize(
    ("sort_by", "column"),
    [
        ("status", "list_position(['Overdue', 'Urgent', 'On Track'], delivery_status)"),
        ("delivery_soonest", "days_until_delivery"),
        ("delivery_latest", "days_until_delivery DESC"),
        ("ordered_newest", "order_date DESC"),
        ("ordered_oldest", "order_date"),
        ("value_highest", "pending_amount DESC"),
        ("value_lowest", "pending_amount"),
        ("quantity_highest", "pending_qty DESC"),
        ("quantity_lowest", "pending_qty"),
        ("customer_ascending", "customer_name"),
        ("customer_descending", "customer_name DESC"),
        ("order_id", "sales_order_id"),
    ],
)
def test_priority_list_sort_orders_match_sql(waiting, awkward, sort_by, column):
    position_expr = (
        f"row_number() OVER (ORDER BY {column} NULLS LAST, sales_order_id, line_no)"
    )
    sql = f"SELECT * REPLACE ({position_expr} AS position) FROM ({get_reference_sql(backlog.backlog_priority_list)})"
    assert_matches_sql(
        backlog.build_priority_list(waiting, REPORT_DATE, sort_by), awkward, sql
    )


def test_priority_list_rejects_unknown_sort_order(waiting):
    with pytest.raises(ValueError, match="Unknown sort order"):
        backlog.build_priority_list(waiting, REPORT_DATE, "colour")


def test_drill_down_filters_to_selected_data_point(waiting, awkward):
    all_rows = query_duckdb(awkward, get_reference_sql(backlog.backlog_drill_down))
    drill_down_key = max(all_rows, key=lambda row: row[-1])[1:3]
    expected = [row for row in all_rows if row[1:3] == drill_down_key]
    assert_same_rows(backlog.get_order_details(waiting, *drill_down_key), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH {CURRENT_DOCUMENT_CTES}
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT name),
            count(DISTINCT lower(trim(customer))), count(DISTINCT trim(line.item_code))
        FROM (SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM order_lines)
        WHERE line.qty > line.delivered_qty AND month IS NOT NULL
        GROUP BY ROLLUP (month) HAVING count(*) > 0
    """
    approx_rows = sorted(
        backlog.backlog_distinct_counts_approx(spark, data_dir).collect()
    )
    for approx_row, exact_row in zip(
        approx_rows, sorted(query_duckdb(data_dir, exact_sql)), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.03)


def test_approx_distinct_counts_at_high_cardinality(spark):
    lines_df = spark.range(600_000).selectExpr(
        "string(id) AS sales_order_id",
        "string(id % 50000) AS customer",
        "string(NULL) AS item_code",
        "add_months(DATE '2025-01-01', int(id % 3)) AS order_date",
    )
    total_row = (
        backlog.estimate_distinct_counts(lines_df).filter("period = 'all'").first()
    )
    assert total_row[1:] == pytest.approx((600_000, 600_000, 50_000, 0), rel=0.03)


def test_refreshed_tables_match_standalone_reports(spark, data_dir, lake):
    summary = dashboard_refresh(spark, data_dir, lake.root).collect()
    assert len(summary) == 40 and len(list(Path(lake.path("downloads")).iterdir())) == 7

    def check_table(summary_row):
        dashboard, name, row_count = summary_row
        stored_df = lake.table(f"dashboards/{dashboard}/{name}").read()
        sql = get_reference_sql(discover_jobs()[name])
        assert stored_df.count() == row_count
        if sql:
            assert_matches_sql(stored_df, data_dir, sql)

    run_concurrently(spark, check_table, summary)


def test_refresh_from_warehouse_applies_selection(spark, awkward, lake):
    models = build_warehouse(awkward, lake, REPORT_DATE)
    facts = [
        models[f"fact_{name}"] for name in ("sales_order", "sales_invoice", "quotation")
    ]
    selection = Selection(
        start_date=date(2025, 3, 1), min_value=0.1, today=date(2025, 6, 1)
    )
    refresh_dashboards(*facts, lake, selection)
    for table in (
        "orders/backlog_summary",
        "orders/top_forecast_items",
        "invoices/invoice_kpis",
        "invoices/invoice_sales_forecast",
        "quotations/quotation_kpis",
    ):
        expected_df = discover_jobs()[table.split("/")[1]](
            spark, awkward, selection=selection
        )
        assert_same_rows(lake.table(f"dashboards/{table}").read(), expected_df)
