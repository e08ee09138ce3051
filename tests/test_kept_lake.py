"""Tests for jobs on a persisted warehouse: reports, exports, lineage and incremental loads."""

import json
import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from saleslake.catalog import discover_jobs
from saleslake.plans.dashboards import dashboard_refresh
from saleslake.plans.marts.selection import Selection
from saleslake.plans.nightly import nightly_incremental_load
from saleslake.plans.warehouse.build import warehouse_build
from saleslake.plans.warehouse.export import STAR_KEY_COLUMNS, star_schema_export
from saleslake.plans.warehouse.lineage import fact_lineage
from saleslake.session import run_concurrently
from saleslake.sources.schemas import (
    CUSTOMER,
    ITEM,
    QUOTATION,
    SALES_INVOICE,
    SALES_ORDER,
)
from saleslake.sources.tables import Lake, MissingTableError
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    get_query_plan,
    get_reference_sql,
)
from tests.made_up import write_extract

REPORTS = """
    order_mtd_kpis orders_over_time top_customers_by_order_value top_items_by_order_value
    recent_orders order_filter_options backlog_kpis backlog_by_customer backlog_by_item
    backlog_monthly_trend backlog_priority_list backlog_orders_by_status backlog_drill_down
    backlog_summary delivery_kpis delivery_top_customers delivery_customer_item_breakdown
    top_items_by_quantity invoice_status invoice_kpis invoice_payment_split receivables_aging
    invoice_daily_trend invoice_by_customer invoice_by_item invoice_customer_item_shares
    quotation_status quotation_kpis quotation_status_counts quotation_value_by_customer
    quotation_value_by_item quotation_daily_trend daily_item_units customer_activity_scores
    customer_item_forecast customer_trend_smoothing filtered_order_overview filtered_backlog
    filtered_delivery filtered_quotations
""".split()


@pytest.fixture(scope="module")
def warehouse(spark, awkward, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse_build(spark, awkward, lake.root)
    return lake


def test_reports_on_persisted_facts_match_reference_sql(spark, awkward, warehouse):
    def check_report(name: str) -> None:
        job = discover_jobs()[name]
        options = {"filters_dir": awkward} if "filtered" in name else {}
        assert_matches_sql(
            job(spark, warehouse.root, **options), awkward, get_reference_sql(job)
        )

    run_concurrently(spark, check_report, REPORTS)


@pytest.mark.parametrize("name", ["backlog_kpis", "invoice_kpis", "quotation_kpis"])
def test_date_range_prunes_monthly_fact_partitions(spark, awkward, warehouse, name):
    selection = Selection(start_date=date(2025, 3, 5), end_date=date(2025, 5, 20))
    report_df = discover_jobs()[name](spark, warehouse.root, selection)
    assert re.search(
        r"PartitionFilters: .*>= 202503.*<= 202505", get_query_plan(report_df)
    )
    assert_same_rows(report_df, discover_jobs()[name](spark, awkward, selection))


def test_dashboard_refresh_from_lake_uses_given_horizon(spark, warehouse, lake):
    dashboard_refresh(spark, warehouse.root, lake.root, horizon=8)
    for name in ("item_demand_forecast", "customer_item_forecast"):
        expected_df = discover_jobs()[name](spark, warehouse.root, horizon=8)
        assert_same_rows(lake.table(f"dashboards/orders/{name}").read(), expected_df)


def test_star_schema_is_exported_without_rebuild(spark, warehouse, lake):
    star_schema_export(spark, warehouse.root, lake.root, tables=["dim_item"])
    report_df = star_schema_export(spark, warehouse.root, lake.root)
    report = {row.table_name: row for row in report_df.collect()}
    for name, key_column in STAR_KEY_COLUMNS.items():
        table = warehouse.table(f"core/{name}")
        exported_df = spark.read.parquet(lake.path(f"exports/{name}"))
        rows = table.read().collect()
        keys = {row[key_column] for row in rows} - {None}
        assert_same_rows(exported_df, rows)
        assert report[name][1:5] == (len(rows), len(keys), min(keys), max(keys))
        assert table.version() == 1
    amounts = warehouse.table("core/fact_sales_order").read().select("amount").collect()
    assert report["fact_sales_order"].total_amount == round(
        sum(value for (value,) in amounts), 2
    )
    assert report["dim_date"].total_amount is None
    with pytest.raises(MissingTableError, match="dim_planet"):
        star_schema_export(spark, warehouse.root, lake.root, tables=["dim_planet"])


def test_fact_lineage_selects_one_complete_version_per_document(spark, tmp_path):
    def make_page(doctype: str, md5: str, hour: int, *documents: dict) -> dict:
        metadata = {
            "batchid": "b",
            "creationdate": f"2025-06-20 0{hour}:00:00",
            "islatest": True,
        }
        return {
            "doctype": doctype,
            "md5": md5,
            "data": json.dumps(documents),
            **metadata,
        }

    def make_lines(count: int) -> dict:
        return {"items": [{"item_code": "I"}] * count}

    paid_invoice = {
        "name": "INV ",
        **make_lines(2),
        "payments": [{}, {}],
        "sales_team": [{}, {}, {}],
    }
    pages = [
        make_page(
            QUOTATION,
            "c",
            1,
            {"name": "Q1", "creation": "2025-02-01 00:00:00", **make_lines(2)},
        ),
        make_page(
            QUOTATION,
            "b",
            2,
            {"name": "Q1", "creation": "n/a", **make_lines(3)},
            {"name": "Q2"},
        ),
        make_page(QUOTATION, "a", 1, {"name": "Q2", **make_lines(4)}, make_lines(1)),
        *[
            make_page(
                SALES_INVOICE, "d", 1, {"name": "INV", **make_lines(1)}, paid_invoice
            )
        ]
        * 2,
        make_page(SALES_INVOICE, "e", 1, {"name": "INV", **make_lines(5)}),
    ]
    assert_same_rows(
        fact_lineage(spark, write_extract(tmp_path, "bronze_batches", pages)),
        [
            ("fact_quotation", "Q1", 2, 5, 2, "b", "2025-06-20 01:00:00", "c"),
            ("fact_quotation", "Q2", 2, 5, 1, "b", "2025-06-20 02:00:00", "b"),
            ("fact_sales_invoice", "INV", 5, 31, 2, "b", "2025-06-20 01:00:00", "d"),
        ],
    )


def test_nightly_incremental_load_tracks_watermarks(
    spark, tmp_path, lake, stop_before_commit
):
    run_timestamps = [datetime(2025, 6, day, 2) for day in (1, 2, 3)]
    one_line = {"items": [{}]}
    two_lines = {"items": [{}, {}]}
    initial_docs = {
        (CUSTOMER, "C1"): {"creation": "2025-01-05 09:00:00"},
        (ITEM, "I1"): {"item_name": "old"},
        (SALES_ORDER, "S1"): {"transaction_date": "2025-05-01", **two_lines},
        (SALES_ORDER, "S2"): {"transaction_date": "31/05/2025"},
        (QUOTATION, "Q1"): {"creation": "2025-05-01 10:00:00.000001", **two_lines},
        (QUOTATION, "Q2"): one_line,
        (SALES_INVOICE, "N1"): two_lines,
    }
    updated_docs = initial_docs | {
        (CUSTOMER, "C2"): {"creation": "2025-01-05 18:00:00"},
        (ITEM, "I1"): {"item_name": "new"},
        (SALES_ORDER, "S1"): {"transaction_date": "2025-05-09", **one_line},
        (SALES_ORDER, "S3"): {"transaction_date": "2025-05-01", **two_lines},
        (QUOTATION, "Q3"): {"creation": "2025-05-01 10:00:00.000002"},
        (SALES_INVOICE, "N2"): one_line,
    }
    fetches = [
        {
            "doctype": doctype,
            "name": name,
            "creationdate": run_ts,
            "body": json.dumps(body),
        }
        for run_ts, docs in zip(
            run_timestamps, [initial_docs, updated_docs, updated_docs], strict=True
        )
        for (doctype, name), body in docs.items()
    ]
    fetches = [fetch | {"fetch_id": n} for n, fetch in enumerate(fetches)]
    data_dir = write_extract(tmp_path, "source_documents", fetches)
    stop_before_commit("fact_sales_order", after_loads=1)
    with pytest.raises(InterruptedError):
        nightly_incremental_load(spark, data_dir, lake.root)

    load_stats = defaultdict(list)
    for row in sorted(nightly_incremental_load(spark, data_dir, lake.root).collect()):
        load_stats[row.table_name].append(row[2:])
    expected = {
        "stg_customer": [(1, 1, datetime(2025, 1, 5)), (0, 1, datetime(2025, 1, 5))],
        "stg_item": [(1, 1, datetime(2025, 6, 1)), (1, 1, datetime(2025, 6, 2))],
        "stg_sales_order": [(3, 3, datetime(2025, 5, 1)), (1, 2, datetime(2025, 5, 9))],
        "stg_quotation": [
            (2, 2, datetime(2025, 5, 1, 10, 0, 0, 1)),
            (1, 3, datetime(2025, 5, 1, 10, 0, 0, 2)),
        ],
        "stg_sales_invoice": [(2, 2, run_timestamps[0]), (3, 5, run_timestamps[1])],
        "dim_date": [(1, 1, None), (1, 2, None)],
    }
    assert load_stats == {
        name: [*stats, (0, *stats[1][1:])] for name, stats in expected.items()
    }
    assert_same_rows(
        lake.table("core/dim_date").read().select("date_value", "start_date"),
        [(date(2025, 5, 1), date(2025, 6, 1)), (date(2025, 5, 9), date(2025, 6, 2))],
    )
    invoices = lake.table("core/fact_sales_invoice")
    assert (
        invoices.version() == 2
        and invoices.read().filter("md5 IS NOT NULL").count() == 3
    )
    assert lake.table("history/item").read().count() == 2
