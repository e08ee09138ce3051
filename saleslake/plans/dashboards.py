"""Refresh all tables and CSV downloads for the three dashboards from shared fact tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from saleslake.operators.columns import union_all
from saleslake.plans import documents
from saleslake.plans.forecasts import demand, revenue
from saleslake.plans.marts import (
    backlog,
    delivery,
    invoices,
    order_lines,
    overview,
    quotations,
)
from saleslake.plans.marts.selection import (
    NO_FILTERS,
    INVOICES_PAGE,
    Selection,
    apply_selection,
)
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.session import run_concurrently
from saleslake.sources.scratch import Intermediates, materialize
from saleslake.sources.tables import Lake

# Table name -> builder for one dashboard. Tables are built lazily, as some trigger Spark jobs.
TableBuilders = dict[str, Callable[[], DataFrame]]

# Order fact columns used by at least one dashboard table.
_ORDER_FACT_COLUMNS = """
    sales_order_id line_no customer_key item_key customer_name item_name dim_item_name order_date
    delivery_date order_status qty rate amount open_qty open_amount
""".split()


def refresh_dashboards(
    order_fact: DataFrame,
    invoice_fact: DataFrame,
    quotation_fact: DataFrame,
    lake: Lake,
    selection: Selection = NO_FILTERS,
    horizon: int = demand.HORIZON,
) -> DataFrame:
    """Overwrite ``dashboards/<dashboard>/<table>`` and the CSV directories in ``downloads``.

    The facts are read many times, so pass materialized ones, such as the warehouse tables. Returns
    one row per table: ``dashboard``, ``table_name`` and the ``row_count`` written. ``horizon`` is
    the order dashboard's forecast horizon in days.
    """
    factories = {
        "invoices": lambda: _invoice_tables(invoice_fact, lake, selection),
        "quotations": lambda: _quotation_tables(quotation_fact, lake, selection),
        "orders": lambda: _order_tables(order_fact, lake, selection, horizon),
    }
    with Intermediates(lake.spark):
        return _store_tables(factories, lake)


def _store_tables(
    factories: dict[str, Callable[[], TableBuilders]], lake: Lake
) -> DataFrame:
    builder_groups = run_concurrently(
        lake.spark, lambda dashboard: factories[dashboard](), factories
    )
    builders = {
        (dashboard, name): builder
        for dashboard, table_builders in zip(factories, builder_groups, strict=True)
        for name, builder in table_builders.items()
    }

    def refresh_table(table_key: tuple[str, str]) -> DataFrame:
        dashboard, name = table_key
        written = lake.table(f"dashboards/{dashboard}/{name}").overwrite(
            builders[table_key]()
        )
        return written.agg(
            lit(dashboard).alias("dashboard"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
        )

    return union_all(run_concurrently(lake.spark, refresh_table, builders))


def _order_tables(
    fact: DataFrame, lake: Lake, selection: Selection, horizon: int
) -> TableBuilders:
    today = selection.today
    overview_lines = order_lines.overview_lines(fact, selection)
    backlog_lines = order_lines.backlog_lines(fact, selection)
    delivery_lines = order_lines.delivery_lines(fact, selection)
    demand_lines = order_lines.get_demand_lines(fact, selection)
    history = demand.publish_history(demand_lines, lake)
    forecast = demand.publish_item_forecast(history, lake, today, horizon)
    return {
        "customer_item_forecast": lambda: demand.publish_customer_items(
            demand_lines, lake, horizon
        ),
        "customer_activity_scores": lambda: demand.publish_scores(
            demand_lines, lake, today
        ),
        "daily_item_units": lambda: history,
        "item_demand_forecast": lambda: forecast,
        "top_forecast_items": lambda: demand.top_items(
            demand.after_last_order(forecast, history)
        ),
        "order_filter_options": lambda: overview.get_filter_options(fact, today),
        "order_mtd_kpis": lambda: overview.compute_mtd_kpis(overview_lines, today),
        "orders_over_time": lambda: overview.count_orders_by_period(overview_lines),
        "top_customers_by_order_value": lambda: overview.top_by_value(
            overview_lines, "customer_name"
        ),
        "top_items_by_order_value": lambda: overview.top_items_with_shares(
            overview_lines
        ),
        "recent_orders": lambda: overview.rank_by_recency(overview_lines),
        "backlog_kpis": lambda: backlog.compute_kpis(backlog_lines),
        "backlog_by_customer": lambda: backlog.top_by_open_value(
            backlog_lines, "customer_name"
        ),
        "backlog_by_item": lambda: backlog.top_by_open_value(
            backlog_lines, "item_name"
        ),
        "backlog_monthly_trend": lambda: backlog.aggregate_by_month(backlog_lines),
        "backlog_priority_list": lambda: backlog.build_priority_list(
            backlog_lines, today
        ),
        "backlog_orders_by_status": lambda: backlog.aggregate_by_day_and_status(
            backlog_lines
        ),
        "backlog_drill_down": lambda: backlog.get_order_details(backlog_lines),
        "backlog_summary": lambda: backlog.summarize_urgency(backlog_lines, today),
        "delivery_kpis": lambda: delivery.headline(delivery_lines),
        "delivery_top_customers": lambda: overview.top_by_value(
            delivery_lines, "customer_name"
        ),
        "delivery_customer_item_breakdown": lambda: delivery.aggregate_top_customer_items(
            delivery_lines
        ),
        "top_items_by_quantity": lambda: delivery.top_by_quantity(delivery_lines),
    }


def _invoice_tables(fact: DataFrame, lake: Lake, selection: Selection) -> TableBuilders:
    today = selection.today
    lines = apply_selection(fact, selection, INVOICES_PAGE)
    headers = materialize(invoices.aggregate_by_invoice(lines))
    forecast = revenue.publish_sales(headers, lake)
    return {
        "invoice_sales_forecast": lambda: forecast,
        "customer_sales_forecast": lambda: revenue.publish_customer_sales(
            forecast, headers, lake
        ),
        "invoice_status": lambda: invoices.with_status(headers, today),
        "invoice_kpis": lambda: invoices.headline(headers, today),
        "invoice_payment_split": lambda: invoices.compute_payment_split(headers),
        "receivables_aging": lambda: invoices.aggregate_by_aging_bucket(headers, today),
        "invoice_daily_trend": lambda: invoices.aggregate_by_day(headers),
        "invoice_by_customer": lambda: invoices.aggregate_by_customer(headers),
        "invoice_by_item": lambda: invoices.aggregate_by_item(lines),
        "invoice_customer_item_shares": lambda: invoices.aggregate_by_customer_and_item(
            lines
        ),
    }


def _quotation_tables(
    fact: DataFrame, lake: Lake, selection: Selection
) -> TableBuilders:
    today = selection.today
    lines = quotations.selected(fact, selection)
    headers = documents.first_lines(lines)
    return {
        "quotation_value_forecast": lambda: revenue.publish_quoted_value(headers, lake),
        "quotation_status": lambda: quotations.with_expiry(headers, today),
        "quotation_kpis": lambda: quotations.headline(headers, today),
        "quotation_status_counts": lambda: quotations.aggregate_by_status(
            headers, today
        ),
        "quotation_value_by_customer": lambda: quotations.per_customer(headers),
        "quotation_value_by_item": lambda: quotations.per_item(lines),
        "quotation_daily_trend": lambda: quotations.per_day(headers),
    }


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    selection: Selection = NO_FILTERS,
    horizon: int = demand.HORIZON,
) -> DataFrame:
    """Refresh all dashboard tables and their CSV downloads, from a lake or from extracts.

    Returns the number of rows written to each table.
    """
    quotation_lines = quotations.read_quotation_lines(spark, data_dir, NO_FILTERS)
    invoice_lines = invoices.read_invoice_lines(spark, data_dir, NO_FILTERS)
    facts = [
        read_order_fact(spark, data_dir).select(*_ORDER_FACT_COLUMNS),
        invoice_lines.select(*invoices.HEADER_COLUMNS, *invoices.LINE_COLUMNS),
        quotation_lines.select(*quotations.HEADER_COLUMNS, "line_no", "item_name"),
    ]
    with Intermediates(spark):
        materialized_facts = run_concurrently(spark, materialize, facts)
        return refresh_dashboards(
            *materialized_facts, Lake.at(spark, out_dir), selection, horizon
        )
