"""Marts for the order dashboard's overview page. Values use the full amount of each open line."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count_distinct,
    desc,
    lit,
    trunc,
    try_divide,
)

from saleslake.functions.numbers import round_to_cents, money_total
from saleslake.operators.ranking import number_rows, top_n
from saleslake.plans import documents
from saleslake.plans.marts.order_lines import overview_lines, filter_open_lines
from saleslake.plans.marts.selection import NO_FILTERS, Selection
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.sources.extracts import read_extract
from saleslake.sources.scratch import materialize

TOP_N = 10
DEFAULT_RANGE_DAYS = 365


def compute_mtd_kpis(lines: DataFrame, today: date) -> DataFrame:
    """Compute total amount, order count and average line amount from the current month onward."""
    return lines.filter(col("order_date") >= today.replace(day=1)).agg(
        F.sum("amount").alias("total_order_amount"),
        count_distinct("sales_order_id").alias("total_orders"),
        avg("amount").alias("avg_order_amount"),
    )


def count_orders_by_period(lines: DataFrame) -> DataFrame:
    """Count orders per day, month and year. An order has one date, so daily counts are additive."""
    daily_counts = lines.groupBy("order_date").agg(
        count_distinct("sales_order_id").alias("orders")
    )
    periods = daily_counts.select(
        "orders",
        col("order_date").alias("Daily"),
        trunc("order_date", "month").alias("Monthly"),
        trunc("order_date", "year").alias("Yearly"),
    ).unpivot("orders", None, "granularity", "order_period")
    return periods.groupBy("granularity", "order_period").agg(
        F.sum("orders").alias("total_orders")
    )


def top_by_value(lines: DataFrame, group_column: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` values of ``group_column`` by total amount."""
    totals = lines.groupBy(group_column).agg(money_total("amount").alias("total_value"))
    return top_n(totals, "total_value", group_column, n)


def top_items_with_shares(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` items by value, each with its share of their combined total."""
    combined_total = round_to_cents(F.sum("total_value").over(Window.partitionBy()))
    top_items = top_by_value(lines, "item_name", n)
    return top_items.withColumn("share", try_divide("total_value", combined_total))


def rank_by_recency(lines: DataFrame) -> DataFrame:
    """Assign row numbers to all lines by descending order date."""
    projected = lines.select(
        "sales_order_id",
        "line_no",
        "customer_name",
        "item_name",
        "order_date",
        "amount",
        "order_status",
    )
    return number_rows(
        projected, [desc("order_date"), asc("sales_order_id"), asc("line_no")]
    )


def get_filter_options(fact: DataFrame, today: date) -> DataFrame:
    """Return the customers and items with open lines, and the range from their earliest order date
    to their latest delivery date. If dates are missing, default to the year ending ``today``.
    """
    open_lines = filter_open_lines(fact).selectExpr(
        "order_date", "delivery_date", "customer_name AS customer", "item_name AS item"
    )
    options = materialize(
        open_lines.unpivot(["order_date", "delivery_date"], None, "option", "value")
        .groupBy("option", "value")
        .agg(F.min("order_date").alias("first"), F.max("delivery_date").alias("last"))
    )
    default_start = today - timedelta(days=DEFAULT_RANGE_DAYS)
    date_bounds = options.agg(
        coalesce(F.min("first"), lit(default_start)).cast("string").alias("min_date"),
        coalesce(F.max("last"), lit(today)).cast("string").alias("max_date"),
    )
    return options.select("option", "value").union(
        date_bounds.unpivot([], None, "option", "value")
    )


def _read_overview_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    fact = read_order_fact(spark, data_dir, selection.start_date, selection.end_date)
    return overview_lines(fact, selection)


def order_mtd_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return month-to-date KPIs for open orders: total amount, count and average line amount."""
    mtd_fact = read_order_fact(spark, data_dir, start=selection.today.replace(day=1))
    return compute_mtd_kpis(overview_lines(mtd_fact, selection), selection.today)


def orders_over_time(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return daily, monthly and yearly counts of open orders by order date."""
    return count_orders_by_period(_read_overview_lines(spark, data_dir, selection))


def top_customers_by_order_value(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top ten customers by open line value."""
    return top_by_value(
        _read_overview_lines(spark, data_dir, selection), "customer_name"
    )


def top_items_by_order_value(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top ten items by open line value, each with its share of their combined total."""
    return top_items_with_shares(_read_overview_lines(spark, data_dir, selection))


def recent_orders(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each open order line with its customer and item, ranked most recent first."""
    return rank_by_recency(_read_overview_lines(spark, data_dir, selection))


def order_filter_options(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return the customers, items and date bounds available as dashboard filters."""
    return get_filter_options(read_order_fact(spark, data_dir), today)


def order_payment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per payment term of each current order, so amounts can be summed safely."""
    terms = documents.order_terms(read_extract(spark, data_dir, "sales_orders"))
    return terms.selectExpr(
        "sales_order_id",
        "term_no",
        "customer",
        "order_date AS transaction_date",
        *documents.PAYMENT_TERM_COLUMNS,
    )
