"""Per-page totals for all saved dashboard selections, computed in one pass per page.

Each job returns one row per saved selection, with zero totals if no rows match. Selections are
read from ``filters_dir``, which defaults to ``data_dir``.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from saleslake.functions.numbers import money_total
from saleslake.plans.marts import delivery, quotations, selection
from saleslake.plans.marts.order_lines import filter_open_lines, filter_matched_lines
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.sources.extracts import read_extract


def overview_totals(fact: DataFrame, saved: DataFrame, today: date) -> DataFrame:
    """Compute the line count, order count and total line value for the overview page."""
    filtered_df = selection.join_saved_selections(
        filter_open_lines(filter_matched_lines(fact)),
        saved,
        selection.OVERVIEW_PAGE,
        today,
    )
    return _fill_missing_totals(
        saved, _aggregate_order_totals(filtered_df, "amount", "total_value")
    )


def backlog_totals(fact: DataFrame, saved: DataFrame, today: date) -> DataFrame:
    """Compute the line count, order count and open value for the backlog page."""
    filtered_df = selection.join_saved_selections(
        filter_open_lines(filter_matched_lines(fact)),
        saved,
        selection.BACKLOG_PAGE,
        today,
    )
    return _fill_missing_totals(
        saved, _aggregate_order_totals(filtered_df, "open_amount", "open_value")
    )


def delivery_totals(fact: DataFrame, saved: DataFrame, today: date) -> DataFrame:
    """Count lines, on-time orders and late orders for the delivery page."""
    filtered_df = selection.join_saved_selections(
        filter_open_lines(fact), saved, selection.DELIVERY_PAGE, today
    )
    return _fill_missing_totals(
        saved,
        delivery.compute_delivery_metrics(filtered_df, "filter_id").drop("avg_delay"),
    )


def aggregate_quotation_totals(
    current_df: DataFrame, saved: DataFrame, today: date
) -> DataFrame:
    """Compute the total value and the overall, expired and expiring quotation counts."""
    quotations_df = quotations.with_expiry(current_df, today)
    filtered_df = selection.join_saved_selections(
        quotations_df, saved, selection.QUOTATIONS_PAGE, today
    )
    totals_df = filtered_df.groupBy("filter_id").agg(
        count("*").alias("quotations"),
        money_total("net_total").alias("total_value"),
        count_if(col("quote_status") == "Expired").alias("expired"),
        count_if("expiring_soon").alias("expiring_soon"),
    )
    return _fill_missing_totals(saved, totals_df)


def _aggregate_order_totals(
    filtered_df: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    return filtered_df.groupBy("filter_id").agg(
        count("*").alias("lines"),
        count_distinct("sales_order_id").alias("orders"),
        F.sum(amount_col).alias(output_col),
    )


def _fill_missing_totals(saved: DataFrame, totals_df: DataFrame) -> DataFrame:
    return saved.select("filter_id").join(totals_df, "filter_id", "left").fillna(0)


def _evaluate_order_filters(
    spark: SparkSession,
    data_dir: str,
    compute_totals: Callable[[DataFrame, DataFrame, date], DataFrame],
    today: date,
    filters_dir: str | None,
) -> DataFrame:
    saved = read_extract(spark, filters_dir or data_dir, "dashboard_filters")
    return compute_totals(read_order_fact(spark, data_dir), saved, today)


def filtered_order_overview(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    filters_dir: str | None = None,
) -> DataFrame:
    """Return open order totals per selection, with delivery status based on the promised date."""
    return _evaluate_order_filters(spark, data_dir, overview_totals, today, filters_dir)


def filtered_backlog(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    filters_dir: str | None = None,
) -> DataFrame:
    """Return backlog totals per selection, with delivery status relative to ``today``."""
    return _evaluate_order_filters(spark, data_dir, backlog_totals, today, filters_dir)


def filtered_delivery(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    filters_dir: str | None = None,
) -> DataFrame:
    """Return on-time and late order counts per selection, relative to the order date."""
    return _evaluate_order_filters(spark, data_dir, delivery_totals, today, filters_dir)


def filtered_quotations(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    filters_dir: str | None = None,
) -> DataFrame:
    """Return quotation totals per selection, ignoring the item and delivery status filters."""
    current_df = quotations.read_quotations(spark, data_dir, selection.NO_FILTERS)
    saved = read_extract(spark, filters_dir or data_dir, "dashboard_filters")
    return aggregate_quotation_totals(current_df, saved, today)
