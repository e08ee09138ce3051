"""Order fact table filters for each page of the order dashboard."""

from pyspark.sql import DataFrame

from saleslake.plans.marts.selection import (
    BACKLOG_PAGE,
    DELIVERY_PAGE,
    FORECAST_PAGE,
    OVERVIEW_PAGE,
    Selection,
    apply_selection,
)


def filter_open_lines(fact: DataFrame) -> DataFrame:
    """Return lines with an undelivered quantity, regardless of order status."""
    return fact.filter("open_qty > 0")


def filter_dated_lines(fact: DataFrame) -> DataFrame:
    """Drop lines with a null order date, since they cannot match any date range."""
    return fact.filter("order_date IS NOT NULL")


def filter_matched_lines(fact: DataFrame) -> DataFrame:
    """Return dated lines whose customer and item both have a master record."""
    return filter_dated_lines(fact).filter(
        "customer_key IS NOT NULL AND item_key IS NOT NULL"
    )


def overview_lines(fact: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected open lines that have customer and item master records."""
    return apply_selection(
        filter_open_lines(filter_matched_lines(fact)), selection, OVERVIEW_PAGE
    )


def backlog_lines(fact: DataFrame, selection: Selection) -> DataFrame:
    """Like ``overview_lines``, but filter by open value and days remaining."""
    return apply_selection(
        filter_open_lines(filter_matched_lines(fact)), selection, BACKLOG_PAGE
    )


def delivery_lines(fact: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected open lines, including those without master records."""
    return apply_selection(
        filter_open_lines(filter_dated_lines(fact)), selection, DELIVERY_PAGE
    )


def get_demand_lines(fact: DataFrame, selection: Selection) -> DataFrame:
    """Return the selected lines, open or delivered, that have customer and item master records."""
    return apply_selection(filter_matched_lines(fact), selection, FORECAST_PAGE)
