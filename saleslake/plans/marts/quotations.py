"""Quotation dashboard marts. All statuses are included; quotations without a date are excluded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, lit, try_divide, when

from saleslake.functions.numbers import money_total
from saleslake.operators.ranking import with_top_ranks
from saleslake.plans import documents
from saleslake.plans.marts.selection import (
    NO_FILTERS,
    QUOTATIONS_PAGE,
    Selection,
    apply_selection,
)
from saleslake.plans.warehouse.facts import read_stored_fact
from saleslake.sources.extracts import read_extract

TOP_N = 10
EXPIRING_DAYS = 7

HEADER_COLUMNS = (
    "quotation_id",
    "customer_name",
    "transaction_date",
    "valid_till",
    "net_total",
    "total_qty",
    "status",
)


def selected(rows: DataFrame, selection: Selection) -> DataFrame:
    """Apply ``selection`` to dated quotations or quotation lines, filling null totals with 0."""
    dated_rows = rows.filter("transaction_date IS NOT NULL").fillna(
        0.0, ["net_total", "total_qty"]
    )
    return apply_selection(dated_rows, selection, QUOTATIONS_PAGE)


def with_expiry(quotations: DataFrame, today: date) -> DataFrame:
    """Return each quotation with days to expiry and status. A null ``valid_till`` is 'Active'."""
    days_to_expiry = datediff("valid_till", lit(today))
    return quotations.select(
        *HEADER_COLUMNS,
        days_to_expiry.alias("days_to_expiry"),
        when(days_to_expiry < 0, "Expired").otherwise("Active").alias("quote_status"),
        days_to_expiry.between(0, EXPIRING_DAYS)
        .eqNullSafe(True)
        .alias("expiring_soon"),
    )


def headline(quotations: DataFrame, today: date) -> DataFrame:
    """Aggregate quotations into a single row of KPIs."""
    total_value = money_total("net_total")
    status = col("quote_status")
    return with_expiry(quotations, today).agg(
        total_value.alias("total_value"),
        count("*").alias("quotations"),
        count_if(status == "Active").alias("active"),
        count_if(status == "Expired").alias("expired"),
        try_divide(total_value, count("*")).alias("avg_value"),
        count_if("expiring_soon").alias("expiring_soon"),
    )


def aggregate_by_status(quotations: DataFrame, today: date) -> DataFrame:
    """Aggregate quotation count and value by status (active or expired)."""
    return _aggregate_totals(with_expiry(quotations, today), "quote_status")


def per_day(quotations: DataFrame) -> DataFrame:
    """Aggregate quotation count and value by day, omitting days without quotations."""
    return _aggregate_totals(quotations, "transaction_date")


def per_customer(quotations: DataFrame, n: int = TOP_N) -> DataFrame:
    """Sum quoted value by raw customer name and rank the top ``n``."""
    totals = _aggregate_totals(quotations, "customer_name").drop("quotations")
    return with_top_ranks(totals, "customer_name", {"value_rank": "net_total"}, n)


def per_item(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Aggregate quotation count and value per item and rank the top ``n`` by value.

    Lines have no prices, so a quotation's full value is attributed once to each distinct item.
    """
    quotation_items = lines.select("quotation_id", "item_name", "net_total").distinct()
    return with_top_ranks(
        _aggregate_totals(quotation_items, "item_name"),
        "item_name",
        {"value_rank": "net_total"},
        n,
    )


def _aggregate_totals(quotations: DataFrame, group_column: str) -> DataFrame:
    grouped = quotations.dropna(subset=group_column).groupBy(group_column)
    return grouped.agg(
        count("*").alias("quotations"), money_total("net_total").alias("net_total")
    )


def read_quotations(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the selected quotations from the stored fact table, falling back to the extract."""
    if stored_lines := _read_stored_lines(spark, data_dir, selection):
        return documents.first_lines(stored_lines)
    versions = _read_versions(spark, data_dir, selection)
    return selected(documents.current_quotations(versions), selection)


def read_quotation_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Read the selected quotation lines from the stored fact table, falling back to the extract."""
    if stored_lines := _read_stored_lines(spark, data_dir, selection):
        return stored_lines
    versions = _read_versions(spark, data_dir, selection)
    return selected(documents.quotation_lines(versions), selection)


def _read_stored_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame | None:
    date_range = selection.start_date, selection.end_date
    fact = read_stored_fact(spark, data_dir, "fact_quotation", *date_range)
    return fact and selected(fact, selection)


def _read_versions(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    versions = read_extract(spark, data_dir, "quotations")
    return documents.skip_early_runs(versions, "transaction_date", selection.start_date)


def quotation_status(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return each quotation with its days to expiry, flagging those that expire within a week."""
    return with_expiry(read_quotations(spark, data_dir, selection), selection.today)


def quotation_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return total quoted value and counts of active, expired and soon-to-expire quotations."""
    return headline(read_quotations(spark, data_dir, selection), selection.today)


def quotation_status_counts(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return quotation count and value by status (active or expired)."""
    return aggregate_by_status(
        read_quotations(spark, data_dir, selection), selection.today
    )


def quotation_value_by_customer(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return quoted value per customer, with the top ten ranked."""
    return per_customer(read_quotations(spark, data_dir, selection))


def quotation_value_by_item(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the total value of the quotations containing each item, with the top ten ranked."""
    return per_item(read_quotation_lines(spark, data_dir, selection))


def quotation_daily_trend(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return quotation count and value by transaction date."""
    return per_day(read_quotations(spark, data_dir, selection))
