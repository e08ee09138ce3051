"""Star schema dimensions. Surrogate keys are MD5 hashes of the natural keys, so they are stable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    date_format,
    day,
    dayofweek,
    explode,
    lit,
    month,
    quarter,
    trim,
    weekofyear,
    year,
)

from saleslake.functions.keys import surrogate_key
from saleslake.operators.incremental import filter_new_records
from saleslake.plans import documents
from saleslake.plans.periods import CUT_OFFS, REPORT_DATE, get_cumulative_loads
from saleslake.plans.warehouse import staging
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake, Table

# Customer dimension columns, excluding the surrogate key.
_CUSTOMER_COLUMNS = """
    customer_id customer_name territory customer_type customer_group customer_primary_address
    sales_team_name is_internal_customer email_id mobile_no
""".split()


def customer_dimension(staged: DataFrame) -> DataFrame:
    """Return one dimension row per staged customer, without deduplicating by name."""
    return staged.select(
        surrogate_key("customer_id").alias("customer_key"), *_CUSTOMER_COLUMNS
    )


def item_dimension(staged: DataFrame) -> DataFrame:
    """Return one dimension row per staged item, without deduplicating by name."""
    item_key = surrogate_key("item_code").alias("item_key")
    return staged.select(item_key, "item_code", *staging.ITEM_ATTRIBUTES)


def company_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per trimmed, case-sensitive ``company`` in the orders or order lines."""
    names = orders.select(trim("company").alias("company")).fillna(
        staging.NOT_AVAILABLE
    )
    return names.distinct().select(
        surrogate_key("company").alias("company_key"), "company"
    )


def build_date_dimension(
    df: DataFrame, date_columns: Sequence[str], load_date: date
) -> DataFrame:
    """Return one row per distinct date in ``date_columns``. Uses ISO weeks; Sunday is day 0."""
    date_col = "date_value"
    dates = df.select(explode(array(*date_columns)).alias(date_col)).dropna().distinct()
    return dates.select(
        surrogate_key(date_col).alias("date_key"),
        date_col,
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        day(date_col).alias("day"),
        quarter(date_col).alias("quarter"),
        date_format(date_col, "MMMM").alias("month_name"),
        weekofyear(date_col).alias("week"),
        (dayofweek(date_col) - 1).alias("day_of_week"),
        date_format(date_col, "EEEE").alias("day_name"),
        lit("Y").alias("current_flag"),
        lit(load_date).alias("start_date"),
        lit(None).cast("date").alias("end_date"),
    )


def append_missing_dates(table: Table, orders: DataFrame, load_date: date) -> Table:
    """Append order dates missing from the date dimension. Existing rows are never updated."""
    dates = build_date_dimension(orders, ["order_date"], load_date)
    table.append(filter_new_records(dates, table, ["date_value"]))
    return table


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer dimension from the extracts."""
    customers = documents.current_customers(
        read_extract(spark, data_dir, "customer_masters")
    )
    return customer_dimension(staging.stage_customers(customers))


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the item dimension from the extracts."""
    items = documents.current_items(read_extract(spark, data_dir, "item_masters"))
    return item_dimension(staging.stage_items(items))


def dim_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the customer dimension from each customer's latest record."""
    table = Lake.at(spark, out_dir).table("core/dim_customer")
    return table.overwrite(read_customers(spark, data_dir))


def dim_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the item dimension from each item's latest record."""
    return (
        Lake.at(spark, out_dir)
        .table("core/dim_item")
        .overwrite(read_items(spark, data_dir))
    )


def dim_company(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the selling company dimension from the current orders."""
    orders = documents.current_orders(read_extract(spark, data_dir, "sales_orders"))
    return (
        Lake.at(spark, out_dir)
        .table("core/dim_company")
        .overwrite(company_dimension(orders))
    )


def dim_date(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Append new order dates to the date dimension, recording the load date of each."""
    table = Lake.at(spark, out_dir).table("core/dim_date")
    loads = get_cumulative_loads(
        read_extract(spark, data_dir, "sales_orders"), cut_offs
    )
    for versions, load_date in zip(loads, [*sorted(cut_offs), today], strict=True):
        append_missing_dates(table, documents.current_orders(versions), load_date)
    return table.read()
