"""Backlog dashboard: ordered but undelivered quantities, valued at each line's rate."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    desc_nulls_last,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trim,
    trunc,
    when,
)

from saleslake.functions.numbers import coalesce_zero, total
from saleslake.functions.text import match_key, money_text
from saleslake.operators.lookup import lookup
from saleslake.operators.ranking import number_rows, top_n
from saleslake.operators.versions import first_per_key
from saleslake.plans import documents
from saleslake.plans.marts.order_lines import (
    backlog_lines,
    filter_dated_lines,
    filter_open_lines,
)
from saleslake.plans.marts.selection import NO_FILTERS, URGENT_DAYS, Selection
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.sources.extracts import read_extract
from saleslake.sources.scratch import materialize

TOP_N = 15

# Multiplying a half-unit quantity by a two-decimal price requires three decimal places.
VALUE_DECIMALS = 3

# HyperLogLog sketches with 2^14 buckets: 8 kB each, with a standard error of 0.8%.
SKETCH_BITS = 14

# Supported sort orders for the priority list. A leading minus sorts a column descending.
SORT_ORDERS = {
    "priority": ["delivery_date", "-pending_amount"],
    "status": ["urgency"],
    "delivery_soonest": ["delivery_date"],
    "delivery_latest": ["-delivery_date"],
    "ordered_newest": ["-order_date"],
    "ordered_oldest": ["order_date"],
    "value_highest": ["-pending_amount"],
    "value_lowest": ["pending_amount"],
    "quantity_highest": ["-pending_qty"],
    "quantity_lowest": ["pending_qty"],
    "customer_ascending": ["customer_name"],
    "customer_descending": ["-customer_name"],
    "order_id": [],
}
DELIVERY_STATUSES = ("Overdue", "Urgent", "On Track")


def compute_kpis(lines: DataFrame) -> DataFrame:
    """Compute one row of KPIs. ``avg_open_days`` is the mean order-to-delivery time per line."""
    return lines.agg(
        total("open_amount").alias("total_open_value"),
        count_distinct("sales_order_id").alias("open_orders"),
        coalesce_zero(avg(datediff("delivery_date", "order_date"))).alias(
            "avg_open_days"
        ),
        total("open_qty").alias("total_open_qty"),
        count_distinct("customer_name").alias("affected_customers"),
        count_distinct("item_name").alias("affected_items"),
    )


def top_by_open_value(lines: DataFrame, group_column: str, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` values of ``group_column`` by total open value."""
    totals = _aggregate_totals(lines, group_column).withColumn(
        "open_value", F.round("open_value", VALUE_DECIMALS)
    )
    return top_n(totals, "open_value", group_column, n)


def aggregate_by_month(lines: DataFrame) -> DataFrame:
    """Aggregate the backlog by order month and add display labels."""
    return _aggregate_totals(lines, trunc("order_date", "month").alias("month")).select(
        "month",
        date_format("month", "MMM yyyy").alias("month_label"),
        "open_value",
        "open_qty",
        "order_count",
        money_text("open_value").alias("open_value_text"),
    )


def build_priority_list(
    lines: DataFrame, today: date, sort_by: str = "priority"
) -> DataFrame:
    """Return all open lines with their delivery status, numbered by one of ``SORT_ORDERS``.

    Null delivery dates count as on track and sort last. Ties are broken by order ID and line number.
    """
    if sort_by not in SORT_ORDERS:
        raise ValueError(
            f"Unknown sort order {sort_by!r}; choose from {list(SORT_ORDERS)}"
        )
    days_left = datediff("delivery_date", lit(today))
    urgency = when(days_left < 0, 0).when(days_left <= URGENT_DAYS, 1).otherwise(2)
    line_details = lines.select(
        "sales_order_id",
        "line_no",
        "customer_name",
        "item_name",
        col("qty").alias("ordered_qty"),
        col("open_qty").alias("pending_qty"),
        "rate",
        F.round("open_amount", VALUE_DECIMALS).alias("pending_amount"),
        "order_date",
        "delivery_date",
        days_left.alias("days_until_delivery"),
        urgency.alias("urgency"),
    )
    sort_columns = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in [*SORT_ORDERS[sort_by], "sales_order_id", "line_no"]
    ]
    status = get(lit(list(DELIVERY_STATUSES)), "urgency")
    return (
        number_rows(line_details, sort_columns)
        .withColumn("delivery_status", status)
        .drop("urgency")
    )


def aggregate_by_day_and_status(lines: DataFrame) -> DataFrame:
    """Count open orders by order date and status, and add each status's total across all dates."""
    daily_counts = lines.groupBy("order_date", "order_status").agg(
        count_distinct("sales_order_id").alias("num_orders")
    )
    # After aggregation, each window partition has one row per day regardless of order volume.
    status_total = F.sum("num_orders").over(Window.partitionBy("order_status"))
    return daily_counts.withColumn("status_orders", status_total)


def get_order_details(
    lines: DataFrame, day: date | None = None, status: str | None = None
) -> DataFrame:
    """Return the first open line of each order, optionally filtered by order date or status.

    ``point_orders`` is the number of orders with the same order date and status.
    """
    if day is not None:
        lines = lines.filter(col("order_date") == day)
    if status is not None:
        lines = lines.filter(col("order_status") == status)
    group_columns = ["order_date", "order_status"]
    line_details = lines.selectExpr(
        "sales_order_id",
        *group_columns,
        "customer_name",
        "item_name",
        "open_amount AS amount",
        "line_no",
    )
    orders = materialize(
        first_per_key(line_details, ["sales_order_id"], "line_no").drop("line_no")
    )
    counts = orders.groupBy(*group_columns).agg(count("*").alias("point_orders"))
    return lookup(orders, counts, {name: name for name in group_columns})


def summarize_urgency(lines: DataFrame, today: date) -> DataFrame:
    """Compute overdue and urgent line counts, mean days to delivery and the largest open amount."""
    days_left = datediff("delivery_date", lit(today))
    return lines.agg(
        count_if(days_left < 0).alias("overdue_lines"),
        count_if(days_left.between(0, URGENT_DAYS)).alias("urgent_lines"),
        avg(days_left).alias("avg_days_to_delivery"),
        F.max("open_amount").alias("largest_pending_amount"),
    )


def estimate_distinct_counts(lines: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and items in raw lines, per month and overall ('all').

    Only HyperLogLog sketches are shuffled, and the overall row merges the monthly sketches.
    """
    distinct_keys = {
        "orders": col("sales_order_id"),
        "customers": match_key("customer"),
        "items": trim("item_code"),
    }
    # Sketches ignore empty strings, which are valid values here, so add a prefix to count them.
    sketches = [
        hll_sketch_agg(concat(lit("="), key), SKETCH_BITS).alias(name)
        for name, key in distinct_keys.items()
    ]
    monthly_sketches = lines.groupBy(trunc("order_date", "month").alias("month")).agg(
        count("*").alias("open_lines"), *sketches
    )
    period = explode(array(date_format("month", "yyyy-MM"), lit("all")))
    return (
        monthly_sketches.withColumn("period", period)
        .groupBy("period")
        .agg(
            F.sum("open_lines").alias("open_lines"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )


def _aggregate_totals(lines: DataFrame, group_column: Column | str) -> DataFrame:
    return lines.groupBy(group_column).agg(
        F.sum("open_amount").alias("open_value"),
        F.sum("open_qty").alias("open_qty"),
        count_distinct("sales_order_id").alias("order_count"),
    )


def _read_backlog_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    fact = read_order_fact(spark, data_dir, selection.start_date, selection.end_date)
    return backlog_lines(fact, selection)


def backlog_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the backlog's value, quantity and distinct order, customer and item counts."""
    return compute_kpis(_read_backlog_lines(spark, data_dir, selection))


def backlog_by_customer(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top 15 customers by open value."""
    return top_by_open_value(
        _read_backlog_lines(spark, data_dir, selection), "customer_name"
    )


def backlog_by_item(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top 15 items by open value."""
    return top_by_open_value(
        _read_backlog_lines(spark, data_dir, selection), "item_name"
    )


def backlog_monthly_trend(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return backlog totals by order month."""
    return aggregate_by_month(_read_backlog_lines(spark, data_dir, selection))


def backlog_priority_list(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    sort_by: str = "priority",
) -> DataFrame:
    """Rank all open lines, by default by earliest delivery date and then highest open value."""
    return build_priority_list(
        _read_backlog_lines(spark, data_dir, selection), selection.today, sort_by
    )


def backlog_orders_by_status(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Count the open orders in each status, per order date and in total."""
    return aggregate_by_day_and_status(_read_backlog_lines(spark, data_dir, selection))


def backlog_drill_down(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = NO_FILTERS,
    day: date | None = None,
    status: str | None = None,
) -> DataFrame:
    """Return order details for the daily status counts, optionally filtered by day or status."""
    return get_order_details(
        _read_backlog_lines(spark, data_dir, selection), day, status
    )


def backlog_summary(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Summarize backlog urgency as of ``selection.today``."""
    return summarize_urgency(
        _read_backlog_lines(spark, data_dir, selection), selection.today
    )


def backlog_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders, customers and items on open lines, without master data lookups."""
    lines = documents.order_lines(read_extract(spark, data_dir, "sales_orders"))
    return estimate_distinct_counts(filter_open_lines(filter_dated_lines(lines)))
