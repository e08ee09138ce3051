"""Delivery dashboard. Includes open lines whose customer or item has no master record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    try_divide,
    when,
)

from saleslake.functions.numbers import round_to_cents, money_total, round_float_noise
from saleslake.operators.ranking import top_n
from saleslake.plans.marts.order_lines import delivery_lines
from saleslake.plans.marts.overview import TOP_N, top_by_value
from saleslake.plans.marts.selection import NO_FILTERS, Selection
from saleslake.plans.warehouse.facts import read_order_fact
from saleslake.sources.scratch import materialize


def compute_delivery_metrics(lines: DataFrame, *group_columns: str) -> DataFrame:
    """Count each group's ``lines`` and its orders due by their order date (``on_time``) or after
    it (``late``), and average the days between the two dates over the lines that have both.
    """
    delay, line_count = col("delay"), col("lines")
    orders = lines.groupBy(
        *group_columns,
        "sales_order_id",
        datediff("delivery_date", "order_date").alias("delay")
    ).agg(count("*").alias("lines"))
    mean_delay = try_divide(
        F.sum(delay * line_count), F.sum(when(delay.isNotNull(), line_count))
    )
    return orders.groupBy(*group_columns).agg(
        F.sum(line_count).alias("lines"),
        count_if(delay <= 0).alias("on_time"),
        count_if(delay > 0).alias("late"),
        mean_delay.alias("avg_delay"),
    )


def headline(lines: DataFrame) -> DataFrame:
    """Return the overall ``compute_delivery_metrics`` result, without the line count."""
    return compute_delivery_metrics(lines).drop("lines")


def aggregate_top_customer_items(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Aggregate ordered quantity and value per known item for the top ``n`` customers by value.

    Unknown items count towards a customer's value and rank, but have no output row.
    """
    known_item = when(col("item_key").isNotNull(), col("item_name")).alias("item_name")
    customer_item_totals = materialize(
        lines.groupBy("customer_name", known_item).agg(
            F.sum("qty").alias("total_qty"), F.sum("amount").alias("amount")
        )
    )
    is_known_item = col("item_name").isNotNull()
    customer_totals = customer_item_totals.groupBy("customer_name").agg(
        money_total("amount").alias("customer_value"),
        round_float_noise(F.sum(when(is_known_item, col("total_qty")))).alias(
            "customer_qty"
        ),
    )
    top_customers = top_n(
        customer_totals, "customer_value", "customer_name", n, rank="customer_rank"
    )
    return (
        customer_item_totals.filter(is_known_item)
        .join(broadcast(top_customers), "customer_name")
        .select(
            "customer_rank",
            "customer_name",
            "customer_value",
            "item_name",
            "total_qty",
            round_to_cents("amount").alias("total_value"),
            try_divide("total_qty", "customer_qty").alias("qty_share"),
        )
    )


def top_by_quantity(lines: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return the top ``n`` known items by ordered quantity."""
    known_item_lines = lines.filter("item_key IS NOT NULL")
    totals = known_item_lines.groupBy("item_name").agg(
        round_float_noise(F.sum("qty")).alias("total_qty")
    )
    return top_n(totals, "total_qty", "item_name", n)


def _read_delivery_lines(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    fact = read_order_fact(spark, data_dir, selection.start_date, selection.end_date)
    return delivery_lines(fact, selection)


def delivery_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return counts of open orders due by and after their order date, and the mean delay."""
    return headline(_read_delivery_lines(spark, data_dir, selection))


def delivery_top_customers(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top 10 customers by value of open lines, grouping unknown customers together."""
    return top_by_value(
        _read_delivery_lines(spark, data_dir, selection), "customer_name"
    )


def delivery_customer_item_breakdown(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Break down open lines by item for the top 10 customers by value."""
    return aggregate_top_customer_items(
        _read_delivery_lines(spark, data_dir, selection)
    )


def top_items_by_quantity(
    spark: SparkSession, data_dir: str, selection: Selection = NO_FILTERS
) -> DataFrame:
    """Return the top 10 items by ordered quantity on open lines."""
    return top_by_quantity(_read_delivery_lines(spark, data_dir, selection))
