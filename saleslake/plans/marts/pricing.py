"""Comparison of order prices with list prices as of the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from saleslake.functions.numbers import round_to_cents
from saleslake.operators.columns import trim_columns
from saleslake.operators.lookup import lookup, join_run_as_of
from saleslake.plans import documents
from saleslake.sources.extracts import read_extract


def with_list_price(lines: DataFrame, item_snapshots: DataFrame) -> DataFrame:
    """Add ``list_rate`` from the latest item snapshot on or before the order date, and the line's
    ``rate_difference`` from it. Both are null if the item is missing from that snapshot.
    """
    snapshots = item_snapshots.withColumnRenamed("creationdate", "listed_at")
    prices = snapshots.groupBy("listed_at", "item_code").agg(
        F.max("standard_rate").alias("list_rate")
    )
    lines_with_snapshot = join_run_as_of(lines, "order_date", snapshots, "listed_at")
    priced_lines = lookup(
        lines_with_snapshot,
        prices,
        {"listed_at": "listed_at", "item_code": "item_code"},
    )
    difference = round_to_cents(col("rate") - col("list_rate"))
    return priced_lines.drop("listed_at").withColumn("rate_difference", difference)


def order_lines_at_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its list price as of the order date, to show discounts."""
    lines = documents.order_lines(read_extract(spark, data_dir, "sales_orders"))
    lines = lines.select("sales_order_id", "line_no", "order_date", "item_code", "rate")
    item_snapshots = read_extract(spark, data_dir, "item_masters")
    return with_list_price(
        trim_columns(lines.filter("line_no > 0"), ["item_code"]), item_snapshots
    )
