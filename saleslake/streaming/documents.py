"""Streaming jobs for order and quotation versions. Results are independent of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.numbers import money_total, total
from saleslake.operators.incremental import append_new
from saleslake.plans.documents import order_lines
from saleslake.plans.warehouse.maintenance import upsert_orders
from saleslake.sources.extracts import stream_extract
from saleslake.sources.tables import PART, Lake
from saleslake.streaming.batches import shared, start_foreach_batch

CURRENT_LINES = "orders/current_lines"
ORDER_VALUES = "orders/current_values"
BUCKET_TOTALS = "orders/bucket_totals"
DAILY_TOTALS = "orders/daily_totals"
QUOTATION_VERSIONS = "quotations/saved_versions"


def start_order_lines(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the lines of each order's latest version."""
    table = lake.table(CURRENT_LINES)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        lines = order_lines(batch_df).select(
            "sales_order_id",
            "line_no",
            "status",
            "item_code",
            "qty",
            "open_qty",
            "open_amount",
            "creationdate",
        )
        with shared(lines):
            upsert_orders(table, lines)

    projected_df = orders.select("name", "status", "items", "creationdate")
    return start_foreach_batch(
        projected_df, process_batch, lake.path("checkpoints/order_lines"), every
    )


def start_daily_totals(
    orders: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the order count, value and open value per order date.

    Two intermediate tables store per-order values and per-bucket daily totals. Each micro-batch
    recomputes the buckets it affects, so an updated order no longer counts toward its previous date
    and rounding errors do not accumulate.
    """
    values_table = lake.table(ORDER_VALUES)
    daily_table = lake.table(DAILY_TOTALS)
    bucket_table = lake.table(BUCKET_TOTALS).split_by("bucket")

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with shared(_aggregate_order_values(batch_df)) as incoming_df:
            upsert_orders(values_table, incoming_df)
            affected_partitions = values_table.partitions_of(incoming_df)
        if affected_partitions or not daily_table.exists():
            bucket_table.replace_partitions(
                affected_partitions,
                _aggregate_bucket_totals(values_table.scan(affected_partitions)),
            )
            daily_table.overwrite(_aggregate_daily_totals(bucket_table.read()))

    projected_df = orders.select("name", "transaction_date", "items", "creationdate")
    return start_foreach_batch(
        projected_df, process_batch, lake.path("checkpoints/daily_totals"), every
    )


def start_quotation_versions(
    quotations: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends each quotation version once, even with duplicate or late data."""
    table = lake.table(QUOTATION_VERSIONS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with shared(batch_df.distinct()) as deduplicated_df:
            append_new(table, deduplicated_df, batch_df.columns)

    versions = quotations.selectExpr(
        "name AS quotation_id", "modified", "status", "valid_till", "net_total"
    )
    return start_foreach_batch(
        versions, process_batch, lake.path("checkpoints/quotation_versions"), every
    )


def _aggregate_order_values(versions: DataFrame) -> DataFrame:
    per_order = order_lines(versions).groupBy(
        "sales_order_id", "creationdate", "order_date"
    )
    return per_order.agg(
        total("amount").alias("order_value"),
        total(when(col("open_qty") > 0, col("open_amount"))).alias("open_value"),
    )


def _aggregate_bucket_totals(order_values: DataFrame) -> DataFrame:
    return (
        order_values.filter("order_date IS NOT NULL")
        .groupBy(col(PART).alias("bucket"), "order_date")
        .agg(
            count("*").alias("orders"),
            total("order_value").alias("order_value"),
            total("open_value").alias("open_value"),
        )
    )


def _aggregate_daily_totals(bucket_totals: DataFrame) -> DataFrame:
    return bucket_totals.groupBy("order_date").agg(
        F.sum("orders").alias("orders"),
        money_total("order_value").alias("order_value"),
        total("open_value").alias("open_value"),
    )


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available order versions and return the current order lines."""
    lake = Lake.at(spark, out_dir)
    orders = stream_extract(spark, data_dir, "sales_orders", files_per_batch)
    start_order_lines(orders, lake).awaitTermination()
    return lake.table(CURRENT_LINES).read()


def stream_daily_order_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process all available orders and updates, and return totals for each date with orders."""
    lake = Lake.at(spark, out_dir)
    orders = stream_extract(spark, data_dir, "sales_orders", files_per_batch)
    start_daily_totals(orders, lake).awaitTermination()
    return lake.table(DAILY_TOTALS).read()


def stream_document_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process available quotations, deduplicating retries and re-fetches; return all versions."""
    lake = Lake.at(spark, out_dir)
    quotations = stream_extract(spark, data_dir, "quotations", files_per_batch)
    start_quotation_versions(quotations, lake).awaitTermination()
    return lake.table(QUOTATION_VERSIONS).read()
