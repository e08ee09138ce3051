"""Per-customer account totals across quotations, orders and invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.functions.numbers import money_total, total
from saleslake.functions.text import match_key
from saleslake.operators.columns import union_all
from saleslake.plans import documents
from saleslake.sources.extracts import read_extract


def build_account_overview(
    customers: DataFrame,
    quotations: DataFrame,
    order_lines: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Return every customer with their quoted, ordered, open, invoiced and outstanding amounts.

    Amounts are aggregated by name before joining to the customer master, so the joins are
    one-to-one. If customers share a name, the amounts are assigned to the lowest customer ID.
    """
    transactions = union_all(
        [
            quotations.selectExpr("customer_name", "net_total AS quoted"),
            order_lines.selectExpr(
                "customer AS customer_name",
                "amount",
                "if(open_qty > 0, open_amount, 0) AS open",
            ),
            invoices.select("customer_name", "item_amount", "outstanding_amount"),
        ]
    )
    join_key = match_key("customer_name").alias("matched_name")
    totals = transactions.groupBy(join_key).agg(
        money_total("quoted").alias("quoted_value"),
        money_total("amount").alias("ordered_value"),
        total("open").alias("open_value"),
        money_total("item_amount").alias("invoiced_value"),
        money_total("outstanding_amount").alias("outstanding_amount"),
    )
    customer_master = customers.selectExpr("name AS customer_id", "customer_name")
    id_lookup = customer_master.groupBy(join_key).agg(
        F.min("customer_id").alias("customer_id")
    )
    totals_by_id = totals.join(id_lookup, "matched_name").drop("matched_name")
    return customer_master.join(totals_by_id, "customer_id", "left").fillna(0.0)


def customer_account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with their quotation, order and invoice totals."""
    return build_account_overview(
        documents.current_customers(read_extract(spark, data_dir, "customer_masters")),
        documents.current_quotations(read_extract(spark, data_dir, "quotations")),
        documents.order_lines(read_extract(spark, data_dir, "sales_orders")),
        documents.current_invoices(read_extract(spark, data_dir, "sales_invoices")),
    )
