"""Links between quotations, orders and invoices.

An order references its quotation in ``quotation_item``. An invoice line references the order it
bills, and counts only once its invoice is submitted. References to missing documents are ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    datediff,
    lit,
    trim,
    when,
)

from saleslake.functions.numbers import round_to_cents, coalesce_zero
from saleslake.operators.columns import union_all
from saleslake.operators.components import connected_components
from saleslake.operators.lookup import lookup
from saleslake.plans import documents
from saleslake.sources.extracts import read_extract
from saleslake.sources.schemas import QUOTATION, SALES_INVOICE, SALES_ORDER
from saleslake.sources.scratch import materialize

DOCSTATUS_SUBMITTED = 1


def aggregate_billing_by_order(
    orders: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Compute billed and unbilled amounts per order. Sales returns count as negative amounts."""
    billing_totals = (
        invoice_lines.withColumn("sales_order_id", _billed_order_id())
        .groupBy("sales_order_id")
        .agg(
            F.sum("item_amount").alias("billed"),
            count_distinct("sales_invoice_id").alias("invoices"),
            F.max("posting_date").alias("last_posting_date"),
        )
    )
    return orders.join(billing_totals, "sales_order_id", "left").select(
        "sales_order_id",
        round_to_cents("ordered_amount").alias("ordered_amount"),
        round_to_cents(coalesce_zero("billed")).alias("billed_amount"),
        round_to_cents(col("ordered_amount") - coalesce_zero("billed")).alias(
            "unbilled_amount"
        ),
        coalesce_zero("invoices").alias("invoices"),
        "last_posting_date",
    )


def aggregate_orders_by_quotation(
    quotations: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each quotation with its order count, ordered amount and days to first order."""
    order_totals = orders.groupBy(trim("quotation_item").alias("quotation_id")).agg(
        count("*").alias("orders"),
        F.sum("ordered_amount").alias("ordered_amount"),
        F.min("order_date").alias("first_order_date"),
    )
    return quotations.join(order_totals, "quotation_id", "left").select(
        "quotation_id",
        "net_total",
        coalesce_zero("orders").alias("orders"),
        round_to_cents(coalesce_zero("ordered_amount")).alias("ordered_amount"),
        "first_order_date",
        datediff("first_order_date", "transaction_date").alias("days_to_order"),
    )


def group_linked_documents(
    quotations: DataFrame, orders: DataFrame, invoice_lines: DataFrame
) -> DataFrame:
    """Assign each document to its connected component in the graph of document links.

    Most links resolve without iteration by first mapping each document to an anchor node: an order
    to its quotation, an invoice to the minimum anchor of its orders, and any other document to
    itself. Only invoices with multiple anchors contribute edges to the connected components
    search, so it runs on a small fraction of the graph.
    """
    quotation_nodes = _to_labelled_nodes(
        quotations, QUOTATION, "quotation_id"
    ).selectExpr("*", "label AS anchor")
    order_nodes = _to_labelled_nodes(
        orders, SALES_ORDER, "sales_order_id", "quotation_item"
    )
    order_nodes = lookup(
        order_nodes,
        quotation_nodes.select("name", "anchor"),
        {"name": trim("quotation_item")},
    )
    order_nodes = materialize(
        _with_anchor(order_nodes.drop("quotation_item"), col("anchor"))
    )

    billing_links = invoice_lines.select(
        "sales_invoice_id", _billed_order_id().alias("billed")
    ).distinct()
    billing_links = lookup(
        billing_links, order_nodes.select("name", "anchor"), {"name": "billed"}
    )
    # collect_set is bounded: an invoice has at most one anchor per line, and all of its lines
    # already fit in a single source row.
    invoice_anchors = billing_links.groupBy("sales_invoice_id").agg(
        collect_set("anchor").alias("anchors")
    )
    invoice_nodes = _to_labelled_nodes(
        invoice_anchors, SALES_INVOICE, "sales_invoice_id", "anchors"
    )
    invoice_nodes = materialize(_with_anchor(invoice_nodes, array_min("anchors")))

    edges = invoice_nodes.selectExpr("anchor AS node", "explode(anchors) AS neighbour")
    nodes = union_all([quotation_nodes, order_nodes, invoice_nodes.drop("anchors")])
    nodes = lookup(nodes, connected_components(edges), {"node": "anchor"})
    nodes = materialize(
        nodes.select(
            "doctype", "name", "label", coalesce("component", "anchor").alias("group")
        )
    )
    groups = nodes.groupBy("group").agg(
        F.min("label").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(nodes, groups, {"group": "group"}).drop("label", "group")


def _billed_order_id() -> Column:
    return when(col("docstatus") == DOCSTATUS_SUBMITTED, col("item_sales_order"))


def _to_labelled_nodes(
    df: DataFrame, doctype: str, id_column: str, *extra_columns: str
) -> DataFrame:
    return df.select(
        lit(doctype).alias("doctype"),
        col(id_column).alias("name"),
        concat(lit(f"{doctype}/"), id_column).alias("label"),
        *extra_columns,
    )


def _with_anchor(nodes: DataFrame, anchor: Column) -> DataFrame:
    return nodes.withColumn("anchor", coalesce(anchor, "label"))


def _read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.current_orders(read_extract(spark, data_dir, "sales_orders"))


def _read_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.current_quotations(read_extract(spark, data_dir, "quotations"))


def _read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.invoice_lines(read_extract(spark, data_dir, "sales_invoices"))


def order_billing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each order's value with the amount billed on submitted invoices."""
    return aggregate_billing_by_order(
        _read_orders(spark, data_dir), _read_invoice_lines(spark, data_dir)
    )


def quotation_order_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion metrics per quotation: order count, ordered amount and days to order."""
    return aggregate_orders_by_quotation(
        _read_quotations(spark, data_dir), _read_orders(spark, data_dir)
    )


def linked_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group quotations, orders and invoices that are linked directly or transitively.

    The group ID is the minimum ``doctype/name`` in the group.
    """
    return group_linked_documents(
        _read_quotations(spark, data_dir),
        _read_orders(spark, data_dir),
        _read_invoice_lines(spark, data_dir),
    )
