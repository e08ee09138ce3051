"""Derive the current state of ERP documents and master records from the typed extracts.

An extract has one row per document per extraction run; the row from the latest run is the
document's current state. ``line_no`` is 1-based, and a document without lines keeps one row with
``line_no`` 0. Column names match the Silver tables.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array_max, col, lit, when

from saleslake.functions.numbers import coalesce_zero
from saleslake.operators.nested import DocumentTransform, flatten_latest
from saleslake.operators.versions import latest_per_key, since_first_match

RUN_COLUMN = "creationdate"

ORDER_COLUMN_RENAMES = {"name": "sales_order_id", "transaction_date": "order_date"}

# Output column -> nested struct field.
ORDER_LINE_COLUMNS = {
    "qty": "qty",
    "delivered_qty": "delivered_qty",
    "rate": "rate",
    "amount": "amount",
    "item_id": "name",
    "item_code": "item_code",
    "item_name": "item_name",
    "warehouse": "warehouse",
}
PAYMENT_TERM_COLUMNS = {
    "due_date": "due_date",
    "invoice_portion": "invoice_portion",
    "payment_amount": "payment_amount",
    "base_payment_amount": "base_payment_amount",
    "outstanding": "outstanding",
}
INVOICE_LINE_COLUMNS = {
    "item_amount": "amount",
    "item_qty": "qty",
    "item_rate": "rate",
    "item_code": "item_code",
    "item_name": "item_name",
    "item_description": "description",
    "item_sales_order": "sales_order",
    "item_so_detail": "so_detail",
}
QUOTATION_LINE_COLUMNS = {
    "item_code": "item_code",
    "item_name": "item_name",
    "item_description": "description",
}


def skip_early_runs(
    versions: DataFrame, date_col: str, start: date | None
) -> DataFrame:
    """Drop early runs that can't affect documents whose ``date_col`` is on or after ``start``."""
    return (
        since_first_match(versions, col(date_col) >= start, RUN_COLUMN)
        if start
        else versions
    )


def current_customers(masters: DataFrame) -> DataFrame:
    """Return the latest record per customer ID, including customers absent from later runs."""
    return latest_per_key(masters, ["name"], RUN_COLUMN)


def current_items(masters: DataFrame) -> DataFrame:
    """Return the latest record per item code, including items absent from later runs."""
    return latest_per_key(masters, ["item_code"], RUN_COLUMN)


def current_orders(versions: DataFrame) -> DataFrame:
    """Return the latest header per order; ``ordered_amount`` is the sum of its line amounts."""
    headers = versions.withColumn("ordered_amount", _sum_of_lines())
    renamed = headers.drop("items", "payment_schedule").withColumnsRenamed(
        ORDER_COLUMN_RENAMES
    )
    return latest_per_key(renamed, ["sales_order_id"], RUN_COLUMN)


def current_invoices(versions: DataFrame) -> DataFrame:
    """Return the latest header per invoice, with its total line amount and largest payment."""
    headers = _invoice_headers(versions).withColumn("item_amount", _sum_of_lines())
    return latest_per_key(headers.drop("items"), ["sales_invoice_id"], RUN_COLUMN)


def current_quotations(versions: DataFrame) -> DataFrame:
    """Return the latest header per quotation."""
    headers = versions.withColumnRenamed("name", "quotation_id").drop("items")
    return latest_per_key(headers, ["quotation_id"], RUN_COLUMN)


def order_lines(
    versions: DataFrame, document_transform: DocumentTransform = None
) -> DataFrame:
    """Return one row per order line, with its open quantity and amount."""
    orders = versions.withColumnsRenamed(ORDER_COLUMN_RENAMES).drop("payment_schedule")
    lines = flatten_latest(
        orders,
        "sales_order_id",
        RUN_COLUMN,
        "items",
        ORDER_LINE_COLUMNS,
        "line_no",
        document_transform,
    )
    return with_open_quantities(lines)


def order_terms(versions: DataFrame) -> DataFrame:
    """Return one row per order payment term; ``term_no`` is numbered like ``line_no``."""
    orders = versions.withColumnsRenamed(ORDER_COLUMN_RENAMES).drop("items")
    return flatten_latest(
        orders,
        "sales_order_id",
        RUN_COLUMN,
        "payment_schedule",
        PAYMENT_TERM_COLUMNS,
        "term_no",
    )


def invoice_lines(
    versions: DataFrame, document_transform: DocumentTransform = None
) -> DataFrame:
    """Return one row per invoice line; ``payment_amount`` is the invoice's largest payment."""
    invoices = _invoice_headers(versions)
    return flatten_latest(
        invoices,
        "sales_invoice_id",
        RUN_COLUMN,
        "items",
        INVOICE_LINE_COLUMNS,
        "line_no",
        document_transform,
    )


def quotation_lines(
    versions: DataFrame, document_transform: DocumentTransform = None
) -> DataFrame:
    """Return one row per quotation line."""
    quotations = versions.withColumnRenamed("name", "quotation_id")
    return flatten_latest(
        quotations,
        "quotation_id",
        RUN_COLUMN,
        "items",
        QUOTATION_LINE_COLUMNS,
        "line_no",
        document_transform,
    )


def first_lines(lines: DataFrame) -> DataFrame:
    """Keep one row per document, without a shuffle, to avoid double-counting header amounts."""
    return lines.filter("line_no <= 1")


def with_open_quantities(lines: DataFrame) -> DataFrame:
    """Add open quantity (negative if over-delivered), open amount and a fully-delivered flag."""
    open_qty = col("qty") - col("delivered_qty")
    return lines.withColumns(
        {
            "open_qty": open_qty,
            "open_amount": open_qty * col("rate"),
            "is_fully_delivered": when(open_qty == 0, "Yes").otherwise("No"),
        }
    )


def _invoice_headers(versions: DataFrame) -> DataFrame:
    return (
        versions.withColumn("payment_amount", array_max("payments.payment_amount"))
        .withColumnRenamed("name", "sales_invoice_id")
        .drop("payments", "sales_team")
    )


def _sum_of_lines() -> Column:
    total = aggregate("items.amount", lit(0.0), lambda acc, x: acc + coalesce_zero(x))
    return coalesce_zero(total)
