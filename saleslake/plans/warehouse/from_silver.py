"""Convert Silver tables to warehouse input, matching the schemas of ``plans.documents``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from saleslake.operators.columns import parse_columns
from saleslake.plans.ingest import bronze, silver
from saleslake.plans.warehouse import snapshots, staging
from saleslake.sources.schemas import (
    CUSTOMER,
    DATE,
    ITEM,
    QUOTATION,
    SALES_INVOICE,
    SALES_ORDER,
    TIMESTAMP,
)
from saleslake.sources.tables import Lake

# Source document type of each staging table.
DOCTYPES = {
    "stg_customer": CUSTOMER,
    "stg_item": ITEM,
    "stg_sales_order": SALES_ORDER,
    "stg_sales_invoice": SALES_INVOICE,
    "stg_quotation": QUOTATION,
}

# Document ID column of each Silver table.
ID_COLUMNS = {
    CUSTOMER: "customer_id",
    ITEM: "item_code",
    SALES_ORDER: "sales_order_id",
    SALES_INVOICE: "sales_invoice_id",
    QUOTATION: "name",
}

# Date and timestamp columns that Silver stores as strings.
_TEMPORAL_COLUMN_TYPES = {
    "creationdate": TIMESTAMP,
    "creation": TIMESTAMP,
    "modified": TIMESTAMP,
    "order_date": DATE,
    "delivery_date": DATE,
}


def get_current_rows(rows: DataFrame, doctype: str) -> DataFrame:
    """Return one Silver row per master record or document line, with dates and timestamps parsed.

    When present, ``listed_name`` is used as the document ID. Unlike the name in the document body,
    it is never null and is unique within a batch.
    """
    if "listed_name" in rows.columns:
        rows = rows.drop(ID_COLUMNS[doctype]).withColumnRenamed(
            "listed_name", ID_COLUMNS[doctype]
        )
    for position_col in {"term_no", "payment_no", "member_no"} & set(rows.columns):
        rows = rows.filter(f"{position_col} <= 1")
    if doctype == CUSTOMER:
        rows = rows.withColumnsRenamed(
            {"customer_id": "name", "customer": "customer_name"}
        )
    if doctype == QUOTATION:
        rows = rows.withColumnRenamed("name", "quotation_id")
    if doctype == SALES_INVOICE:
        rows = rows.drop("payment_amount").withColumnRenamed(
            "largest_payment", "payment_amount"
        )
    return parse_columns(
        rows,
        {
            name: _TEMPORAL_COLUMN_TYPES[name]
            for name in rows.columns
            if name in _TEMPORAL_COLUMN_TYPES
        },
    )


def staged(name: str, rows: DataFrame) -> DataFrame:
    """Clean Silver rows for a staging table. Document lines keep their source page's ``md5``."""
    rows = get_current_rows(rows, DOCTYPES[name])
    is_master = DOCTYPES[name] in (CUSTOMER, ITEM)
    return staging.MODELS[name].clean(rows, *([] if is_master else ["md5"]))


def take_snapshots(lake: Lake, stored_runs: Mapping[str, Sequence[str]]) -> None:
    """Update history tables from the orders and unmerged Bronze master data in ``stored_runs``."""
    pages = bronze.bronze_table(lake).read()

    def get_listings(doctype: str) -> snapshots.Listings:
        return snapshots.Listings(
            stored_runs.get(doctype, []),
            lambda run: get_current_rows(
                silver.flatten_batch(pages, doctype, run), doctype
            ),
        )

    orders = get_current_rows(silver.read_silver(lake, SALES_ORDER), SALES_ORDER)
    snapshots.update_all_snapshots(
        lake, get_listings(ITEM), get_listings(CUSTOMER), orders
    )
