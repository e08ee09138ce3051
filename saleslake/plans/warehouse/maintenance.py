"""Order and invoice table maintenance: upserts, restatements and schema evolution."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from saleslake.operators.incremental import (
    append_new,
    bucketed_by,
    month_number,
    replace_where,
    upsert,
)
from saleslake.plans import documents
from saleslake.plans.periods import (
    CUT_OFFS,
    MONTHLY_CUT_OFFS,
    get_incremental_loads,
    get_cumulative_loads,
)
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake, Table

ORDER_LINES_TABLE = "orders/lines"
RESTATEMENT_START_DATE = date(2025, 3, 1)


def upsert_orders(table: Table, lines: DataFrame) -> None:
    """Replace each order's stored lines with ``lines``, which must hold one version per order.

    Only versions newer than the stored one are applied, regardless of order date, so late,
    duplicate and out-of-order loads are safe.
    """
    upsert(table, lines, "sales_order_id", version="creationdate")


def restate_orders(table: Table, versions: DataFrame, start: date | None) -> None:
    """Overwrite orders dated on or after ``start`` with current ones; None overwrites all."""
    recent_versions = documents.skip_early_runs(versions, "transaction_date", start)
    orders = documents.current_orders(recent_versions).selectExpr(
        "sales_order_id",
        "creationdate",
        "order_date AS transaction_date",
        "customer",
        "status",
        "grand_total",
    )
    in_range = col("transaction_date") >= start if start else lit(True)
    replace_where(table.split_by(month_number("transaction_date")), orders, in_range)


def append_invoice_loads(table: Table, loads: Iterable[DataFrame]) -> DataFrame:
    """Append invoice versions with schema evolution, and return the table.

    Each load is written with its own schema. Schemas are merged on read, with nulls for missing
    columns. Versions are deduplicated on ``sales_invoice_id`` and ``creationdate``.
    """
    key_columns = ["sales_invoice_id", "creationdate"]
    for load in loads:
        bucketed_by(table, key_columns[0]).create(load.schema)
        append_new(table, load.dropDuplicates(key_columns), key_columns)
    return table.read()


def order_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = MONTHLY_CUT_OFFS,
) -> DataFrame:
    """Upsert orders that changed between cut-off dates into the order line table, and return it."""
    table = Lake.at(spark, out_dir).table(ORDER_LINES_TABLE)
    for changed_orders in get_incremental_loads(
        read_extract(spark, data_dir, "sales_orders"), cut_offs
    ):
        lines = documents.order_lines(changed_orders).selectExpr(
            "sales_order_id",
            "line_no",
            "order_date AS transaction_date",
            "status",
            "item_code",
            "qty",
            "delivered_qty",
            "amount",
            "creationdate",
        )
        upsert_orders(table, lines)
    return table.read()


def order_range_overwrite(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
    restate_from: date = RESTATEMENT_START_DATE,
) -> DataFrame:
    """Restate orders dated on or after ``restate_from``, leaving closed periods as first reported.

    The initial load writes all orders; later loads overwrite only that range. As a result, an order
    whose date moves into the range is duplicated, and one whose date moves out of it is dropped.
    """
    table = Lake.at(spark, out_dir).table("orders/reported")
    for versions in get_cumulative_loads(
        read_extract(spark, data_dir, "sales_orders"), cut_offs
    ):
        restate_orders(table, versions, restate_from if table.exists() else None)
    return table.read()
