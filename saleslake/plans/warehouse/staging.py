"""Staging transformations and incremental loads for documents and master records.

``stage_*`` cleans current rows; for document lines, it also passes through any ``carried`` columns.
``load_*`` writes the rows that are strictly after the target table's high-water mark.
These loads are cheap and idempotent, but they miss late-arriving rows and updates at or before
the mark; ``maintenance.upsert_orders`` and a full warehouse build do not.

The jobs replay an extract as one load per cut-off date, then a final load of the full extract.
For a scheduled load into an existing lake, pass no cut-offs.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from saleslake.functions.text import flag_to_int
from saleslake.operators.columns import trim_columns
from saleslake.operators.incremental import (
    filter_after_watermark,
    high_water_mark,
    prune_runs_by_watermark,
    upsert,
)
from saleslake.operators.versions import filter_latest_run
from saleslake.plans import documents
from saleslake.plans.periods import CUT_OFFS, get_cumulative_loads
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake, Progress, Table

# Progress metadata key for the row count of a table's latest load.
ROWS_LOADED = "rows_loaded"

# The high-water mark for a table with no dated rows, and the defaults for null strings.
INITIAL_HIGH_WATER_MARK = "1900-01-01"
NOT_AVAILABLE = "N/A"
ORDER_DEFAULTS = {
    "customer_name": NOT_AVAILABLE,
    "company": NOT_AVAILABLE,
    "warehouse": NOT_AVAILABLE,
    "currency": NOT_AVAILABLE,
    "quotation_item": NOT_AVAILABLE,
    "item_name": "Unknown",
    "status": "Open",
}

# Descriptive customer and item attributes. History tracks changes to exactly these columns.
CUSTOMER_ATTRIBUTES = """
    customer_name customer_group customer_type territory customer_primary_address sales_team_name
    is_internal_customer email_id mobile_no
""".split()
ITEM_ATTRIBUTES = """
    item_name standard_rate asset_category country_of_origin customer_code owner warranty_period
    weight_uom weight_per_unit
""".split()

# The columns of the three document tables. The invoice details are stored but not returned.
_ORDER_COLUMNS = """
    sales_order_id line_no item_code company item_name customer_name order_date delivery_date qty
    rate amount open_qty open_amount status is_fully_delivered warehouse currency quotation_item
    per_delivered per_billed modified creationdate
""".split()
_QUOTATION_COLUMNS = """
    quotation_id line_no customer_name party_name transaction_date valid_till creation_ts company
    status docstatus order_type customer_group territory item_code item_name item_description
    currency conversion_rate total_qty net_total discount_amount additional_discount_percentage
    customer_address shipping_address batchid creationdate
""".split()
_INVOICE_COLUMNS = """
    sales_invoice_id creation_ts line_no customer customer_name company item_code item_name
    item_description item_rate item_qty item_amount posting_date due_date is_pos is_return
    docstatus status is_internal_customer is_discounted currency conversion_rate total_qty
    net_total grand_total rounded_total outstanding_amount paid_amount discount_amount remarks
    payment_amount batchid
""".split()
_INVOICE_DETAIL_COLUMNS = """
    customer_group territory apply_discount_on additional_discount_percentage customer_address
    shipping_address item_sales_order creationdate
""".split()


def stage_customers(customers: DataFrame) -> DataFrame:
    """Select customer columns, fill in defaults, and cast the audit timestamps to dates."""
    return customers.selectExpr(
        "name AS customer_id",
        *CUSTOMER_ATTRIBUTES,
        "date(creation) AS creation",
        "date(modified) AS modified_date",
    ).fillna(NOT_AVAILABLE, ["customer_group", "territory"])


def stage_items(items: DataFrame) -> DataFrame:
    """Select item columns and fill in defaults; ``creation`` is the date of the extraction run."""
    return items.selectExpr(
        "item_code",
        *ITEM_ATTRIBUTES,
        "valid_from",
        "valid_to",
        "is_current",
        "date(creationdate) AS creation",
    ).fillna(NOT_AVAILABLE, ["asset_category", "country_of_origin"])


def stage_orders(lines: DataFrame, *carried: str) -> DataFrame:
    """Clean order lines by trimming strings and filling nulls with defaults.

    ``customer`` is left unchanged, so that a null customer can't be confused with a real one
    whose name equals the default value.
    """
    derived_df = (
        lines.withColumn("customer_name", col("customer"))
        .withColumn("is_fully_delivered", flag_to_int("is_fully_delivered"))
        .selectExpr(*_ORDER_COLUMNS, "customer", "batchid", *carried)
    )
    return trim_columns(derived_df, ["item_code", *ORDER_DEFAULTS]).fillna(
        ORDER_DEFAULTS
    )


def stage_quotations(lines: DataFrame, *carried: str) -> DataFrame:
    """Select quotation line columns; ``creation_ts`` is when the quotation was first saved."""
    renamed_df = lines.withColumnRenamed("creation", "creation_ts")
    return renamed_df.selectExpr(*_QUOTATION_COLUMNS, *carried)


def stage_invoices(lines: DataFrame, *carried: str) -> DataFrame:
    """Trim names and status in invoice lines; ``creation_ts`` is the version's extraction time."""
    timestamped_df = lines.withColumn("creation_ts", col("creationdate"))
    trimmed_df = trim_columns(
        timestamped_df, ["customer", "customer_name", "company", "status"]
    )
    return trimmed_df.selectExpr(*_INVOICE_COLUMNS, *_INVOICE_DETAIL_COLUMNS, *carried)


@dataclass(frozen=True)
class StagingModel:
    """The cleaning function, watermark column and optional upsert key of a staging table."""

    clean: Callable[..., DataFrame]
    mark: str
    # Upsert key: a load replaces all rows with a matching key. If None, loads are append-only.
    key: str | None = None

    def mark_of(self, table: Table) -> str | None:
        """Return the high-water mark, or None (full load) if the table is missing or empty."""
        watermark = high_water_mark(table, self.mark)
        if watermark is None and table.exists() and table.live_folders():
            return INITIAL_HIGH_WATER_MARK
        return watermark

    def load(
        self,
        table: Table,
        df: DataFrame,
        watermark: str | None,
        progress: Progress | None = None,
    ) -> None:
        """Write the staged rows after ``watermark``, along with the new high-water mark.

        Append-only tables always drop rows whose watermark column is null.
        """
        new_df = filter_after_watermark(
            df if self.key else df.dropna(subset=self.mark), self.mark, watermark
        )
        row_count, batch_watermark = new_df.agg(
            count("*"), F.max(self.mark).cast("string")
        ).first()
        if not row_count and table.exists():
            return
        watermarks = filter(None, [batch_watermark, high_water_mark(table, self.mark)])
        new_progress = {
            **(progress or {}),
            self.mark: max(watermarks, default=None),
            ROWS_LOADED: row_count,
        }
        if self.key:
            upsert(table, new_df, self.key, progress=new_progress)
        else:
            table.append(new_df, new_progress)


MODELS = {
    "stg_customer": StagingModel(stage_customers, "creation", key="customer_id"),
    "stg_item": StagingModel(stage_items, "creation", key="item_code"),
    "stg_sales_order": StagingModel(stage_orders, "order_date", key="sales_order_id"),
    "stg_sales_invoice": StagingModel(stage_invoices, "creation_ts"),
    "stg_quotation": StagingModel(stage_quotations, "creation_ts"),
}


def get_staging_table(lake: Lake, name: str) -> Table:
    """Return a staging table. These tables are written only by high-water mark loads."""
    return lake.table(f"staging/{name}")


def load_customers(table: Table, masters: DataFrame) -> None:
    """Upsert customers from the latest snapshot that were created after the high-water mark."""
    model = MODELS["stg_customer"]
    snapshot_df = documents.current_customers(filter_latest_run(masters))
    model.load(table, stage_customers(snapshot_df), model.mark_of(table))


def load_items(table: Table, masters: DataFrame) -> None:
    """Upsert the latest snapshot if dated after the high-water mark. Absent items are retained."""
    model = MODELS["stg_item"]
    snapshot_df = documents.current_items(filter_latest_run(masters))
    model.load(table, stage_items(snapshot_df), model.mark_of(table))


def load_orders(table: Table, versions: DataFrame, look_back_days: int = 0) -> None:
    """Upsert whole orders dated after the high-water mark. The initial load includes all orders.

    ``look_back_days`` also reloads that many days up to the mark, for late or updated orders.
    """
    model = MODELS["stg_sales_order"]
    watermark = None
    if table.exists():
        max_order_date = date.fromisoformat(
            model.mark_of(table) or INITIAL_HIGH_WATER_MARK
        )
        watermark = str(max_order_date - timedelta(days=look_back_days))
    lines = documents.order_lines(
        prune_runs_by_watermark(versions, "transaction_date", watermark)
    )
    model.load(table, stage_orders(lines), watermark)


def load_quotations(table: Table, versions: DataFrame) -> None:
    """Append the quotations that were created after the high-water mark."""
    model = MODELS["stg_quotation"]
    watermark = model.mark_of(table)
    lines = documents.quotation_lines(
        prune_runs_by_watermark(versions, "creation", watermark)
    )
    model.load(table, stage_quotations(lines), watermark or INITIAL_HIGH_WATER_MARK)


def load_invoices(table: Table, versions: DataFrame) -> None:
    """Append the latest version of each invoice extracted since the last loaded run.

    The watermark is the run timestamp, so older versions are filtered out before any shuffle.
    """
    model = MODELS["stg_sales_invoice"]
    watermark = model.mark_of(table)
    lines = documents.invoice_lines(
        filter_after_watermark(versions, "creationdate", watermark)
    )
    model.load(table, stage_invoices(lines), watermark)


# Maps each staging table to its source extract and load function.
LOADS = {
    "stg_customer": ("customer_masters", load_customers),
    "stg_item": ("item_masters", load_items),
    "stg_sales_order": ("sales_orders", load_orders),
    "stg_sales_invoice": ("sales_invoices", load_invoices),
    "stg_quotation": ("quotations", load_quotations),
}


def replay_loads(
    lake: Lake, data_dir: str, name: str, cut_offs: Sequence[date], **options: int
) -> DataFrame:
    """Load the staging table ``name`` as of each cut-off date and then as of now, and return it."""
    extract_name, load_fn = LOADS[name]
    table = get_staging_table(lake, name)
    for cumulative_df in get_cumulative_loads(
        read_extract(lake.spark, data_dir, extract_name), cut_offs
    ):
        load_fn(table, cumulative_df, **options)
    return table.read()


def stg_customer_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
) -> DataFrame:
    """Load newly created customers into staging, and return the table."""
    return replay_loads(Lake.at(spark, out_dir), data_dir, "stg_customer", cut_offs)


def stg_item_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
) -> DataFrame:
    """Load each newer item snapshot into staging, and return the table."""
    return replay_loads(Lake.at(spark, out_dir), data_dir, "stg_item", cut_offs)


def stg_sales_order_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
    look_back_days: int = 0,
) -> DataFrame:
    """Incrementally load cleaned order lines into staging by order date, and return the table."""
    lake = Lake.at(spark, out_dir)
    staged_df = replay_loads(
        lake, data_dir, "stg_sales_order", cut_offs, look_back_days=look_back_days
    )
    return staged_df.select(*_ORDER_COLUMNS)


def stg_quotation_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
) -> DataFrame:
    """Append the lines of newly created quotations to staging, and return the table."""
    return replay_loads(Lake.at(spark, out_dir), data_dir, "stg_quotation", cut_offs)


def stg_sales_invoice_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
) -> DataFrame:
    """Append the lines of newly extracted invoice versions to staging, and return the table."""
    staged_df = replay_loads(
        Lake.at(spark, out_dir), data_dir, "stg_sales_invoice", cut_offs
    )
    return staged_df.select(*_INVOICE_COLUMNS)
