"""Silver layer: parse the latest Bronze batch of each document type into a flat table.

A Bronze page is a JSON array of documents. Invalid pages are skipped and can be quarantined with
``bronze_quarantine``. Every document in a valid page is kept: unparseable values become null.

Tables that explode several child arrays of a document have one row per combination. Each array
has a position column (``line_no``, ``term_no``, ...); filter to rows where it is at most 1 to
remove that array's fan-out before summing.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    forall,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from saleslake.functions.numbers import total
from saleslake.functions.parsing import parse_number
from saleslake.functions.strict_json import stringify_leaves, parse_value
from saleslake.operators.columns import (
    parse_columns,
    trim_columns,
    union_all,
    with_column_evaluated_once,
)
from saleslake.operators.nested import flatten_child
from saleslake.operators.versions import filter_latest_run
from saleslake.plans import documents
from saleslake.session import JSON_SETTINGS, run_concurrently, set_defaults
from saleslake.sources import schemas
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake, Table

PAGE_COLUMNS = ("batchid", "creationdate", "md5")

# Stored column that distinguishes rows from duplicate copies of the same document.
COPY_NO = "copy_no"

# Order columns returned by the job. The table also stores the positions and each term's due date.
_ORDER_COLUMNS = """
    sales_order_id customer order_date delivery_date status company grand_total currency
    quotation_item modified per_delivered per_billed item_id item_code item_name qty delivered_qty
    rate amount warehouse base_payment_amount payment_amount outstanding invoice_portion open_qty
    open_amount is_fully_delivered
""".split()

# Invoice string columns to trim, and child fields added to those in the typed extract.
_INVOICE_TRIM_COLUMNS = """
    sales_invoice_id customer customer_name customer_group territory company currency
    apply_discount_on customer_address shipping_address status
""".split()
_INVOICE_LINE_EXTRA_FIELDS = """
    image uom custom_margin_amount custom_margin_percentage stock_qty price_list_rate
    base_price_list_rate discount_percentage expense_account cost_center delivered_qty
    incoming_rate total_weight
""".split()
_INVOICE_LINE_FIELDS = {
    **documents.INVOICE_LINE_COLUMNS,
    "item_group": "item_group",
    **{f"item_{field}": field for field in _INVOICE_LINE_EXTRA_FIELDS},
}
# Output column -> source field, for payments and sales team members.
_PAYMENT_FIELDS = {
    "payment_name": "name",
    "payment_method": "payment_method",
    "payment_amount": "payment_amount",
    "payment_date": "date",
    "payment_due_date": "due_date",
    "payment_invoice_portion": "invoice_portion",
}
_SALES_TEAM_FIELDS = {
    "sales_team_name": "name",
    "sales_person": "sales_person",
    "allocated_amount": "allocated_amount",
    "allocated_percentage": "allocated_percentage",
}


def get_latest_batch(
    pages: DataFrame, doctype: str, order_by: str = "creationdate"
) -> DataFrame:
    """Return the pages of a doctype's latest non-withdrawn batch, by run time or ``batchid``."""
    doctype_pages = pages.filter(col("doctype") == doctype)
    active_pages = doctype_pages.filter("islatest")
    if order_by == "batchid":
        return doctype_pages.filter(
            col("batchid") == active_pages.agg(F.max("batchid")).scalar()
        )
    return filter_latest_run(active_pages, order_by)


def parse_pages(pages: DataFrame, doctype: str) -> DataFrame:
    """Parse each page into ``documents``, an array of string-valued structs (null if invalid)."""
    set_defaults(pages.sparkSession, JSON_SETTINGS)
    page_schema = ArrayType(schemas.DOCUMENT_SCHEMAS[doctype])
    parsed = with_column_evaluated_once(
        pages, "documents", stringify_leaves(parse_value(col("data")), page_schema)
    )
    records = col("documents")
    validated = parsed.withColumn(
        "documents", when(_all_records_valid(records), records)
    )
    return validated.drop("data", "doctype", "islatest")


def find_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return pages that are not a JSON array of objects, with a ``reason`` and ``data_length``."""
    set_defaults(pages.sparkSession, JSON_SETTINGS)
    parsed, length = col("parsed"), F.length("data")
    minimal_schema = ArrayType(StructType().add("name", StringType()))
    reason = (
        when(coalesce(length, lit(0)) == 0, "missing")
        .when(parsed.isNull(), "malformed")
        .when(
            ~_all_records_valid(stringify_leaves(parsed, minimal_schema)),
            "not_documents",
        )
    )
    return (
        with_column_evaluated_once(pages, "parsed", parse_value(col("data")))
        .withColumns({"reason": reason, "data_length": length.cast("bigint")})
        .filter("reason IS NOT NULL")
        .drop("parsed")
    )


def flatten_customers(parsed: DataFrame) -> DataFrame:
    """Return one row per customer document."""
    customers = _explode_documents(parsed, schemas.CUSTOMER)
    return customers.withColumnsRenamed(
        {"name": "customer_id", "customer_name": "customer"}
    )


def flatten_items(parsed: DataFrame) -> DataFrame:
    """Return one row per item document."""
    return _explode_documents(parsed, schemas.ITEM)


def flatten_orders(parsed: DataFrame) -> DataFrame:
    """Return one row per order line and payment term, with open quantities. Dates stay strings."""
    doctype = schemas.SALES_ORDER
    orders = _explode_documents(parsed, doctype).withColumnsRenamed(
        documents.ORDER_COLUMN_RENAMES
    )
    lines = _explode_child(
        orders, doctype, "items", documents.ORDER_LINE_COLUMNS, "line_no"
    )
    lines = documents.with_open_quantities(lines)
    return _explode_child(
        lines, doctype, "payment_schedule", documents.PAYMENT_TERM_COLUMNS, "term_no"
    )


def flatten_quotations(parsed: DataFrame) -> DataFrame:
    """Return one row per quotation line."""
    doctype = schemas.QUOTATION
    quotations = _explode_documents(
        parsed, doctype, dates=["transaction_date", "valid_till"]
    )
    return _explode_child(
        quotations, doctype, "items", documents.QUOTATION_LINE_COLUMNS, "line_no"
    )


def flatten_invoice_lines(parsed: DataFrame) -> DataFrame:
    """Return one row per invoice line; ``payments`` and ``sales_team`` stay nested and uncast."""
    doctype = schemas.SALES_INVOICE
    invoices = _explode_documents(parsed, doctype, dates=["posting_date", "due_date"])
    invoices = invoices.withColumnRenamed("name", "sales_invoice_id").withColumn(
        "largest_payment", array_max(transform("payments.payment_amount", parse_number))
    )
    trimmed = trim_columns(invoices, _INVOICE_TRIM_COLUMNS)
    return _explode_child(trimmed, doctype, "items", _INVOICE_LINE_FIELDS, "line_no")


def flatten_invoices(parsed: DataFrame) -> DataFrame:
    """Return one row per combination of invoice line, payment and sales team member."""
    doctype = schemas.SALES_INVOICE
    with_payments = _explode_child(
        flatten_invoice_lines(parsed),
        doctype,
        "payments",
        _PAYMENT_FIELDS,
        "payment_no",
    )
    return _explode_child(
        with_payments, doctype, "sales_team", _SALES_TEAM_FIELDS, "member_no"
    )


@dataclass(frozen=True)
class SilverTableSpec:
    """Table name, flatten function and batch ordering column for a document type."""

    name: str
    flatten: Callable[[DataFrame], DataFrame]
    newest_by: str


# Batch IDs are not chronological when manual and scheduled runs are mixed. The nightly job uses
# ``refresh_stale_tables``, which orders by run time for every document type.
SILVER_TABLES = {
    schemas.ITEM: SilverTableSpec("silver/item", flatten_items, "creationdate"),
    schemas.QUOTATION: SilverTableSpec(
        "silver/quotation", flatten_quotations, "batchid"
    ),
    schemas.SALES_ORDER: SilverTableSpec(
        "silver/sales_order", flatten_orders, "creationdate"
    ),
    schemas.SALES_INVOICE: SilverTableSpec(
        "silver/sales_invoice", flatten_invoices, "batchid"
    ),
    schemas.CUSTOMER: SilverTableSpec(
        "silver/customer", flatten_customers, "creationdate"
    ),
}


def refresh_table(
    pages: DataFrame, lake: Lake, doctype: str, may_empty: bool = True
) -> dict[str, int]:
    """Overwrite one Silver table from its latest batch.

    Returns the batch's ``pages``, ``bad_pages`` and ``documents`` counts, which are observed
    during the write to avoid parsing twice. If ``may_empty`` is False, a batch with no documents
    leaves a non-empty table unchanged and raises ``EmptyLoadError``.
    """
    spec = SILVER_TABLES[doctype]
    observation = Observation()
    parsed = parse_pages(
        get_latest_batch(pages, doctype, spec.newest_by), doctype
    ).observe(
        observation,
        count("*").alias("pages"),
        count_if(isnull("documents")).alias("bad_pages"),
        total(array_size("documents")).alias("documents"),
    )
    lake.table(spec.name).overwrite(spec.flatten(parsed), may_empty=may_empty)
    return observation.get


def refresh_all_tables(pages: DataFrame, lake: Lake) -> DataFrame:
    """Overwrite all five Silver tables and return their row counts alongside the Bronze counts."""

    def refresh_and_count(doctype: str) -> DataFrame:
        counts = refresh_table(pages, lake, doctype)
        return read_silver(lake, doctype).agg(
            lit(doctype).alias("doctype"),
            *[
                lit(counts[name]).cast("bigint").alias(name)
                for name in ("pages", "bad_pages", "documents")
            ],
            count("*").alias("silver_rows"),
        )

    return union_all(
        run_concurrently(lake.spark, refresh_and_count, SILVER_TABLES)
    ).filter("pages > 0")


def refresh_stale_tables(
    bronze: Table, stored_runs: Mapping[str, Sequence[str]], lake: Lake
) -> None:
    """Overwrite only the Silver tables not built from their doctype's latest run in ``stored_runs``.

    Each Silver table records its source run, so unchanged document types are skipped and changed
    ones read only their batch's partition of the lake's Bronze table.
    """
    pages = bronze.read()

    def refresh_if_stale(doctype: str) -> None:
        table = get_silver_table(lake, doctype)
        latest_run = max(stored_runs.get(doctype, [""]))
        if table.progress().get("bronze_run") != latest_run:
            table.overwrite(
                flatten_batch(pages, doctype, latest_run), {"bronze_run": latest_run}
            )

    run_concurrently(lake.spark, refresh_if_stale, SILVER_TABLES)


def flatten_batch(pages: DataFrame, doctype: str, run_time: str) -> DataFrame:
    """Parse and flatten the batch for the given document type and run time into Silver rows."""
    batch = pages.filter(
        (col("doctype") == doctype) & (col("creationdate") == run_time)
    )
    return SILVER_TABLES[doctype].flatten(parse_pages(batch, doctype))


def get_silver_table(lake: Lake, doctype: str) -> Table:
    return lake.table(SILVER_TABLES[doctype].name)


def read_silver(lake: Lake, doctype: str) -> DataFrame:
    """Read the Silver table for a document type."""
    return get_silver_table(lake, doctype).read()


def _all_records_valid(records: Column) -> Column:
    return forall(records, lambda record: record.isNotNull()).eqNullSafe(True)


def _explode_documents(
    parsed: DataFrame, doctype: str, dates: Iterable[str] = ()
) -> DataFrame:
    """Explode to one row per document, with page columns last. Parse numbers and ``dates``."""
    schema = schemas.DOCUMENT_SCHEMAS[doctype]
    page_columns = [name for name in parsed.columns if name != "documents"]
    df = parsed.select(inline("documents"), *page_columns)
    df = df.withColumn(COPY_NO, monotonically_increasing_id())
    string_array_columns = [
        field.name for field in schema if field.dataType == schemas.TEXT_LIST
    ]
    numeric_types = _filter_numeric_types(
        {field.name: field.dataType for field in schema}
    )
    return parse_columns(
        df.drop(*string_array_columns),
        numeric_types | dict.fromkeys(dates, schemas.DATE),
    )


def _explode_child(
    df: DataFrame,
    doctype: str,
    array_column: str,
    columns: Mapping[str, str],
    position_column: str,
) -> DataFrame:
    element_schema = schemas.DOCUMENT_SCHEMAS[doctype][
        array_column
    ].dataType.elementType
    types = {name: element_schema[field].dataType for name, field in columns.items()}
    return parse_columns(
        flatten_child(df, array_column, columns, position_column),
        _filter_numeric_types(types),
    )


def _filter_numeric_types(types: Mapping[str, DataType]) -> dict[str, DataType]:
    return {
        name: dtype for name, dtype in types.items() if isinstance(dtype, NumericType)
    }


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_extract(spark, data_dir, "bronze_batches")
    return pages.select("doctype", *PAGE_COLUMNS, "islatest", "data")


def _refresh_and_read(
    spark: SparkSession, data_dir: str, out_dir: str | None, doctype: str
) -> DataFrame:
    lake = Lake.at(spark, out_dir)
    may_empty = doctype not in (schemas.QUOTATION, schemas.SALES_INVOICE)
    refresh_table(read_pages(spark, data_dir), lake, doctype, may_empty)
    return read_silver(lake, doctype).drop(COPY_NO)


def silver_customer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver customer table from the batch with the latest run time."""
    return _refresh_and_read(spark, data_dir, out_dir, schemas.CUSTOMER)


def silver_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver item table from the batch with the latest run time."""
    return _refresh_and_read(spark, data_dir, out_dir, schemas.ITEM)


def silver_sales_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver order table: one row per line and payment term, with open quantities."""
    orders = _refresh_and_read(spark, data_dir, out_dir, schemas.SALES_ORDER)
    return orders.select(*_ORDER_COLUMNS, *PAGE_COLUMNS)


def silver_quotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver quotation table: one row per line, with all header fields.

    A batch with no parseable documents raises an error instead of overwriting a non-empty table.
    """
    return _refresh_and_read(spark, data_dir, out_dir, schemas.QUOTATION)


def silver_sales_invoice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the Silver invoice table: one row per line, payment and sales team member.

    A batch with no parseable documents raises an error instead of overwriting a non-empty table.
    """
    return _refresh_and_read(spark, data_dir, out_dir, schemas.SALES_INVOICE)


def silver_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild all five Silver tables and reconcile row counts with Bronze pages and documents."""
    return refresh_all_tables(read_pages(spark, data_dir), Lake.at(spark, out_dir))


def bronze_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid pages from all batches so that documents are not dropped silently.

    The quarantine table keeps the raw payload. The reason is 'missing' (null or empty),
    'malformed' (invalid JSON) or 'not_documents' (valid JSON, but not an array of objects).
    """
    quarantine = Lake.at(spark, out_dir).table("quarantine/bronze_pages")
    invalid_pages = quarantine.overwrite(
        find_invalid_pages(read_pages(spark, data_dir))
    )
    return invalid_pages.drop("islatest", "data")
