"""The three line-level fact tables. Lookups preserve the row count; unmatched keys are null.

Documents reference customers by name, which is not unique. Matching ignores case and surrounding
spaces, and ties resolve to the lowest customer ID. When reading from extracts, header keys are
looked up once per document, before flattening. Fact tables are partitioned by month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, substring_index, trim

from saleslake.functions.keys import concat_hash_key, surrogate_key
from saleslake.operators.incremental import month_number
from saleslake.operators.lookup import broadcast_if_small, lookup, lookup_by_name
from saleslake.plans import documents
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse import dimensions, staging
from saleslake.sources.extracts import read_extract
from saleslake.sources.scratch import Intermediates, materialize
from saleslake.sources.tables import PART, Lake, Table

# Date column used to partition each fact table by month.
FACT_DATE_COLUMNS = {
    "fact_sales_order": "order_date",
    "fact_quotation": "transaction_date",
    "fact_sales_invoice": "posting_date",
}

# Columns that header lookups add to orders, and to quotations and invoices, respectively.
_CUSTOMER_LOOKUP_COLUMNS = """
    customer_key customer_id master_name territory customer_type customer_group
""".split()
_PARTY_KEYS = ["customer_key", "company_key"]

# Order fact defaults for nulls from a lookup or the source line.
ORDER_FACT_DEFAULTS = {
    "customer_name": "Unknown Customer",
    "item_name": "Unknown Item",
    "qty": 0.0,
    "rate": 0.0,
    "amount": 0.0,
    "open_qty": 0.0,
    "open_amount": 0.0,
}

# Role-playing date keys of the quotation fact, mapped to their source columns.
DATE_ROLES = {
    "creation_date_key": "creation_ts",
    "transaction_date_key": "transaction_date",
    "valid_till_date_key": "valid_till",
}

# Main columns of each fact, returned by the jobs. The stored tables have additional columns.
_ORDER_COLUMNS = """
    fact_sales_key sales_order_id line_no item_code customer_key item_key company_key customer_name
    territory customer_type customer_group item_name order_date delivery_date qty rate amount
    open_qty open_amount order_status is_fully_delivered quotation_item warehouse company
""".split()
_QUOTATION_COLUMNS = """
    fact_quotation_item_key quotation_id line_no customer_key customer_name territory
    customer_group company_key company creation_date_key transaction_date_key valid_till_date_key
    transaction_date valid_till status docstatus order_type currency conversion_rate total_qty
    net_total discount_amount item_code item_name item_key dim_item_name standard_rate
    asset_category country_of_origin
""".split()
_INVOICE_COLUMNS = """
    sales_invoice_key sales_invoice_id line_no customer_key company_key customer customer_name
    company posting_date due_date is_pos is_return docstatus status currency conversion_rate
    total_qty net_total grand_total rounded_total outstanding_amount paid_amount discount_amount
    item_code item_name item_rate item_qty item_amount payment_amount
""".split()


def order_fact(staged: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Enrich staged order lines with surrogate keys and master data customer and item names.

    ``dim_item_name`` is the item master's name with no default applied. The company dimension is
    derived from these same lines, so its key needs no join.
    """
    # Join customers last: they add the most columns, which then go through one less shuffle.
    return _finalize_order_fact(_with_customer(_with_item(staged, items), customers))


def _with_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    customer_lookup = customers.withColumnRenamed("customer_name", "master_name")
    return lookup_by_name(
        orders,
        "customer",
        customer_lookup,
        "master_name",
        "customer_id",
        _CUSTOMER_LOOKUP_COLUMNS,
    )


def _with_item(lines: DataFrame, items: DataFrame) -> DataFrame:
    item_lookup = items.selectExpr(
        "item_code", "item_key", "item_name AS dim_item_name"
    )
    return lookup(lines, item_lookup, {"item_code": "item_code"})


def _finalize_order_fact(enriched_lines: DataFrame) -> DataFrame:
    lines = enriched_lines.drop("customer_name", "item_name")
    keyed_lines = lines.withColumnRenamed("master_name", "customer_name").withColumns(
        {
            "fact_sales_key": concat_hash_key("sales_order_id", lit("-"), "item_code"),
            "company_key": surrogate_key("company"),
            "item_name": col("dim_item_name"),
            "order_status": col("status"),
        }
    )
    fact_df = keyed_lines.selectExpr(*_ORDER_COLUMNS, "customer_id", "dim_item_name")
    return fact_df.fillna(ORDER_FACT_DEFAULTS)


def quotation_fact(
    staged: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Enrich staged quotation lines with surrogate keys and item master attributes."""
    return _finalize_quotation_fact(
        _with_party_keys(staged, customers, companies), items, dates
    )


def _finalize_quotation_fact(
    lines: DataFrame, items: DataFrame, dates: DataFrame
) -> DataFrame:
    item_lookup = items.withColumnsRenamed(
        {
            "item_name": "dim_item_name",
            "customer_code": "item_customer_code",
            "owner": "item_owner",
            "weight_uom": "item_weight_uom",
            "weight_per_unit": "item_weight_per_unit",
        }
    )
    lines = lookup(lines, item_lookup, {"item_code": "item_code"})
    for key_col, date_col in DATE_ROLES.items():
        # Safe to broadcast: at most one row per calendar day, regardless of fact table size.
        date_lookup = broadcast(
            dates.selectExpr("date_value", f"date_key AS {key_col}")
        )
        lines = lookup(lines, date_lookup, {"date_value": col(date_col).cast("date")})
    return lines.withColumn("fact_quotation_item_key", quotation_item_key())


def build_invoice_fact(
    staged: DataFrame, customers: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add keys to staged invoice lines. ``sales_invoice_key`` identifies the invoice version."""
    return _finalize_invoice_fact(_with_party_keys(staged, customers, companies))


def _finalize_invoice_fact(lines: DataFrame) -> DataFrame:
    truncated_ts = substring_index(col("creation_ts").cast("string"), ".", 1)
    return lines.withColumn(
        "sales_invoice_key", concat_hash_key("sales_invoice_id", truncated_ts)
    )


def quotation_item_key() -> Column:
    """Hash the quotation ID and item code. Not unique if the item is on multiple lines."""
    return concat_hash_key("quotation_id", lit("|"), coalesce("item_code", lit("")))


def _with_party_keys(
    lines: DataFrame, customers: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add customer and company keys, preferring a case-sensitive match on the company name."""
    lines = lookup_by_name(
        lines,
        "customer_name",
        customers,
        "customer_name",
        "customer_id",
        ["customer_key"],
    )
    companies = broadcast_if_small(companies)
    lines = lookup_by_name(
        lines, "company", companies, "company", "company", ["company_key"]
    )
    exact_match_lookup = companies.selectExpr("company", "company_key AS same_case_key")
    lines = lookup(lines, exact_match_lookup, {"company": trim("company")})
    company_key = coalesce("same_case_key", "company_key")
    return lines.withColumn("company_key", company_key).drop("same_case_key")


def get_fact_table(lake: Lake, name: str) -> Table:
    """Return the named fact table, partitioned by month.

    Lookups spread each month's rows across all tasks, so the table repartitions on write.
    """
    table = Table(lake.spark, lake.path(f"core/{name}"), gather_partitions=True)
    return table.split_by(month_number(FACT_DATE_COLUMNS[name]))


def read_stored_fact(
    spark: SparkSession, data_dir: str, name: str, start: date | None, end: date | None
) -> DataFrame | None:
    """Read a fact table's monthly partitions from ``start`` to ``end``.

    Returns None unless ``data_dir`` is a lake that contains the table.
    """
    table = get_fact_table(Lake.at(spark, data_dir), name)
    if not table.exists():
        return None
    df = table.scan()
    for bound, comparison in ((start, ">="), (end, "<=")):
        if bound:
            df = df.filter(
                f"{PART} {comparison} {month_number(f'DATE {str(bound)!r}')}"
            )
    return df.drop(PART)


def read_order_fact(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Read the order fact from a lake or extracts, covering at least ``start`` to ``end``.

    When reading from extracts, columns and lookups that the caller does not use are pruned.
    """
    lines = read_stored_fact(spark, data_dir, "fact_sales_order", start, end)
    if lines is None:
        versions = read_extract(spark, data_dir, "sales_orders")
        customers = dimensions.read_customers(spark, data_dir)
        flattened = documents.order_lines(
            documents.skip_early_runs(versions, "transaction_date", start),
            lambda orders: _with_customer(orders, customers),
        )
        staged = staging.stage_orders(flattened, *_CUSTOMER_LOOKUP_COLUMNS)
        lines = _finalize_order_fact(
            _with_item(staged, dimensions.read_items(spark, data_dir))
        )
    return lines.filter(col("order_date") >= start) if start else lines


def fact_sales_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the order-line fact, with customer, item and company keys."""
    table = get_fact_table(Lake.at(spark, out_dir), "fact_sales_order")
    return table.overwrite(read_order_fact(spark, data_dir)).selectExpr(*_ORDER_COLUMNS)


def fact_quotation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the quotation-line fact, with customer, item, company and three date keys."""
    table = get_fact_table(Lake.at(spark, out_dir), "fact_quotation")
    orders = documents.current_orders(read_extract(spark, data_dir, "sales_orders"))
    customers = dimensions.read_customers(spark, data_dir)
    with Intermediates(spark):
        company_dates = materialize(orders.select("company", "order_date").distinct())
        companies = dimensions.company_dimension(company_dates)
        lines = documents.quotation_lines(
            read_extract(spark, data_dir, "quotations"),
            lambda quotations: _with_party_keys(quotations, customers, companies),
        )
        fact_df = _finalize_quotation_fact(
            staging.stage_quotations(lines, *_PARTY_KEYS),
            dimensions.read_items(spark, data_dir),
            dimensions.build_date_dimension(company_dates, ["order_date"], REPORT_DATE),
        )
        return table.overwrite(fact_df).selectExpr(*_QUOTATION_COLUMNS)


def fact_sales_invoice(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the invoice-line fact, with customer and company keys."""
    table = get_fact_table(Lake.at(spark, out_dir), "fact_sales_invoice")
    orders = documents.current_orders(read_extract(spark, data_dir, "sales_orders"))
    customers = dimensions.read_customers(spark, data_dir)
    with Intermediates(spark):
        companies = materialize(dimensions.company_dimension(orders))
        lines = documents.invoice_lines(
            read_extract(spark, data_dir, "sales_invoices"),
            lambda invoices: _with_party_keys(invoices, customers, companies),
        )
        fact_df = _finalize_invoice_fact(staging.stage_invoices(lines, *_PARTY_KEYS))
        return table.overwrite(fact_df).selectExpr(*_INVOICE_COLUMNS)
