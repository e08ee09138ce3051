"""DuckDB SQL equivalents of the ``checks`` jobs."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES


def _not_null_test_query(model: str, column: str, table: str, value_expr: str) -> str:
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({value_expr}) AS failures, failures = 0 AS passed
        FROM {table}
    """


def _orphans_query(
    source: str,
    reference: str,
    table: str,
    value_expr: str,
    join_key: str,
    master_keys_query: str,
) -> str:
    return f"""
        SELECT '{source}' AS source, '{reference}' AS reference, value,
            count(DISTINCT name) AS documents
        FROM (SELECT name, {value_expr} AS value FROM {table})
        ANTI JOIN ({master_keys_query}) AS known(spelling) ON spelling = {join_key}
        WHERE value IS NOT NULL GROUP BY value
    """


def _column_profile_query(column: str, is_numeric: bool) -> str:
    text_expr, numeric_expr = ("NULL", column) if is_numeric else (column, "NULL")
    return f"""
        SELECT '{column.removeprefix("line.")}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count,
            min({text_expr})::VARCHAR AS min_text, max({text_expr})::VARCHAR AS max_text,
            min({numeric_expr})::DOUBLE AS min_number, max({numeric_expr})::DOUBLE AS max_number
        FROM order_lines
    """


def _union_queries(*queries: str) -> str:
    return f"WITH {CURRENT_DOCUMENT_CTES} {' UNION ALL '.join(queries)}"


WAREHOUSE_NOT_NULL_TESTS = _union_queries(
    _not_null_test_query("fact_sales_order", "sales_order_id", "order_lines", "name"),
    _not_null_test_query(
        "fact_sales_order", "item_code", "order_lines", "line.item_code"
    ),
    _not_null_test_query(
        "fact_sales_order", "order_date", "order_lines", "transaction_date"
    ),
    _not_null_test_query(
        "dim_customer", "customer_name", "customers_now", "customer_name"
    ),
    _not_null_test_query(
        "dim_customer", "customer_type", "customers_now", "customer_type"
    ),
    _not_null_test_query("dim_item", "item_code", "items_now", "item_code"),
    _not_null_test_query("dim_item", "item_name", "items_now", "item_name"),
    _not_null_test_query(
        "stg_sales_invoice", "customer_name", "invoice_lines", "customer_name"
    ),
    _not_null_test_query("stg_sales_invoice", "company", "invoice_lines", "company"),
    _not_null_test_query(
        "stg_quotation", "customer_name", "quotation_lines", "customer_name"
    ),
    _not_null_test_query("stg_quotation", "company", "quotation_lines", "company"),
)

WAREHOUSE_UNIQUE_TESTS = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT test, value, count(*) AS occurrences FROM (
        SELECT 'sales_invoice_id' AS test, name AS value FROM sales_invoices
        UNION ALL SELECT 'quotation_id', name FROM quotations
        UNION ALL SELECT 'fact_quotation_item_key', md5(concat(name, '|', line.item_code))
        FROM quotation_lines WHERE line_no > 0
    )
    GROUP BY ALL HAVING count(*) > 1
"""

_NORMALIZED_VALUE = "lower(trim(value))"
_CUSTOMER_NAMES_QUERY = "SELECT matched FROM named_customers"
_ITEM_CODES_QUERY = "SELECT item_code FROM items_now"
_NORMALIZED_ITEM_CODES_QUERY = "SELECT lower(trim(item_code)) FROM items_now"
ORPHAN_REFERENCES = _union_queries(
    _orphans_query(
        "sales_orders",
        "customer",
        "orders_now",
        "customer",
        _NORMALIZED_VALUE,
        _CUSTOMER_NAMES_QUERY,
    ),
    _orphans_query(
        "sales_invoices",
        "customer",
        "invoices_now",
        "customer_name",
        _NORMALIZED_VALUE,
        _CUSTOMER_NAMES_QUERY,
    ),
    _orphans_query(
        "quotations",
        "customer",
        "quotations_now",
        "customer_name",
        _NORMALIZED_VALUE,
        _CUSTOMER_NAMES_QUERY,
    ),
    _orphans_query(
        "sales_orders",
        "item",
        "order_lines",
        "line.item_code",
        "trim(value)",
        _ITEM_CODES_QUERY,
    ),
    _orphans_query(
        "sales_invoices",
        "item",
        "invoice_lines",
        "line.item_code",
        _NORMALIZED_VALUE,
        _NORMALIZED_ITEM_CODES_QUERY,
    ),
    _orphans_query(
        "quotations",
        "item",
        "quotation_lines",
        "line.item_code",
        "value",
        _ITEM_CODES_QUERY,
    ),
)

_TEXT_COLUMNS = """
    name customer status company currency quotation_item line.item_code line.item_name
    line.warehouse transaction_date delivery_date
""".split()
_NUMERIC_COLUMNS = (
    "grand_total line.qty line.delivered_qty line.rate line.amount".split()
)
ORDER_COLUMN_PROFILE = _union_queries(
    *[
        _column_profile_query(column, column in _NUMERIC_COLUMNS)
        for column in _TEXT_COLUMNS + _NUMERIC_COLUMNS
    ]
)
