"""DuckDB SQL for current documents and their lines, shared by the other reference queries."""


def latest_per_key_sql(table: str, key: str = "name", where: str = "true") -> str:
    """Build a subquery that filters by ``where``, then keeps the latest row per key."""
    return f"""(
        FROM {table} WHERE {where}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY creationdate DESC) = 1
    )"""


def elements(table: str, array_col: str = "items") -> str:
    """Build a subquery that unnests ``array_col`` into ``line`` and a 1-based ``line_no``.

    A null or empty array yields one row with ``line_no`` 0.
    """
    return f"""(
        SELECT *, {array_col}[line_no] AS line
        FROM (
            SELECT *, unnest(if(len({array_col}) > 0, range(1, len({array_col}) + 1), [0]))::INT AS line_no
            FROM {table}
        )
    )"""


def sum_money_sql(amount: str) -> str:
    """Build an expression that sums ``amount``, rounded to two decimals and defaulting to 0."""
    return f"round(coalesce(sum({amount}), 0), 2)"


TODAY = "DATE '2025-06-20'"
FIRST_LOAD_FILTER = "creationdate < DATE '2025-04-01'"

CURRENT_DOCUMENT_CTES = f"""
    orders_now AS {latest_per_key_sql("sales_orders")},
    invoices_now AS {latest_per_key_sql("sales_invoices")},
    quotations_now AS {latest_per_key_sql("quotations")},
    customers_now AS {latest_per_key_sql("customer_masters")},
    items_now AS {latest_per_key_sql("item_masters", "item_code")},
    order_lines AS {elements("orders_now")},
    invoice_lines AS {elements("invoices_now")},
    quotation_lines AS {elements("quotations_now")},
    named_customers AS (
        SELECT *, lower(trim(customer_name)) AS matched FROM customers_now
        QUALIFY row_number() OVER (PARTITION BY matched ORDER BY name) = 1
    )
"""
