"""DuckDB SQL equivalent of the ``accounts`` job."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES


def _customer_total_subquery(amount_expr: str, table: str, customer_column: str) -> str:
    return f"""(
        SELECT coalesce(sum({amount_expr}), 0)
        FROM {table} d JOIN named_customers n ON matched = lower(trim(d.{customer_column}))
        WHERE n.name = c.name
    )"""


_OPEN_VALUE = (
    "if(line.qty > line.delivered_qty, (line.qty - line.delivered_qty) * line.rate, 0)"
)

CUSTOMER_ACCOUNT_OVERVIEW = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT name AS customer_id, customer_name,
        round({_customer_total_subquery("net_total", "quotations_now", "customer_name")}, 2) AS quoted_value,
        round({_customer_total_subquery("line.amount", "order_lines", "customer")}, 2) AS ordered_value,
        {_customer_total_subquery(_OPEN_VALUE, "order_lines", "customer")} AS open_value,
        round({_customer_total_subquery("line.amount", "invoice_lines", "customer_name")}, 2) AS invoiced_value,
        round({_customer_total_subquery("d.outstanding_amount", "invoices_now", "customer_name")}, 2)
            AS outstanding_amount
    FROM customers_now c
"""
