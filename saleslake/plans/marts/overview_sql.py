"""DuckDB SQL equivalents of the ``overview`` queries."""

from saleslake.plans.documents_sql import (
    CURRENT_DOCUMENT_CTES,
    TODAY,
    elements,
    sum_money_sql,
)
from saleslake.plans.marts.order_lines_sql import ORDER_DASHBOARD_CTES


def top_ten_by_value(group_column: str, table: str) -> str:
    """Build a query for the top ten values of ``group_column`` by total amount."""
    return f"""
        SELECT (row_number() OVER (ORDER BY total_value DESC, {group_column}))::INT AS rank, *
        FROM (SELECT {group_column}, {sum_money_sql("amount")} AS total_value FROM {table} GROUP BY ALL)
        QUALIFY rank <= 10
    """


ORDER_MTD_KPIS = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT sum(amount) AS total_order_amount, count(DISTINCT sales_order_id) AS total_orders,
        avg(amount) AS avg_order_amount
    FROM backlog WHERE order_date >= DATE '2025-06-01'
"""

ORDERS_OVER_TIME = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT granularity, order_period, count(DISTINCT sales_order_id) AS total_orders FROM (
        SELECT sales_order_id, unnest(['Daily', 'Monthly', 'Yearly']) AS granularity,
            date_trunc(unnest(['day', 'month', 'year']), order_date)::DATE AS order_period
        FROM backlog
    )
    GROUP BY ALL
"""

TOP_CUSTOMERS_BY_ORDER_VALUE = (
    f"WITH {ORDER_DASHBOARD_CTES} {top_ten_by_value('customer_name', 'backlog')}"
)

TOP_ITEMS_BY_ORDER_VALUE = f"""
    WITH {ORDER_DASHBOARD_CTES}, best AS ({top_ten_by_value("item_name", "backlog")})
    SELECT *, total_value / nullif((SELECT {sum_money_sql("total_value")} FROM best), 0) AS share FROM best
"""

RECENT_ORDERS = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT row_number() OVER (ORDER BY order_date DESC, sales_order_id, line_no) AS position,
        sales_order_id, line_no, customer_name, item_name, order_date, amount, order_status
    FROM backlog
"""

ORDER_FILTER_OPTIONS = f"""
    WITH {ORDER_DASHBOARD_CTES}, open_lines AS (FROM named_lines WHERE remaining > 0)
    SELECT 'customer' AS option, customer_name AS value FROM open_lines
    UNION SELECT 'item', item_name FROM open_lines
    UNION SELECT 'min_date', coalesce(min(order_date), DATE '2024-06-20')::VARCHAR FROM open_lines
    UNION SELECT 'max_date', coalesce(max(delivery_date), {TODAY})::VARCHAR FROM open_lines
"""

ORDER_PAYMENT_SCHEDULE = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT name AS sales_order_id, line_no AS term_no, customer, transaction_date, line.due_date,
        line.invoice_portion, line.payment_amount, line.base_payment_amount, line.outstanding
    FROM {elements("orders_now", "payment_schedule")}
"""
