"""DuckDB SQL equivalents of the ``backlog`` jobs."""

from saleslake.plans.documents_sql import TODAY
from saleslake.plans.marts.order_lines_sql import ORDER_DASHBOARD_CTES


def _top_fifteen_query(group_column: str) -> str:
    return f"""
        WITH {ORDER_DASHBOARD_CTES}
        SELECT (row_number() OVER (ORDER BY open_value DESC, {group_column}))::INT AS rank, * FROM (
            SELECT {group_column}, round(sum(remaining_value), 3) AS open_value, sum(remaining) AS open_qty,
                count(DISTINCT sales_order_id) AS order_count
            FROM backlog GROUP BY ALL
        )
        QUALIFY rank <= 15
    """


BACKLOG_KPIS = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT coalesce(sum(remaining_value), 0) AS total_open_value,
        count(DISTINCT sales_order_id) AS open_orders,
        coalesce(avg(delivery_date - order_date), 0) AS avg_open_days,
        coalesce(sum(remaining), 0) AS total_open_qty,
        count(DISTINCT customer_name) AS affected_customers,
        count(DISTINCT item_name) AS affected_items
    FROM backlog
"""

BACKLOG_BY_CUSTOMER = _top_fifteen_query("customer_name")

BACKLOG_BY_ITEM = _top_fifteen_query("item_name")

BACKLOG_MONTHLY_TREND = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT date_trunc('month', order_date)::DATE AS month, strftime(month, '%b %Y') AS month_label,
        sum(remaining_value) AS open_value, sum(remaining) AS open_qty,
        count(DISTINCT sales_order_id) AS order_count,
        format('₹{{:,.2f}}', round(open_value::DECIMAL(38, 6), 2)::DOUBLE) AS open_value_text
    FROM backlog GROUP BY month
"""

BACKLOG_PRIORITY_LIST = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT row_number() OVER (
        ORDER BY delivery_date NULLS LAST, pending_amount DESC, sales_order_id, line_no
    ) AS position, *
    FROM (
        SELECT sales_order_id, line_no, customer_name, item_name, qty AS ordered_qty,
            remaining AS pending_qty, rate, round(remaining_value, 3) AS pending_amount, order_date,
            delivery_date, (delivery_date - {TODAY})::INT AS days_until_delivery,
            CASE WHEN days_until_delivery < 0 THEN 'Overdue'
                WHEN days_until_delivery <= 3 THEN 'Urgent' ELSE 'On Track' END AS delivery_status
        FROM backlog
    )
"""

BACKLOG_ORDERS_BY_STATUS = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT DISTINCT order_date, order_status,
        count(DISTINCT sales_order_id) OVER (PARTITION BY order_date, order_status) AS num_orders,
        count(DISTINCT sales_order_id) OVER (PARTITION BY order_status) AS status_orders
    FROM backlog
"""

BACKLOG_DRILL_DOWN = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT sales_order_id, order_date, order_status, customer_name, item_name,
        remaining_value AS amount,
        count(*) OVER (PARTITION BY order_date, order_status) AS point_orders
    FROM (FROM backlog QUALIFY line_no = min(line_no) OVER (PARTITION BY sales_order_id))
"""

BACKLOG_SUMMARY = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT count(*) FILTER (delivery_date < {TODAY}) AS overdue_lines,
        count(*) FILTER (delivery_date BETWEEN {TODAY} AND DATE '2025-06-23') AS urgent_lines,
        avg(delivery_date - {TODAY}) AS avg_days_to_delivery,
        max(remaining_value) AS largest_pending_amount
    FROM backlog
"""
