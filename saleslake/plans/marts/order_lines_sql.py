"""DuckDB SQL equivalents of the ``order_lines`` filters."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES

ORDER_DASHBOARD_CTES = f"""
    {CURRENT_DOCUMENT_CTES},
    named_lines AS (
        SELECT o.name AS sales_order_id, line_no, transaction_date AS order_date, delivery_date,
            coalesce(trim(status), 'Open') AS order_status,
            coalesce(c.customer_name, 'Unknown Customer') AS customer_name,
            coalesce(i.item_name, 'Unknown Item') AS item_name, i.item_name AS master_item_name,
            c.name IS NOT NULL AS has_customer, i.item_code IS NOT NULL AS has_item,
            coalesce(line.qty, 0) AS qty, coalesce(line.rate, 0) AS rate,
            coalesce(line.amount, 0) AS amount, line.qty - line.delivered_qty AS remaining,
            remaining * rate AS remaining_value
        FROM order_lines o
        LEFT JOIN named_customers c ON matched = lower(trim(customer))
        LEFT JOIN items_now i ON i.item_code = trim(line.item_code)
    ),
    demand AS (FROM named_lines WHERE order_date IS NOT NULL AND has_customer AND has_item),
    backlog AS (FROM demand WHERE remaining > 0),
    undelivered AS (FROM named_lines WHERE order_date IS NOT NULL AND remaining > 0)
"""
