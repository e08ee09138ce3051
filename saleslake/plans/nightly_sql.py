"""DuckDB SQL equivalent of ``nightly.daily_refresh``."""

from saleslake.plans.documents_sql import elements
from saleslake.plans.ingest.fetches_sql import FETCHES_CTE, day, number, text

DAILY_REFRESH = f"""
    WITH {FETCHES_CTE},
    fetched_orders AS (
        SELECT name, doc, doc -> '$.items[*]' AS items
        FROM newest_contents WHERE doctype = 'Sales Order'
    ),
    lines AS (
        SELECT name, line_no, {day("doc", "transaction_date")} AS order_date,
            lower(trim({text("doc", "customer")})) AS matched,
            trim({text("line", "item_code")}) AS item_code, {number("line", "rate")} AS rate,
            {number("line", "qty")} - {number("line", "delivered_qty")} AS remaining
        FROM {elements("fetched_orders")}
    ),
    fetched_customers AS (
        SELECT lower(trim({text("doc", "customer_name")})) AS matched, min(name) AS customer_id
        FROM newest_contents WHERE doctype = 'Customer' GROUP BY ALL
    ),
    fetched_items AS (
        SELECT name AS item_code, {text("doc", "item_name")} AS master_name
        FROM newest_contents WHERE doctype = 'Item'
    )
    SELECT name AS sales_order_id, line_no, order_date, customer_id, item_code,
        coalesce(master_name, 'Unknown Item') AS item_name, coalesce(remaining, 0) AS open_qty,
        coalesce(remaining * rate, 0) AS open_amount
    FROM lines LEFT JOIN fetched_customers USING (matched) LEFT JOIN fetched_items USING (item_code)
"""
