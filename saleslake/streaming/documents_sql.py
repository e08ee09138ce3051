"""DuckDB reference queries for the streaming jobs in ``documents``, run over the full input."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES, sum_money_sql

STREAM_ORDER_UPSERT = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT name AS sales_order_id, line_no, status, line.item_code, line.qty,
        line.qty - line.delivered_qty AS open_qty, open_qty * line.rate AS open_amount, creationdate
    FROM order_lines
"""

STREAM_DAILY_ORDER_TOTALS = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT transaction_date AS order_date, count(DISTINCT name) AS orders,
        {sum_money_sql("line.amount")} AS order_value,
        coalesce(
            sum((line.qty - line.delivered_qty) * line.rate) FILTER (line.qty > line.delivered_qty),
            0
        ) AS open_value
    FROM order_lines WHERE transaction_date IS NOT NULL GROUP BY ALL
"""

STREAM_DOCUMENT_DEDUP = """
    SELECT DISTINCT name AS quotation_id, modified, status, valid_till, net_total FROM quotations
"""
