"""DuckDB SQL equivalents of the ``maintenance`` jobs."""

from saleslake.plans.documents_sql import (
    CURRENT_DOCUMENT_CTES,
    FIRST_LOAD_FILTER,
    latest_per_key_sql,
)

ORDER_UPSERT = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT name AS sales_order_id, line_no, transaction_date, status, line.item_code, line.qty,
        line.delivered_qty, line.amount, creationdate
    FROM order_lines
"""

ORDER_RANGE_OVERWRITE = f"""
    SELECT name AS sales_order_id, creationdate, transaction_date, customer, status, grand_total
    FROM (
        FROM {latest_per_key_sql("sales_orders", where=FIRST_LOAD_FILTER)}
        WHERE transaction_date IS NULL OR transaction_date < DATE '2025-03-01'
        UNION ALL
        FROM {latest_per_key_sql("sales_orders")} WHERE transaction_date >= DATE '2025-03-01'
    )
"""
