"""DuckDB SQL equivalents of the ``build`` jobs."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES
from saleslake.plans.warehouse import staging_sql


def _fact_counts_query(fact_name: str, lines_table: str, customer_col: str) -> str:
    return f"""
        SELECT '{fact_name}', count(*), count(*) FILTER (matched IS NULL)
        FROM {lines_table} d LEFT JOIN named_customers ON matched = lower(trim(d.{customer_col}))
    """


WAREHOUSE_BUILD = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL::BIGINT AS without_customer
    FROM customers_now
    UNION ALL SELECT 'dim_item', count(*), NULL FROM items_now
    UNION ALL SELECT 'dim_company', count(DISTINCT coalesce(trim(company), 'N/A')), NULL
    FROM orders_now
    UNION ALL SELECT 'dim_date', count(DISTINCT transaction_date), NULL FROM orders_now
    UNION ALL {_fact_counts_query("fact_sales_order", "order_lines", "customer")}
    UNION ALL {_fact_counts_query("fact_sales_invoice", "invoice_lines", "customer_name")}
    UNION ALL {_fact_counts_query("fact_quotation", "quotation_lines", "customer_name")}
"""

WAREHOUSE_INCREMENTAL_BUILD = f"""
    WITH staged_customers AS ({staging_sql.STG_CUSTOMER_LOAD}),
    staged_items AS ({staging_sql.STG_ITEM_LOAD}),
    staged_quotations AS ({staging_sql.STG_QUOTATION_LOAD}),
    staged_orders AS (
        FROM ({staging_sql.STG_SALES_ORDER_LOAD})
        JOIN (SELECT DISTINCT name AS sales_order_id, creationdate, customer FROM sales_orders)
        USING (sales_order_id, creationdate)
    ),
    staged_invoices AS (
        FROM ({staging_sql.STG_SALES_INVOICE_LOAD})
        QUALIFY creation_ts = max(creation_ts) OVER (PARTITION BY sales_invoice_id)
    ),
    named_customers AS (SELECT DISTINCT lower(trim(customer_name)) AS matched FROM staged_customers)
    SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL::BIGINT AS without_customer
    FROM staged_customers
    UNION ALL SELECT 'dim_item', count(*), NULL FROM staged_items
    UNION ALL SELECT 'dim_company', count(DISTINCT company), NULL FROM staged_orders
    UNION ALL SELECT 'dim_date', count(DISTINCT order_date), NULL FROM staged_orders
    UNION ALL {_fact_counts_query("fact_sales_order", "staged_orders", "customer")}
    UNION ALL {_fact_counts_query("fact_sales_invoice", "staged_invoices", "customer_name")}
    UNION ALL {_fact_counts_query("fact_quotation", "staged_quotations", "customer_name")}
"""
