"""DuckDB SQL equivalents of the ``links`` queries."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES, sum_money_sql

_ORDER_VALUES_CTE = """
    ordered AS (
        SELECT *, coalesce(list_sum([line.amount FOR line IN items]), 0) AS value FROM orders_now
    )
"""

ORDER_BILLING_LINKS = f"""
    WITH {CURRENT_DOCUMENT_CTES}, {_ORDER_VALUES_CTE}
    SELECT o.name AS sales_order_id, round(value, 2) AS ordered_amount,
        {sum_money_sql("line.amount")} AS billed_amount,
        round(value - coalesce(sum(line.amount), 0), 2) AS unbilled_amount,
        count(DISTINCT i.name) AS invoices, max(posting_date) AS last_posting_date
    FROM ordered o LEFT JOIN invoice_lines i ON line.sales_order = o.name AND docstatus = 1
    GROUP BY o.name, value
"""

QUOTATION_ORDER_LINKS = f"""
    WITH {CURRENT_DOCUMENT_CTES}, {_ORDER_VALUES_CTE}
    SELECT q.name AS quotation_id, net_total, count(o.name) AS orders,
        {sum_money_sql("value")} AS ordered_amount, min(o.transaction_date) AS first_order_date,
        (first_order_date - q.transaction_date)::INT AS days_to_order
    FROM quotations_now q LEFT JOIN ordered o ON trim(quotation_item) = q.name
    GROUP BY q.name, net_total, q.transaction_date
"""

LINKED_DOCUMENT_GROUPS = f"""
    WITH RECURSIVE {CURRENT_DOCUMENT_CTES},
    nodes AS (
        SELECT *, doctype || '/' || name AS node FROM (
            SELECT 'Quotation' AS doctype, name FROM quotations_now
            UNION ALL SELECT 'Sales Order', name FROM orders_now
            UNION ALL SELECT 'Sales Invoice', name FROM invoices_now
        )
    ),
    named AS (
        SELECT 'Sales Order/' || name AS a, 'Quotation/' || trim(quotation_item) AS b
        FROM orders_now
        UNION SELECT 'Sales Invoice/' || name, 'Sales Order/' || line.sales_order
        FROM invoice_lines WHERE docstatus = 1
    ),
    links AS (
        SELECT unnest([a, b]) AS node, unnest([b, a]) AS other
        FROM named SEMI JOIN nodes ON node = b
    ),
    reached(origin, node) AS (
        SELECT node, node FROM nodes UNION SELECT origin, other FROM reached JOIN links USING (node)
    )
    SELECT doctype, name, min(origin) AS group_id, count(*) AS group_size
    FROM nodes JOIN reached USING (node) GROUP BY ALL
"""
