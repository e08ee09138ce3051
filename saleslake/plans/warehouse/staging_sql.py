"""DuckDB SQL equivalents of the ``staging`` jobs."""

from saleslake.plans.documents_sql import (
    FIRST_LOAD_FILTER,
    elements,
    latest_per_key_sql,
)


def _latest_snapshot_subquery(table: str, predicate: str) -> str:
    latest_run_sql = f"SELECT max(creationdate) FROM {table} WHERE {predicate}"
    return f"(SELECT DISTINCT * FROM {table} WHERE creationdate = ({latest_run_sql}))"


def _snapshot_upsert_ctes(table: str, key: str, watermark_col: str) -> str:
    return f"""
        first_load AS {_latest_snapshot_subquery(table, FIRST_LOAD_FILTER)},
        second_load AS (
            FROM {_latest_snapshot_subquery(table, "true")}
            WHERE {watermark_col}::DATE > ALL (SELECT {watermark_col}::DATE FROM first_load)
        ),
        loaded AS (FROM first_load ANTI JOIN second_load USING ({key}) UNION ALL FROM second_load)
    """


STG_CUSTOMER_LOAD = f"""
    WITH {_snapshot_upsert_ctes("customer_masters", "name", "creation")}
    SELECT name AS customer_id, customer_name, coalesce(customer_group, 'N/A') AS customer_group,
        customer_type, coalesce(territory, 'N/A') AS territory, customer_primary_address,
        sales_team_name, is_internal_customer, email_id, mobile_no, creation::DATE AS creation,
        modified::DATE AS modified_date
    FROM loaded
"""

STG_ITEM_LOAD = f"""
    WITH {_snapshot_upsert_ctes("item_masters", "item_code", "creationdate")}
    SELECT * EXCLUDE (batchid, creationdate) REPLACE (
        coalesce(asset_category, 'N/A') AS asset_category,
        coalesce(country_of_origin, 'N/A') AS country_of_origin
    ), creationdate::DATE AS creation
    FROM loaded
"""

STG_SALES_ORDER_LOAD = f"""
    WITH first_load AS {latest_per_key_sql("sales_orders", where=FIRST_LOAD_FILTER)},
    second_load AS (
        FROM {latest_per_key_sql("sales_orders")} WHERE transaction_date
            > (SELECT coalesce(max(transaction_date), DATE '1900-01-01') FROM first_load)
    ),
    loaded AS (FROM first_load ANTI JOIN second_load USING (name) UNION ALL FROM second_load)
    SELECT name AS sales_order_id, line_no, trim(line.item_code) AS item_code,
        coalesce(trim(company), 'N/A') AS company,
        coalesce(trim(line.item_name), 'Unknown') AS item_name,
        coalesce(trim(customer), 'N/A') AS customer_name, transaction_date AS order_date,
        delivery_date, line.qty, line.rate, line.amount, line.qty - line.delivered_qty AS open_qty,
        open_qty * line.rate AS open_amount, coalesce(trim(status), 'Open') AS status,
        if(open_qty = 0, 1, 0) AS is_fully_delivered,
        coalesce(trim(line.warehouse), 'N/A') AS warehouse,
        coalesce(trim(currency), 'N/A') AS currency,
        coalesce(trim(quotation_item), 'N/A') AS quotation_item,
        per_delivered, per_billed, modified, creationdate
    FROM {elements("loaded")}
"""

STG_QUOTATION_LOAD = f"""
    WITH first_load AS (
        FROM {latest_per_key_sql("quotations", where=FIRST_LOAD_FILTER)} WHERE creation > DATE '1900-01-01'
    ),
    loaded AS (
        FROM first_load UNION ALL FROM {latest_per_key_sql("quotations")}
        WHERE creation > (SELECT coalesce(max(creation), DATE '1900-01-01') FROM first_load)
    )
    SELECT name AS quotation_id, line_no, customer_name, party_name, transaction_date, valid_till,
        creation AS creation_ts, company, status, docstatus, order_type, customer_group, territory,
        line.item_code, line.item_name, line.description AS item_description, currency,
        conversion_rate, total_qty, net_total, discount_amount, additional_discount_percentage,
        customer_address, shipping_address, batchid, creationdate
    FROM {elements("loaded")}
"""

STG_SALES_INVOICE_LOAD = f"""
    WITH first_load AS {latest_per_key_sql("sales_invoices", where=FIRST_LOAD_FILTER)},
    loaded AS (
        FROM first_load UNION ALL FROM {latest_per_key_sql("sales_invoices")}
        WHERE creationdate > ALL (SELECT creationdate FROM first_load)
    )
    SELECT name AS sales_invoice_id, creationdate AS creation_ts, line_no,
        trim(customer) AS customer, trim(customer_name) AS customer_name, trim(company) AS company,
        line.item_code, line.item_name, line.description AS item_description,
        line.rate AS item_rate, line.qty AS item_qty, line.amount AS item_amount, posting_date,
        due_date, is_pos, is_return, docstatus, trim(status) AS status, is_internal_customer,
        is_discounted, currency, conversion_rate, total_qty, net_total, grand_total, rounded_total,
        outstanding_amount, paid_amount, discount_amount, remarks,
        list_max([p.payment_amount FOR p IN payments]) AS payment_amount, batchid
    FROM {elements("loaded")}
"""
