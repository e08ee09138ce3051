"""DuckDB SQL equivalents of the ``facts`` jobs."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES


def _date_key(column: str) -> str:
    date_expr = f"d.{column}::DATE"
    return f"if({date_expr} IN (SELECT transaction_date FROM orders_now), md5({date_expr}::VARCHAR), NULL)"


_SELLERS_CTE = "sellers AS (SELECT DISTINCT coalesce(trim(company), 'N/A') AS seller FROM orders_now)"
_COMPANY_KEY = """(
    SELECT md5(seller) FROM sellers WHERE lower(seller) = lower(trim(d.company))
    ORDER BY seller <> trim(d.company), seller LIMIT 1
)"""

FACT_SALES_ORDER = f"""
    WITH {CURRENT_DOCUMENT_CTES},
    d AS (
        SELECT *, trim(line.item_code) AS code, coalesce(trim(company), 'N/A') AS seller,
            line.qty - line.delivered_qty AS remaining
        FROM order_lines
    )
    SELECT md5(d.name || '-' || code) AS fact_sales_key, d.name AS sales_order_id, line_no,
        code AS item_code, md5(c.name) AS customer_key, md5(i.item_code) AS item_key,
        md5(seller) AS company_key, coalesce(c.customer_name, 'Unknown Customer') AS customer_name,
        if(c.name IS NULL, NULL, coalesce(territory, 'N/A')) AS territory, customer_type,
        if(c.name IS NULL, NULL, coalesce(customer_group, 'N/A')) AS customer_group,
        coalesce(i.item_name, 'Unknown Item') AS item_name, transaction_date AS order_date,
        delivery_date, coalesce(line.qty, 0) AS qty, coalesce(line.rate, 0) AS rate,
        coalesce(line.amount, 0) AS amount, coalesce(remaining, 0) AS open_qty,
        coalesce(remaining * line.rate, 0) AS open_amount,
        coalesce(trim(status), 'Open') AS order_status,
        if(remaining = 0, 1, 0) AS is_fully_delivered,
        coalesce(trim(quotation_item), 'N/A') AS quotation_item,
        coalesce(trim(line.warehouse), 'N/A') AS warehouse, seller AS company
    FROM d
    LEFT JOIN named_customers c ON matched = lower(trim(customer))
    LEFT JOIN items_now i ON i.item_code = code
"""

FACT_QUOTATION = f"""
    WITH {CURRENT_DOCUMENT_CTES}, {_SELLERS_CTE}
    SELECT md5(concat(d.name, '|', line.item_code)) AS fact_quotation_item_key,
        d.name AS quotation_id, line_no, md5(c.name) AS customer_key, d.customer_name, d.territory,
        d.customer_group, {_COMPANY_KEY} AS company_key, company,
        {_date_key("creation")} AS creation_date_key,
        {_date_key("transaction_date")} AS transaction_date_key,
        {_date_key("valid_till")} AS valid_till_date_key,
        transaction_date, valid_till, status, docstatus, order_type, currency, conversion_rate,
        total_qty, net_total, discount_amount, line.item_code, line.item_name,
        md5(i.item_code) AS item_key, i.item_name AS dim_item_name, standard_rate,
        if(i.item_code IS NULL, NULL, coalesce(asset_category, 'N/A')) AS asset_category,
        if(i.item_code IS NULL, NULL, coalesce(country_of_origin, 'N/A')) AS country_of_origin
    FROM quotation_lines d
    LEFT JOIN named_customers c ON matched = lower(trim(d.customer_name))
    LEFT JOIN items_now i ON i.item_code = line.item_code
"""

FACT_SALES_INVOICE = f"""
    WITH {CURRENT_DOCUMENT_CTES}, {_SELLERS_CTE}
    SELECT md5(d.name || strftime(d.creationdate, '%Y-%m-%d %H:%M:%S')) AS sales_invoice_key,
        d.name AS sales_invoice_id, line_no, md5(c.name) AS customer_key,
        {_COMPANY_KEY} AS company_key, trim(customer) AS customer,
        trim(d.customer_name) AS customer_name, trim(company) AS company, posting_date, due_date,
        is_pos, is_return, docstatus, trim(status) AS status, currency, conversion_rate, total_qty,
        net_total, grand_total, rounded_total, outstanding_amount, paid_amount, discount_amount,
        line.item_code, line.item_name, line.rate AS item_rate, line.qty AS item_qty,
        line.amount AS item_amount, list_max([p.payment_amount FOR p IN payments]) AS payment_amount
    FROM invoice_lines d LEFT JOIN named_customers c ON matched = lower(trim(d.customer_name))
"""
