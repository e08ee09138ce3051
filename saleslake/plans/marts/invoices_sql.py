"""DuckDB SQL equivalents of the ``invoices`` queries."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES, TODAY, sum_money_sql


def top_ten_rank(order_by: str, tiebreaker: str) -> str:
    """Build a SQL expression ranking the top ten rows by ``order_by``. Other rows get NULL."""
    rank_sql = f"row_number() OVER (ORDER BY {order_by} DESC, {tiebreaker})"
    return f"if({rank_sql} <= 10, {rank_sql}, NULL)::INT"


def _percent(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} <> 0 THEN 100 * {numerator} / {denominator} WHEN {numerator} <> 0 THEN 0 END"


def _share(amount: str) -> str:
    return f"{amount} / nullif(round(sum({amount}) OVER (PARTITION BY customer), 2), 0)"


BILLED_CTES = f"""
    {CURRENT_DOCUMENT_CTES},
    billed AS (
        SELECT name, trim(customer) AS customer, posting_date, due_date,
            coalesce(list_sum([line.amount FOR line IN items]), 0) AS sales,
            list_max([p.payment_amount FOR p IN payments]) AS payment,
            outstanding_amount AS unpaid, ({TODAY} - due_date)::INT AS age
        FROM invoices_now
    )
"""
_AMOUNT_AGGREGATIONS = f"""
    {sum_money_sql("sales")} AS item_amount, {sum_money_sql("payment")} AS payment_amount,
    {sum_money_sql("unpaid")} AS outstanding_amount
"""
_LINE_AGGREGATIONS = f"""
    coalesce(sum(line.qty), 0) AS item_qty, {sum_money_sql("line.amount")} AS item_amount,
    {sum_money_sql("outstanding_amount")} AS line_outstanding
"""

INVOICE_STATUS = f"""
    WITH {BILLED_CTES}
    SELECT name AS sales_invoice_id, customer, posting_date, due_date,
        round(sales, 2) AS item_amount, payment AS payment_amount, unpaid AS outstanding_amount,
        age AS aging_days,
        CASE WHEN unpaid = 0 THEN 'Paid' WHEN age > 0 THEN 'Overdue' ELSE 'Unpaid' END AS status,
        {_percent("payment", "item_amount")} AS payment_completion_pct
    FROM billed
"""

INVOICE_KPIS = f"""
    WITH {BILLED_CTES}
    SELECT {sum_money_sql("sales")} AS total_sales, {sum_money_sql("payment")} AS total_paid,
        {sum_money_sql("unpaid")} AS total_unpaid,
        if(total_sales = 0, 0, 100 * total_paid / total_sales) AS collection_pct,
        count(DISTINCT customer) AS customers,
        total_sales / nullif(count(*), 0) AS avg_invoice_value, avg(age) AS avg_aging_days,
        count(*) FILTER (age > 0 AND unpaid IS DISTINCT FROM 0) AS overdue_invoices,
        total_unpaid > 100000000 AS high_outstanding_alert, overdue_invoices > 5 AS overdue_alert
    FROM billed
"""

INVOICE_PAYMENT_SPLIT = f"""
    WITH {BILLED_CTES}
    SELECT *, amount / nullif(round(sum(amount) OVER (), 2), 0) AS share FROM (
        SELECT 'Paid' AS part, {sum_money_sql("payment")} AS amount FROM billed
        UNION ALL SELECT 'Unpaid', {sum_money_sql("unpaid")} FROM billed
    )
"""

RECEIVABLES_AGING = f"""
    WITH {BILLED_CTES}
    SELECT CASE WHEN age > 90 THEN '90+' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age > 0 THEN '0-30' WHEN age <= 0 THEN 'Not Due' ELSE 'Unknown'
        END AS aging_bucket, count(*) AS invoices, {sum_money_sql("unpaid")} AS outstanding_amount
    FROM billed GROUP BY ALL
"""

INVOICE_DAILY_TREND = f"""
    WITH {BILLED_CTES},
    calendar AS (
        SELECT unnest(generate_series(min(posting_date), max(posting_date), INTERVAL 1 DAY))::DATE
            AS posting_date
        FROM billed
    )
    SELECT posting_date, count(name) AS invoices, {_AMOUNT_AGGREGATIONS}
    FROM calendar LEFT JOIN billed USING (posting_date) GROUP BY posting_date
"""

INVOICE_BY_CUSTOMER = f"""
    WITH {BILLED_CTES}
    SELECT *, {_percent("payment_amount", "item_amount")} AS collection_pct,
        {top_ten_rank("item_amount", "customer")} AS value_rank,
        {top_ten_rank("outstanding_amount", "customer")} AS unpaid_rank
    FROM (SELECT customer, {_AMOUNT_AGGREGATIONS} FROM billed WHERE customer IS NOT NULL GROUP BY ALL)
"""

INVOICE_BY_ITEM = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT *, {top_ten_rank("item_amount", "item_name")} AS revenue_rank,
        {top_ten_rank("line_outstanding", "item_name")} AS outstanding_rank
    FROM (SELECT line.item_name, {_LINE_AGGREGATIONS} FROM invoice_lines GROUP BY ALL)
    WHERE item_name IS NOT NULL
"""

INVOICE_CUSTOMER_ITEM_SHARES = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT *, {_share("item_amount")} AS amount_share,
        {_share("line_outstanding")} AS outstanding_share
    FROM (
        SELECT trim(customer) AS customer, line.item_name, {_LINE_AGGREGATIONS}
        FROM invoice_lines GROUP BY ALL
    )
    WHERE customer IS NOT NULL AND item_name IS NOT NULL
"""
