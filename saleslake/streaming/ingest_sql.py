"""DuckDB reference queries for the streaming jobs in ``ingest``, run over the full input."""

from saleslake.plans.documents_sql import elements
from saleslake.plans.ingest.fetches_sql import FETCHES_CTE, day, number, text

STREAM_BRONZE_INGEST = f"""
    WITH {FETCHES_CTE}
    SELECT doctype, name, count(DISTINCT json_normalize(doc)::VARCHAR) AS versions
    FROM fetches WHERE usable GROUP BY ALL
"""

STREAM_SILVER_INVOICES = f"""
    WITH {FETCHES_CTE},
    fetched AS (
        SELECT fetch_id, doc, doc -> '$.items[*]' AS items
        FROM fetches WHERE usable AND doctype = 'Sales Invoice'
    )
    SELECT fetch_id, line_no, trim({text("doc", "name")}) AS sales_invoice_id,
        trim({text("doc", "customer")}) AS customer, {day("doc", "posting_date")} AS posting_date,
        {number("doc", "outstanding_amount")} AS outstanding_amount,
        {text("line", "item_code")} AS item_code, {number("line", "qty")} AS item_qty,
        {number("line", "amount")} AS item_amount
    FROM {elements("fetched")}
"""
