"""DuckDB SQL equivalents of the ``quotations`` queries."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES, TODAY, sum_money_sql
from saleslake.plans.marts.invoices_sql import top_ten_rank

QUOTED_CTES = f"""
    {CURRENT_DOCUMENT_CTES},
    quoted AS (
        SELECT name AS quotation_id, customer_name, transaction_date, valid_till,
            coalesce(net_total, 0) AS net_total, coalesce(total_qty, 0) AS total_qty, status,
            (valid_till - {TODAY})::INT AS days_to_expiry,
            if(valid_till < {TODAY}, 'Expired', 'Active') AS quote_status,
            coalesce(valid_till BETWEEN {TODAY} AND DATE '2025-06-27', false) AS expiring_soon
        FROM quotations_now WHERE transaction_date IS NOT NULL
    )
"""
_TOTAL_AGGREGATIONS = (
    f"count(*) AS quotations, {sum_money_sql('net_total')} AS net_total"
)

QUOTATION_STATUS = f"WITH {QUOTED_CTES} FROM quoted"

QUOTATION_KPIS = f"""
    WITH {QUOTED_CTES}
    SELECT {sum_money_sql("net_total")} AS total_value, count(*) AS quotations,
        count(*) FILTER (quote_status = 'Active') AS active,
        count(*) FILTER (quote_status = 'Expired') AS expired,
        total_value / nullif(count(*), 0) AS avg_value,
        count(*) FILTER (expiring_soon) AS expiring_soon
    FROM quoted
"""

QUOTATION_STATUS_COUNTS = f"WITH {QUOTED_CTES} SELECT quote_status, {_TOTAL_AGGREGATIONS} FROM quoted GROUP BY ALL"

QUOTATION_DAILY_TREND = f"WITH {QUOTED_CTES} SELECT transaction_date, {_TOTAL_AGGREGATIONS} FROM quoted GROUP BY ALL"

QUOTATION_VALUE_BY_CUSTOMER = f"""
    WITH {QUOTED_CTES}
    SELECT customer_name, net_total, {top_ten_rank("net_total", "customer_name")} AS value_rank
    FROM (SELECT customer_name, {_TOTAL_AGGREGATIONS} FROM quoted GROUP BY ALL)
    WHERE customer_name IS NOT NULL
"""

QUOTATION_VALUE_BY_ITEM = f"""
    WITH {CURRENT_DOCUMENT_CTES},
    offers AS (
        SELECT net_total, unnest(list_distinct([line.item_name FOR line IN items])) AS item_name
        FROM quotations_now WHERE transaction_date IS NOT NULL
    )
    SELECT *, {top_ten_rank("net_total", "item_name")} AS value_rank
    FROM (SELECT item_name, {_TOTAL_AGGREGATIONS} FROM offers WHERE item_name IS NOT NULL GROUP BY ALL)
"""
