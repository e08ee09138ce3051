"""DuckDB SQL equivalents of the ``delivery`` jobs."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES, sum_money_sql
from saleslake.plans.marts.order_lines_sql import ORDER_DASHBOARD_CTES
from saleslake.plans.marts.overview_sql import top_ten_by_value

DELIVERY_KPIS = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT count(DISTINCT name) FILTER (delivery_date <= transaction_date) AS on_time,
        count(DISTINCT name) FILTER (delivery_date > transaction_date) AS late,
        avg(delivery_date - transaction_date) AS avg_delay
    FROM order_lines WHERE line.qty > line.delivered_qty
"""

DELIVERY_TOP_CUSTOMERS = (
    f"WITH {ORDER_DASHBOARD_CTES} {top_ten_by_value('customer_name', 'undelivered')}"
)

DELIVERY_CUSTOMER_ITEM_BREAKDOWN = f"""
    WITH {ORDER_DASHBOARD_CTES}, best AS ({top_ten_by_value("customer_name", "undelivered")})
    SELECT *, total_qty / nullif(sum(total_qty) OVER (PARTITION BY customer_name), 0) AS qty_share
    FROM (
        SELECT rank AS customer_rank, customer_name, best.total_value AS customer_value, item_name,
            sum(qty) AS total_qty, {sum_money_sql("amount")} AS total_value
        FROM best JOIN undelivered USING (customer_name) WHERE has_item GROUP BY ALL
    )
"""

TOP_ITEMS_BY_QUANTITY = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT (row_number() OVER (ORDER BY total_qty DESC, item_name))::INT AS rank, *
    FROM (SELECT item_name, sum(qty) AS total_qty FROM undelivered WHERE has_item GROUP BY ALL)
    QUALIFY rank <= 10
"""
