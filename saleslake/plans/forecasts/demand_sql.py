"""DuckDB SQL equivalents of the ``demand`` queries that need no fitted model."""

from saleslake.plans.documents_sql import TODAY
from saleslake.plans.marts.order_lines_sql import ORDER_DASHBOARD_CTES

DAILY_ITEM_UNITS = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT order_date AS date, item_name, sum(qty) AS daily_units FROM demand GROUP BY ALL
"""

CUSTOMER_ACTIVITY_SCORES = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT customer_name, ({TODAY} - max(order_date))::INT AS days_since_last_order,
        count(DISTINCT sales_order_id) AS num_orders, sum(qty) AS total_qty,
        num_orders / nullif(1 + days_since_last_order, 0) AS likelihood_score
    FROM demand GROUP BY customer_name
"""

CUSTOMER_ITEM_FORECAST = f"""
    WITH {ORDER_DASHBOARD_CTES},
    favourites AS (
        SELECT customer_name, item_name, sum(qty) AS units FROM demand
        GROUP BY customer_name, item_name
        QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY units DESC, item_name) <= 5
    )
    SELECT customer_name, item_name,
        (SELECT max(order_date) FROM demand) + unnest(range(1, 31))::INT AS predicted_date,
        round_even(units / 3, 0) / 10 AS predicted_units
    FROM favourites
"""
