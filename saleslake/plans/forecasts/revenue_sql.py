"""DuckDB SQL equivalent of the ``revenue`` query that needs no fitted model, recursing by day."""

from saleslake.plans.documents_sql import sum_money_sql
from saleslake.plans.marts.invoices_sql import BILLED_CTES

CUSTOMER_TREND_SMOOTHING = f"""
    WITH RECURSIVE {BILLED_CTES},
    daily AS MATERIALIZED (
        SELECT customer, posting_date, {sum_money_sql("sales")} AS y, max(posting_date) OVER () AS last_day
        FROM billed WHERE customer IS NOT NULL AND posting_date IS NOT NULL
        GROUP BY customer, posting_date
    ),
    states(customer, reached, last_day, days, level, trend) AS (
        SELECT customer, min(posting_date), last_day, 1, arg_min(y, posting_date), 0::DOUBLE
        FROM daily GROUP BY customer, last_day
        UNION ALL
        SELECT s.customer, reached + 1, s.last_day, days + 1,
            0.1 * coalesce(y, 0) + 0.9 * (level + trend) AS new_level,
            0.05 * (new_level - level) + 0.95 * trend
        FROM states s LEFT JOIN daily d ON d.customer = s.customer AND posting_date = reached + 1
        WHERE reached < s.last_day
    )
    SELECT customer, days, level, trend, level + 90 * trend AS forecast_day_90
    FROM states WHERE reached = last_day
"""
