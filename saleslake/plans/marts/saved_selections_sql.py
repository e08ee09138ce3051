"""DuckDB SQL equivalents of ``saved_selections``, evaluating each selection on every row."""

from saleslake.plans.documents_sql import TODAY, sum_money_sql
from saleslake.plans.marts.order_lines_sql import ORDER_DASHBOARD_CTES
from saleslake.plans.marts.quotations_sql import QUOTED_CTES


def _join_saved_filters(lines_table: str, value_col: str, delivery_cases: str) -> str:
    return f"""
        dashboard_filters LEFT JOIN {lines_table} ON order_date BETWEEN start_date AND end_date
            AND (len(customers) = 0 OR list_contains(customers, customer_name))
            AND (len(items) = 0 OR list_contains(items, master_item_name))
            AND (min_value <= 0 OR {value_col} >= min_value)
            AND contains(sales_order_id, so_search)
            AND CASE delivery_status {delivery_cases} ELSE true END
    """


_DELIVERY_VS_PROMISE_CASES = f"""
    WHEN 'On Time' THEN delivery_date - order_date >= 30
    WHEN 'Overdue' THEN delivery_date - order_date < 30
    WHEN 'Upcoming' THEN order_date + 30 > {TODAY}
    WHEN 'Urgent (< 3 days)' THEN order_date + 30 <= DATE '2025-06-23'
"""
FILTERED_ORDER_OVERVIEW = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT filter_id, count(line_no) AS lines, count(DISTINCT sales_order_id) AS orders,
        coalesce(sum(amount), 0) AS total_value
    FROM {_join_saved_filters("backlog", "amount", _DELIVERY_VS_PROMISE_CASES)} GROUP BY ALL
"""

_DELIVERY_VS_TODAY_CASES = f"""
    WHEN 'Overdue' THEN delivery_date < {TODAY}
    WHEN 'Urgent (< 3 days)' THEN delivery_date BETWEEN {TODAY} AND DATE '2025-06-23'
    WHEN 'Upcoming' THEN delivery_date > DATE '2025-06-23'
"""
FILTERED_BACKLOG = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT filter_id, count(line_no) AS lines, count(DISTINCT sales_order_id) AS orders,
        coalesce(sum(remaining_value), 0) AS open_value
    FROM {_join_saved_filters("backlog", "remaining_value", _DELIVERY_VS_TODAY_CASES)} GROUP BY ALL
"""

_DELIVERY_VS_ORDER_DATE_CASES = f"""
    WHEN 'On Time' THEN delivery_date <= order_date
    WHEN 'Overdue' THEN delivery_date > order_date
    WHEN 'Upcoming' THEN delivery_date > {TODAY}
    WHEN 'Urgent (< 3 days)' THEN delivery_date <= DATE '2025-06-23'
"""
FILTERED_DELIVERY = f"""
    WITH {ORDER_DASHBOARD_CTES}
    SELECT filter_id, count(line_no) AS lines,
        count(DISTINCT sales_order_id) FILTER (delivery_date <= order_date) AS on_time,
        count(DISTINCT sales_order_id) FILTER (delivery_date > order_date) AS late
    FROM {_join_saved_filters("undelivered", "amount", _DELIVERY_VS_ORDER_DATE_CASES)} GROUP BY ALL
"""

FILTERED_QUOTATIONS = f"""
    WITH {QUOTED_CTES}
    SELECT filter_id, count(quotation_id) AS quotations, {sum_money_sql("net_total")} AS total_value,
        count(*) FILTER (quote_status = 'Expired') AS expired,
        count(*) FILTER (expiring_soon) AS expiring_soon
    FROM dashboard_filters LEFT JOIN quoted ON transaction_date BETWEEN start_date AND end_date
        AND (len(customers) = 0 OR list_contains(customers, customer_name))
        AND (min_value <= 0 OR net_total >= min_value)
        AND contains(lower(quotation_id), lower(so_search))
    GROUP BY filter_id
"""
