"""DuckDB SQL equivalents of the ``dimensions`` jobs."""

from saleslake.plans.documents_sql import (
    CURRENT_DOCUMENT_CTES,
    FIRST_LOAD_FILTER,
    TODAY,
    latest_per_key_sql,
)

DIM_CUSTOMER = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT md5(name) AS customer_key, name AS customer_id, customer_name,
        coalesce(territory, 'N/A') AS territory, customer_type,
        coalesce(customer_group, 'N/A') AS customer_group, customer_primary_address,
        sales_team_name, is_internal_customer, email_id, mobile_no
    FROM customers_now
"""

DIM_ITEM = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT md5(item_code) AS item_key,
        * EXCLUDE (valid_from, valid_to, is_current, batchid, creationdate) REPLACE (
            coalesce(asset_category, 'N/A') AS asset_category,
            coalesce(country_of_origin, 'N/A') AS country_of_origin
        )
    FROM items_now
"""

DIM_COMPANY = f"""
    WITH {CURRENT_DOCUMENT_CTES}
    SELECT md5(company) AS company_key, company
    FROM (SELECT DISTINCT coalesce(trim(company), 'N/A') AS company FROM orders_now)
"""

DIM_DATE = f"""
    WITH loaded AS (
        SELECT transaction_date AS d, DATE '2025-04-01' AS loaded_on
        FROM {latest_per_key_sql("sales_orders", where=FIRST_LOAD_FILTER)}
        UNION ALL SELECT transaction_date, {TODAY} FROM {latest_per_key_sql("sales_orders")}
    )
    SELECT md5(d::VARCHAR) AS date_key, d AS date_value, year(d)::INT AS year,
        month(d)::INT AS month, day(d)::INT AS day, quarter(d)::INT AS quarter,
        monthname(d) AS month_name, week(d)::INT AS week, dayofweek(d)::INT AS day_of_week,
        dayname(d) AS day_name, 'Y' AS current_flag, min(loaded_on) AS start_date,
        NULL::DATE AS end_date
    FROM loaded WHERE d IS NOT NULL GROUP BY d
"""
