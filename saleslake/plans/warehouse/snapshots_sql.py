"""DuckDB SQL equivalents of the ``snapshots`` jobs, computed over all runs, not incrementally."""

from saleslake.plans.documents_sql import FIRST_LOAD_FILTER, latest_per_key_sql

ITEM_HISTORY_SNAPSHOT = """
    WITH runs AS (
        SELECT creationdate, lead(creationdate) OVER (ORDER BY creationdate) AS next_run
        FROM (SELECT DISTINCT creationdate FROM item_masters)
    ),
    listed AS (
        SELECT DISTINCT item_code, creationdate, next_run, struct_pack(
            item_name, standard_rate, asset_category, country_of_origin, customer_code, owner,
            warranty_period, weight_uom, weight_per_unit
        ) AS tracked
        FROM item_masters JOIN runs USING (creationdate)
    ),
    marked AS (
        SELECT *, lag(next_run) OVER life IS DISTINCT FROM creationdate
            OR lag(tracked) OVER life IS DISTINCT FROM tracked AS opens
        FROM listed WINDOW life AS (PARTITION BY item_code ORDER BY creationdate)
    ),
    numbered AS (
        SELECT *, sum(opens::INT) OVER (PARTITION BY item_code ORDER BY creationdate) AS version_no
        FROM marked
    )
    SELECT item_code, version_from, version_to, tracked.* FROM (
        SELECT item_code, version_no, tracked, min(creationdate) AS version_from,
            arg_max_null(next_run, creationdate) AS version_to
        FROM numbered GROUP BY ALL
    )
"""

CUSTOMER_HISTORY_SNAPSHOT = """
    WITH listed AS (
        SELECT DISTINCT name AS customer_id, creationdate, modified::DATE AS version_from,
            struct_pack(
                customer_name, customer_group := coalesce(customer_group, 'N/A'),
                customer_type := customer_type, territory := coalesce(territory, 'N/A'),
                customer_primary_address := customer_primary_address,
                sales_team_name := sales_team_name, is_internal_customer := is_internal_customer,
                email_id := email_id, mobile_no := mobile_no
            ) AS tracked
        FROM customer_masters
    ),
    openings AS (
        FROM listed QUALIFY tracked
            IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY creationdate)
    )
    SELECT customer_id, (row_number() OVER life)::INT AS version_no, version_from,
        lead(version_from) OVER life AS version_to, tracked.*
    FROM openings WINDOW life AS (PARTITION BY customer_id ORDER BY creationdate)
"""

COMPANY_HISTORY_SNAPSHOT = f"""
    WITH seen AS (
        SELECT trim(company) AS company, modified, 1 AS load_no
        FROM {latest_per_key_sql("sales_orders", where=FIRST_LOAD_FILTER)}
        UNION ALL SELECT trim(company), modified, 2 FROM {latest_per_key_sql("sales_orders")}
    )
    SELECT company, modified AS version_from, load_no AS first_load
    FROM seen WHERE company IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company ORDER BY load_no, modified) = 1
"""
