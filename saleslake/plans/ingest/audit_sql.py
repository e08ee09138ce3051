"""DuckDB SQL equivalents of the ``audit`` queries."""

from saleslake.plans.ingest.fetches_sql import FETCHES_CTE, day, number, text

SOURCE_DOCUMENT_COUNTS = f"""
    WITH {FETCHES_CTE}
    SELECT doctype, creationdate, count(*) AS attempts, count(DISTINCT name) AS listed,
        count(DISTINCT name) FILTER (usable) AS loaded, listed - loaded AS missing,
        missing = 0 AS complete
    FROM fetches GROUP BY doctype, creationdate
"""

CHANGED_DOCUMENTS = f"""
    WITH {FETCHES_CTE},
    compared AS (
        SELECT *, lag(content) OVER (PARTITION BY doctype, name ORDER BY creationdate) AS earlier
        FROM contents
    ),
    last_listed AS (SELECT doctype, name, max(creationdate) AS run FROM fetches GROUP BY ALL),
    runs AS (SELECT DISTINCT doctype, creationdate FROM fetches)
    SELECT doctype, name, creationdate, if(earlier IS NULL, 'new', 'changed') AS change
    FROM compared WHERE content IS DISTINCT FROM earlier
    UNION ALL
    SELECT doctype, name, min(creationdate), 'removed'
    FROM last_listed JOIN runs USING (doctype) WHERE creationdate > run GROUP BY doctype, name
"""

SOURCE_FIELD_PROFILE = f"""
    WITH {FETCHES_CTE},
    good AS (SELECT *, count(*) OVER (PARTITION BY doctype) AS total FROM fetches WHERE usable),
    fields AS (
        SELECT doctype, total, fetch_id, member.key AS field,
            arg_max(member.type, member.id) AS kind
        FROM good, json_each(doc) AS member GROUP BY ALL
    )
    SELECT doctype, field,
        count(*) FILTER (kind = 'VARCHAR') AS strings,
        count(*) FILTER (kind IN ('DOUBLE', 'BIGINT', 'UBIGINT')) AS numbers,
        count(*) FILTER (kind = 'BOOLEAN') AS booleans,
        count(*) FILTER (kind = 'ARRAY') AS lists,
        count(*) FILTER (kind = 'OBJECT') AS objects,
        count(*) FILTER (kind = 'NULL') AS "nulls",
        total - count(*) AS absent
    FROM fields GROUP BY doctype, field, total
"""

DOCUMENT_LISTING = f"""
    WITH {FETCHES_CTE}
    SELECT name, {text("doc", "customer")} AS customer, {text("doc", "status")} AS status,
        {day("doc", "transaction_date")} AS transaction_date,
        {day("doc", "delivery_date")} AS delivery_date,
        {number("doc", "grand_total")} AS grand_total
    FROM newest_contents WHERE doctype = 'Sales Order'
"""
