"""DuckDB SQL equivalent of the ``export`` summary, computed on the sources, not the exports."""

_ID_COLUMNS = {
    "sales_orders": "name",
    "sales_invoices": "name",
    "quotations": "name",
    "customer_masters": "name",
    "item_masters": "item_code",
}

WAREHOUSE_EXPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count,
        count(DISTINCT {id_column}) AS distinct_ids, min(creationdate) AS first_run,
        max(creationdate) AS last_run
    FROM {table}
    """ for table, id_column in _ID_COLUMNS.items())
