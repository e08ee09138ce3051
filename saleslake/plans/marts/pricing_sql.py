"""DuckDB SQL equivalent of the ``pricing`` query."""

from saleslake.plans.documents_sql import CURRENT_DOCUMENT_CTES

ORDER_LINES_AT_LIST_PRICE = f"""
    WITH {CURRENT_DOCUMENT_CTES},
    prices AS (SELECT DISTINCT creationdate AS run, item_code, standard_rate FROM item_masters),
    lines AS (
        SELECT name AS sales_order_id, line_no, transaction_date AS order_date,
            trim(line.item_code) AS item_code, line.rate,
            (SELECT max(run) FROM (SELECT DISTINCT run FROM prices)
                WHERE run::DATE <= transaction_date) AS run
        FROM order_lines WHERE line_no > 0
    )
    SELECT sales_order_id, line_no, order_date, item_code, rate, standard_rate AS list_rate,
        round(rate - standard_rate, 2) AS rate_difference
    FROM lines LEFT JOIN prices USING (run, item_code)
"""
