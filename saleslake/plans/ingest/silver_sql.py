"""DuckDB SQL equivalents of the ``silver`` jobs."""

from collections.abc import Callable

from saleslake.plans.ingest.fetches_sql import number, text


def _select_fields(
    extract_field: Callable[[str, str], str], json_column: str, field_names: str
) -> str:
    return ", ".join(
        f"{extract_field(json_column, name)} AS {name}" for name in field_names.split()
    )


def _pad_empty_array(array_field: str) -> str:
    return f"list_resize(doc -> '$.{array_field}[*]', greatest(len(doc -> '$.{array_field}[*]'), 1))"


_PAGES_CTES = """
    pages AS (
        SELECT *, coalesce(
            json_type(parsed) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(parsed, '$[*]')),
            false
        ) AS good
        FROM (SELECT *, if(json_valid(data), data, NULL)::JSON AS parsed FROM bronze_batches)
    ),
    chosen AS (
        FROM pages WINDOW own AS (PARTITION BY doctype)
        QUALIFY if(
            doctype IN ('Quotation', 'Sales Invoice'),
            batchid = max(batchid) FILTER (islatest) OVER own,
            islatest AND creationdate = max(creationdate) FILTER (islatest) OVER own
        )
    ),
    docs AS (
        SELECT doctype, batchid, creationdate, md5, unnest(parsed -> '$[*]') AS doc
        FROM chosen WHERE good
    )
"""

_CUSTOMER_STRING_FIELDS = """
    customer_group customer_type territory customer_primary_address sales_team_sales_person
    sales_team_name
"""
SILVER_CUSTOMER = f"""
    WITH {_PAGES_CTES}
    SELECT {text("doc", "name")} AS customer_id, {text("doc", "customer_name")} AS customer,
        {_select_fields(text, "doc", _CUSTOMER_STRING_FIELDS)},
        {_select_fields(number, "doc", "is_internal_customer")},
        {_select_fields(text, "doc", "email_id mobile_no creation modified")},
        batchid, creationdate, md5
    FROM docs WHERE doctype = 'Customer'
"""

SILVER_ITEM = f"""
    WITH {_PAGES_CTES}
    SELECT {_select_fields(text, "doc", "item_code item_name")},
        {_select_fields(number, "doc", "standard_rate")},
        {_select_fields(text, "doc", "asset_category country_of_origin customer_code owner")},
        {_select_fields(text, "doc", "warranty_period weight_uom")},
        {_select_fields(number, "doc", "weight_per_unit valid_from")},
        {_select_fields(text, "doc", "valid_to")},
        {_select_fields(number, "doc", "is_current")},
        batchid, creationdate, md5
    FROM docs WHERE doctype = 'Item'
"""

SILVER_SALES_ORDER = f"""
    WITH {_PAGES_CTES},
    lines AS (SELECT *, unnest({_pad_empty_array("items")}) AS line FROM docs),
    terms AS (SELECT *, unnest({_pad_empty_array("payment_schedule")}) AS term FROM lines)
    SELECT {text("doc", "name")} AS sales_order_id, {_select_fields(text, "doc", "customer")},
        {text("doc", "transaction_date")} AS order_date,
        {_select_fields(text, "doc", "delivery_date status company")},
        {_select_fields(number, "doc", "grand_total")},
        {_select_fields(text, "doc", "currency quotation_item modified")},
        {_select_fields(number, "doc", "per_delivered per_billed")},
        {text("line", "name")} AS item_id, {_select_fields(text, "line", "item_code item_name")},
        {_select_fields(number, "line", "qty delivered_qty rate amount")},
        {_select_fields(text, "line", "warehouse")},
        {_select_fields(number, "term", "base_payment_amount payment_amount outstanding invoice_portion")},
        qty - delivered_qty AS open_qty, open_qty * rate AS open_amount,
        if(open_qty = 0, 'Yes', 'No') AS is_fully_delivered, batchid, creationdate, md5
    FROM terms WHERE doctype = 'Sales Order'
"""

SILVER_REFRESH = f"""
    WITH {_PAGES_CTES},
    page_counts AS (
        SELECT doctype, count(*) AS pages, count(*) FILTER (NOT good) AS bad_pages
        FROM chosen GROUP BY ALL
    ),
    row_counts AS (
        SELECT doctype, count(*) AS documents, sum(CASE doctype
            WHEN 'Quotation' THEN len({_pad_empty_array("items")})
            WHEN 'Sales Order'
                THEN len({_pad_empty_array("items")}) * len({_pad_empty_array("payment_schedule")})
            WHEN 'Sales Invoice' THEN len({_pad_empty_array("items")})
                * len({_pad_empty_array("payments")}) * len({_pad_empty_array("sales_team")})
            ELSE 1 END) AS silver_rows
        FROM docs GROUP BY ALL
    )
    SELECT doctype, pages, bad_pages, coalesce(documents, 0) AS documents,
        coalesce(silver_rows, 0)::BIGINT AS silver_rows
    FROM page_counts LEFT JOIN row_counts USING (doctype)
"""

BRONZE_QUARANTINE = f"""
    WITH {_PAGES_CTES}
    SELECT doctype, batchid, creationdate, md5,
        CASE WHEN coalesce(data, '') = '' THEN 'missing' WHEN NOT json_valid(data) THEN 'malformed'
            ELSE 'not_documents' END AS reason,
        length(data) AS data_length
    FROM pages WHERE NOT good
"""
