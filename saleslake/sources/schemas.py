"""Schemas for the ERP documents and their extracts."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)

SALES_ORDER = "Sales Order"
SALES_INVOICE = "Sales Invoice"
QUOTATION = "Quotation"
CUSTOMER = "Customer"
ITEM = "Item"
DOCTYPES = (SALES_ORDER, SALES_INVOICE, QUOTATION, CUSTOMER, ITEM)


def _build_struct(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a struct type from the fields of ``base``, extended or overridden by ``fields``."""
    merged = {field.name: field.dataType for field in base or ()} | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# The ERP's field names and types: for each document type its child records, then its header.
_ORDER_LINE = _build_struct(
    name=TEXT,
    item_code=TEXT,
    item_name=TEXT,
    qty=NUMBER,
    delivered_qty=NUMBER,
    rate=NUMBER,
    amount=NUMBER,
    warehouse=TEXT,
)
_PAYMENT_TERM = _build_struct(
    due_date=DATE,
    base_payment_amount=NUMBER,
    payment_amount=NUMBER,
    outstanding=NUMBER,
    invoice_portion=NUMBER,
)
_ORDER = _build_struct(
    name=TEXT,
    customer=TEXT,
    transaction_date=DATE,
    delivery_date=DATE,
    status=TEXT,
    company=TEXT,
    grand_total=NUMBER,
    currency=TEXT,
    quotation_item=TEXT,
    modified=TIMESTAMP,
    per_delivered=NUMBER,
    per_billed=NUMBER,
    items=ArrayType(_ORDER_LINE),
    payment_schedule=ArrayType(_PAYMENT_TERM),
)

_INVOICE_LINE = _build_struct(
    item_code=TEXT,
    item_name=TEXT,
    description=TEXT,
    qty=NUMBER,
    rate=NUMBER,
    amount=NUMBER,
    sales_order=TEXT,
    so_detail=TEXT,
)
_PAYMENT = _build_struct(
    name=TEXT,
    payment_method=TEXT,
    date=DATE,
    due_date=DATE,
    amount=NUMBER,
    payment_amount=NUMBER,
    invoice_portion=NUMBER,
)
_SALES_TEAM_MEMBER = _build_struct(
    name=TEXT, sales_person=TEXT, allocated_amount=NUMBER, allocated_percentage=NUMBER
)
_INVOICE = _build_struct(
    name=TEXT,
    customer=TEXT,
    customer_name=TEXT,
    customer_group=TEXT,
    territory=TEXT,
    company=TEXT,
    posting_date=DATE,
    due_date=DATE,
    is_pos=INTEGER,
    is_return=INTEGER,
    docstatus=INTEGER,
    status=TEXT,
    is_internal_customer=INTEGER,
    is_discounted=INTEGER,
    currency=TEXT,
    conversion_rate=NUMBER,
    total_qty=NUMBER,
    net_total=NUMBER,
    grand_total=NUMBER,
    rounded_total=NUMBER,
    outstanding_amount=NUMBER,
    paid_amount=NUMBER,
    apply_discount_on=TEXT,
    discount_amount=NUMBER,
    additional_discount_percentage=NUMBER,
    customer_address=TEXT,
    shipping_address=TEXT,
    remarks=TEXT,
    items=ArrayType(_INVOICE_LINE),
    payments=ArrayType(_PAYMENT),
    sales_team=ArrayType(_SALES_TEAM_MEMBER),
)

_QUOTATION = _build_struct(
    name=TEXT,
    creation=TIMESTAMP,
    modified=TIMESTAMP,
    docstatus=INTEGER,
    party_name=TEXT,
    customer_name=TEXT,
    transaction_date=DATE,
    valid_till=DATE,
    order_type=TEXT,
    company=TEXT,
    currency=TEXT,
    conversion_rate=NUMBER,
    total_qty=NUMBER,
    net_total=NUMBER,
    discount_amount=NUMBER,
    additional_discount_percentage=NUMBER,
    customer_address=TEXT,
    shipping_address=TEXT,
    status=TEXT,
    customer_group=TEXT,
    territory=TEXT,
    items=ArrayType(_build_struct(item_code=TEXT, item_name=TEXT, description=TEXT)),
)

_CUSTOMER = _build_struct(
    name=TEXT,
    customer_name=TEXT,
    customer_group=TEXT,
    customer_type=TEXT,
    territory=TEXT,
    customer_primary_address=TEXT,
    sales_team_sales_person=TEXT,
    sales_team_name=TEXT,
    is_internal_customer=NUMBER,
    email_id=TEXT,
    mobile_no=TEXT,
    creation=TIMESTAMP,
    modified=TIMESTAMP,
)

_ITEM = _build_struct(
    item_code=TEXT,
    item_name=TEXT,
    standard_rate=NUMBER,
    asset_category=TEXT,
    country_of_origin=TEXT,
    customer_code=TEXT,
    owner=TEXT,
    warranty_period=TEXT,
    weight_uom=TEXT,
    weight_per_unit=NUMBER,
    valid_from=NUMBER,
    valid_to=TEXT,
    is_current=NUMBER,
)

# As JSON, invoices and quotations have more fields than in their typed extracts.
_FULL_INVOICE_LINE = _build_struct(
    _INVOICE_LINE,
    name=TEXT,
    item_group=TEXT,
    image=TEXT,
    uom=TEXT,
    expense_account=TEXT,
    cost_center=TEXT,
    custom_margin_amount=NUMBER,
    custom_margin_percentage=NUMBER,
    stock_qty=NUMBER,
    price_list_rate=NUMBER,
    base_price_list_rate=NUMBER,
    discount_percentage=NUMBER,
    delivered_qty=NUMBER,
    incoming_rate=NUMBER,
    total_weight=NUMBER,
)
_FULL_INVOICE = _build_struct(
    _INVOICE,
    items=ArrayType(_FULL_INVOICE_LINE),
    payment_schedule=TEXT_LIST,
    taxes=TEXT_LIST,
)
_FULL_QUOTATION = _build_struct(
    _QUOTATION,
    doctype=TEXT,
    owner=TEXT,
    modified_by=TEXT,
    title=TEXT,
    naming_series=TEXT,
    quotation_to=TEXT,
    custom_delivery_date=TEXT,
    selling_price_list=TEXT,
    price_list_currency=TEXT,
    tax_category=TEXT,
    in_words=TEXT,
    base_in_words=TEXT,
    apply_discount_on=TEXT,
    address_display=TEXT,
    shipping_address_name=TEXT,
    letter_head=TEXT,
    language=TEXT,
    idx=INTEGER,
    ignore_pricing_rule=INTEGER,
    group_same_items=INTEGER,
    plc_conversion_rate=NUMBER,
    total_net_weight=NUMBER,
    total=NUMBER,
    base_total=NUMBER,
    base_net_total=NUMBER,
    custom_total_buying_price=NUMBER,
    custom_total_margin_amount=NUMBER,
    custom_total_margin_percentage=NUMBER,
    total_taxes_and_charges=NUMBER,
    base_total_taxes_and_charges=NUMBER,
    grand_total=NUMBER,
    base_grand_total=NUMBER,
    rounding_adjustment=NUMBER,
    base_rounding_adjustment=NUMBER,
    rounded_total=NUMBER,
    base_rounded_total=NUMBER,
    base_discount_amount=NUMBER,
    payments=TEXT_LIST,
    payment_schedule=TEXT_LIST,
    taxes=TEXT_LIST,
    packed_items=TEXT_LIST,
    competitors=TEXT_LIST,
    lost_reasons=TEXT_LIST,
    pricing_rules=TEXT_LIST,
)

# The schema used to parse each document type's JSON.
DOCUMENT_SCHEMAS = {
    SALES_ORDER: _ORDER,
    SALES_INVOICE: _FULL_INVOICE,
    QUOTATION: _FULL_QUOTATION,
    CUSTOMER: _CUSTOMER,
    ITEM: _ITEM,
}

# Input table schemas. ``batchid`` and ``creationdate`` are the ID and start time of the
# extraction run (one read of the ERP) that produced a row.
EXTRACT_SCHEMAS = {
    "source_documents": _build_struct(
        fetch_id=LongType(),
        doctype=TEXT,
        name=TEXT,
        batchid=TEXT,
        creationdate=TIMESTAMP,
        body=TEXT,
    ),
    "bronze_batches": _build_struct(
        doctype=TEXT,
        data=TEXT,
        md5=TEXT,
        batchid=TEXT,
        creationdate=TEXT,
        islatest=BooleanType(),
    ),
    "sales_orders": _build_struct(_ORDER, batchid=TEXT, creationdate=TIMESTAMP),
    "sales_invoices": _build_struct(_INVOICE, batchid=TEXT, creationdate=TIMESTAMP),
    "quotations": _build_struct(_QUOTATION, batchid=TEXT, creationdate=TIMESTAMP),
    "customer_masters": _build_struct(_CUSTOMER, batchid=TEXT, creationdate=TIMESTAMP),
    "item_masters": _build_struct(_ITEM, batchid=TEXT, creationdate=TIMESTAMP),
    "dashboard_filters": _build_struct(
        filter_id=LongType(),
        start_date=DATE,
        end_date=DATE,
        customers=TEXT_LIST,
        items=TEXT_LIST,
        delivery_status=TEXT,
        min_value=NUMBER,
        so_search=TEXT,
    ),
}
