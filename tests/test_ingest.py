"""Tests for Bronze and Silver ingestion, using Python's JSON parser as the reference."""

import json
import math
from collections import Counter, defaultdict
from datetime import date
from itertools import product
from pathlib import Path

import pytest

from saleslake.plans.ingest import audit, bronze, silver
from saleslake.plans.ingest.fetches import read_fetches
from saleslake.sources.schemas import (
    CUSTOMER,
    ITEM,
    QUOTATION,
    SALES_INVOICE,
    SALES_ORDER,
)
from saleslake.sources.tables import EmptyLoadError, MissingTableError
from tests.comparing import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.made_up import RUN_TIMESTAMPS, read_rows, write_extract


def try_parse_json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def expected_batches(data_dir):
    """Return each batch's documents by name, failed fetch count and expected ingest action."""
    documents_by_batch = defaultdict(dict)
    failure_counts = Counter()
    last_written = {}
    batches = {}
    for fetch in sorted(
        read_rows(data_dir, "source_documents"), key=lambda row: row["fetch_id"]
    ):
        batch_key = (fetch["doctype"], fetch["creationdate"])
        document = try_parse_json(fetch["body"])
        if isinstance(document, dict) and document:
            documents_by_batch[batch_key][fetch["name"]] = document
        else:
            failure_counts[batch_key] += 1
    for batch_key in sorted({*documents_by_batch, *failure_counts}):
        documents = documents_by_batch[batch_key]
        action = "empty"
        if documents:
            action = (
                "unchanged"
                if documents == last_written.get(batch_key[0])
                else "written"
            )
            last_written[batch_key[0]] = documents
        batches[batch_key] = (documents, failure_counts[batch_key], action)
    return batches


def assert_ingested(lake, log, data_dir):
    batches, log = expected_batches(data_dir), log.collect()
    assert_same_rows(
        [row[:5] for row in log],
        [
            (*batch_key, len(documents), *rest)
            for batch_key, (documents, *rest) in batches.items()
        ],
    )
    for left, right in product(log, log):
        if left.doctype == right.doctype:
            same_content = batches[left[:2]][0] == batches[right[:2]][0]
            assert (left.content_hash == right.content_hash) == same_content
    assert all((row.content_hash is None) == (row.action == "empty") for row in log)

    select_exprs = [
        "doctype",
        "cast(creationdate AS timestamp_ntz)",
        "listed_name",
        "data",
    ]
    bronze_rows = bronze.bronze_table(lake).read().selectExpr(*select_exprs).collect()
    expected_bronze = {
        (*batch_key, name): [document]
        for batch_key, (documents, _, action) in batches.items()
        for name, document in documents.items()
        if action == "written"
    }
    assert len(bronze_rows) == len(expected_bronze)
    assert {row[:3]: json.loads(row.data) for row in bronze_rows} == expected_bronze

    landing = bronze.landing_table(lake)
    landing_rows = landing.read().select("value").collect() if landing.exists() else []
    expected_landing = [
        document
        for documents, *_ in batches.values()
        for document in documents.values()
    ]
    assert canonicalize_json(
        json.loads(line) for (line,) in landing_rows
    ) == canonicalize_json(expected_landing)


def canonicalize_json(values):
    return sorted(json.dumps(value, sort_keys=True) for value in values)


def test_bronze_stores_only_changed_batches(spark, data_dir, lake):
    assert_ingested(lake, bronze.bronze_ingest(spark, data_dir, lake.root), data_dir)


def test_bronze_ingests_incrementally_by_run_and_doctype(spark, awkward, lake):
    fetches_df = read_fetches(spark, awkward)
    log_df = bronze.ingest_run(fetches_df, lake, RUN_TIMESTAMPS[0], [ITEM])
    assert_same_rows(
        log_df.select("doctype", "creationdate"), [(ITEM, RUN_TIMESTAMPS[0])]
    )
    for run in RUN_TIMESTAMPS[:3]:
        bronze.ingest_run(fetches_df, lake, run)
    assert_ingested(lake, bronze.ingest_runs(fetches_df, lake), awkward)


def test_out_of_order_runs_produce_same_ingest_log(spark, sample, lake):
    batches = expected_batches(sample)
    runs = sorted({run for _, run in batches})
    for run in (runs[2], runs[1], None):
        log_df = bronze.bronze_ingest(spark, sample, lake.root, run)
    expected = [
        (*batch_key, len(documents), *rest)
        for batch_key, (documents, *rest) in batches.items()
    ]
    assert_same_rows(log_df.drop("content_hash"), expected)


def test_late_arriving_change_reclassifies_next_run_as_changed(spark, tmp_path, lake):
    rows = [
        {
            "fetch_id": n,
            "doctype": ITEM,
            "name": "I-1",
            "creationdate": RUN_TIMESTAMPS[n],
            "body": body,
        }
        for n, body in enumerate(['{"a": 1}', '{"a": 2}', '{"a": 1}'])
    ]
    for name, extract_rows in {"on time": rows[::2], "late": rows[1:2]}.items():
        extract_dir = write_extract(tmp_path / name, "source_documents", extract_rows)
        log_df = bronze.bronze_ingest(spark, extract_dir, lake.root)
    assert_ingested(lake, log_df, write_extract(tmp_path, "source_documents", rows))


@pytest.mark.parametrize(
    ("job", "doctype"),
    [
        (silver.silver_quotation, QUOTATION),
        (silver.silver_sales_invoice, SALES_INVOICE),
    ],
)
def test_malformed_batch_leaves_silver_unchanged(
    spark, awkward, tmp_path, lake, job, doctype
):
    count_before = job(spark, awkward, lake.root).count()
    # The JSON is intentionally truncated.
    page = {
        "doctype": doctype,
        "data": '[{"name": "D-',
        "batchid": "z",
        "islatest": True,
    }
    with pytest.raises(EmptyLoadError, match="left as it is"):
        job(spark, write_extract(tmp_path, "bronze_batches", [page]), lake.root)
    assert silver.read_silver(lake, doctype).count() == count_before > 0


def test_valid_json_exceeding_parser_limits_is_not_flagged_as_malformed(spark):
    nested_json = '[{"name": "A", "note": ' + "[" * 1100 + "1.5e3" + "]" * 1100 + "}]"

    def get_rejection_reasons(text):
        pages_df = spark.createDataFrame([(text,)], "data string")
        return [page.reason for page in silver.find_invalid_pages(pages_df).collect()]

    with pytest.raises(Exception, match="nested too deeply or is too large"):
        get_rejection_reasons(nested_json)
    assert (
        get_rejection_reasons(nested_json[:-1])
        == get_rejection_reasons(nested_json.replace("1.5", "1,,5"))
        == ["malformed"]
    )


@pytest.mark.parametrize("table", ["landing", "batches", "ingest_log"])
def test_retrying_interrupted_ingest_writes_no_duplicates(
    spark, awkward, lake, stop_before_commit, table
):
    stop_before_commit(table)
    with pytest.raises(InterruptedError):
        bronze.bronze_ingest(spark, awkward, lake.root)
    assert_ingested(lake, bronze.bronze_ingest(spark, awkward, lake.root), awkward)


def test_unchanged_empty_and_repeated_runs_leave_bronze_untouched(
    spark, tmp_path, lake
):
    bodies = ['{"a": 1, "b": 2}', '{"b": 2, "a": 1}', None]
    rows = [
        {
            "fetch_id": n,
            "doctype": ITEM,
            "name": "I-1",
            "creationdate": RUN_TIMESTAMPS[n],
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    fetches_df = read_fetches(spark, write_extract(tmp_path, "source_documents", rows))
    bronze.ingest_run(fetches_df, lake, RUN_TIMESTAMPS[0])
    table_dir = Path(bronze.bronze_table(lake).path)
    paths_before = set(table_dir.rglob("*"))
    for run in RUN_TIMESTAMPS[:3]:
        log_df = bronze.ingest_run(fetches_df, lake, run)
    assert set(table_dir.rglob("*")) == paths_before
    assert_same_rows(
        log_df.select("action"), [("written",), ("unchanged",), ("empty",)]
    )


def get_latest_documents(data_dir, doctype):
    pages = [
        page
        for page in read_rows(data_dir, "bronze_batches")
        if page["doctype"] == doctype
    ]
    latest_batch_id = max(
        (page["batchid"] for page in pages if page["islatest"]), default=None
    )
    for page in pages:
        documents = try_parse_json(page["data"])
        is_valid = isinstance(documents, list) and all(
            isinstance(doc, dict) for doc in documents
        )
        if page["batchid"] == latest_batch_id and is_valid:
            yield from documents


def explode_children(document, field):
    indexed_children = enumerate(document.get(field) or [], start=1)
    return [(position, child or {}) for position, child in indexed_children] or [
        (0, {})
    ]


def number(value):
    try:
        return float(value) if math.isfinite(float(str(value))) else None
    except ValueError:
        return None


def day(value):
    try:
        return date.fromisoformat(value)
    except (TypeError, ValueError):
        return None


def cast_json_value(dtype, value):
    """Cast a JSON value to the given column type, returning None if it is invalid."""
    if dtype == "date":
        return day(value)
    if dtype == "string":
        return value if value is None or isinstance(value, str) else json.dumps(value)
    is_valid = number(value) is not None and (
        dtype == "double" or number(value) % 1 == 0
    )
    return {"double": float, "int": int}[dtype](number(value)) if is_valid else None


def assert_all_columns_match(df, flat_documents):
    actual_df = df.drop(*silver.PAGE_COLUMNS)
    expected = [
        [cast_json_value(dtype, row.get(name)) for name, dtype in actual_df.dtypes]
        for row in flat_documents
    ]
    assert_same_rows(actual_df, expected)


def prefix_fields(prefix, record):
    return {
        prefix + field.removeprefix(prefix): value
        for field, value in sorted(record.items())
    }


def prefix_line_fields(line):
    return prefix_fields("item_", line) | {"item_name": line.get("item_name")}


def test_silver_quotations_have_every_header_field_on_each_line(spark, data_dir):
    silver_df = silver.silver_quotation(spark, data_dir)
    flat_documents = [
        quotation | prefix_line_fields(line) | {"line_no": line_no}
        for quotation in get_latest_documents(data_dir, QUOTATION)
        for line_no, line in explode_children(quotation, "items")
    ]
    assert_all_columns_match(silver_df, flat_documents)
    assert len(silver_df.columns) == 65


def test_silver_invoices_explode_lines_payments_and_sales_team(spark, data_dir):
    trimmed_columns = """
        sales_invoice_id customer customer_name customer_group territory company currency
        apply_discount_on customer_address shipping_address status
    """.split()

    def build_header(invoice):
        header = invoice | {"sales_invoice_id": invoice.get("name")}
        amounts = {
            number(payment.get("payment_amount"))
            for _, payment in explode_children(invoice, "payments")
        }
        header["largest_payment"] = max(amounts - {None}, default=None)
        return header | {
            name: header[name].strip(" ")
            for name in trimmed_columns
            if header.get(name)
        }

    silver_df = silver.silver_sales_invoice(spark, data_dir)
    flat_documents = [
        {
            **build_header(invoice),
            **prefix_line_fields(line),
            **prefix_fields("payment_", payment),
            **member,
        }
        | {
            "payment_amount": payment.get("payment_amount"),
            "sales_team_name": member.get("name"),
        }
        | {"line_no": line_no, "payment_no": payment_no, "member_no": member_no}
        for invoice in get_latest_documents(data_dir, SALES_INVOICE)
        for line_no, line in explode_children(invoice, "items")
        for payment_no, payment in explode_children(invoice, "payments")
        for member_no, member in explode_children(invoice, "sales_team")
    ]
    assert_all_columns_match(silver_df, flat_documents)
    assert len(silver_df.columns) == 67


def test_silver_raises_when_bronze_table_is_missing(spark, tmp_path):
    with pytest.raises(MissingTableError, match="bronze_batches"):
        silver.silver_customer(spark, str(tmp_path))


def test_interrupted_silver_refresh_can_be_retried(
    spark, awkward, lake, stop_before_commit
):
    stop_before_commit("sales_order")
    with pytest.raises(InterruptedError):
        silver.silver_refresh(spark, awkward, lake.root)
    assert not silver.read_silver(lake, CUSTOMER).isEmpty()
    result_df = silver.silver_refresh(spark, awkward, lake.root)
    assert_matches_sql(result_df, awkward, get_reference_sql(silver.silver_refresh))


def test_document_listing_rejects_unknown_fields_before_reading(spark):
    with pytest.raises(ValueError, match="no fields"):
        audit.document_listing(
            spark, "no such folder", SALES_ORDER, ["customer", "colour"]
        )
    with pytest.raises(ValueError, match="Unknown document type"):
        audit.document_listing(spark, "no such folder", "Delivery Note", [])


def test_document_listing_falls_back_to_last_successful_run(spark, tmp_path):
    # The last body simulates an HTML error page.
    bodies = [
        '{"items": []}',
        '{"items": [{"qty": "2"}], "status": "x", "status": "y"}',
        "<html>",
    ]
    rows = [
        {
            "fetch_id": n,
            "doctype": SALES_ORDER,
            "name": "SO",
            "creationdate": RUN_TIMESTAMPS[n],
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]
    extract_dir = write_extract(tmp_path, "source_documents", rows)
    listing_df = audit.document_listing(
        spark, extract_dir, SALES_ORDER, ["name", "status", "items"]
    )
    assert listing_df.select("name", "status", "items.qty").collect() == [
        ("SO", "y", [2.0])
    ]
    assert audit.document_listing(
        spark, extract_dir, SALES_ORDER, ["name"]
    ).collect() == [("SO",)]
