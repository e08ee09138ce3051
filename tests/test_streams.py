"""Tests that streams match batch results regardless of batching, input order or interruptions."""

import os
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from saleslake.catalog import discover_jobs
from saleslake.plans.ingest.fetches_sql import FETCHES_CTE
from saleslake.sources.extracts import stream_extract
from saleslake.sources.tables import Lake, Table
from saleslake.streaming import documents, ingest
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query_duckdb,
    get_reference_sql,
)
from tests.made_up import RUN_TIMESTAMPS, read_rows, write_extract

# (streaming job, source extract, one of its target tables)
STREAMS = [
    ("stream_bronze_ingest", "source_documents", ingest.DOCUMENT_VERSIONS),
    ("stream_silver_invoices", "source_documents", ingest.QUARANTINED_INVOICES),
    ("stream_order_upsert", "sales_orders", documents.CURRENT_LINES),
    ("stream_daily_order_totals", "sales_orders", documents.DAILY_TOTALS),
    ("stream_daily_order_totals", "sales_orders", documents.ORDER_VALUES),
    ("stream_document_dedup", "quotations", documents.QUOTATION_VERSIONS),
]


@pytest.mark.parametrize(("name", "extract", "table"), STREAMS)
def test_stream_recovers_with_out_of_order_and_late_files(
    spark, awkward, tmp_path, lake, stop_before_commit, name, extract, table
):
    job = discover_jobs()[name]
    rows = read_rows(awkward, extract)
    input_dir = tmp_path / "arriving"
    for part in range(3):
        write_extract(input_dir, extract, rows[part::4], part=str(part))
    stop_before_commit(table, after_loads=1)
    with pytest.raises(StreamingQueryException, match="stopped before committing"):
        job(spark, str(input_dir), lake.root, files_per_batch=1)

    write_extract(input_dir, extract, rows[3::4], part="late")
    old_mtime = time.time() - 90 * 24 * 3600
    os.utime(input_dir / f"{extract}.parquet" / "late.parquet", (old_mtime, old_mtime))
    for _ in range(2):
        result_df = job(spark, str(input_dir), lake.root, files_per_batch=1)
        assert_matches_sql(result_df, awkward, get_reference_sql(job))


def test_invalid_invoice_fetches_are_quarantined(spark, awkward, lake):
    ingest.stream_silver_invoices(spark, awkward, lake.root)
    invalid_sql = "SELECT fetch_id, body FROM fetches WHERE doctype = 'Sales Invoice' AND NOT usable"
    quarantined_df = (
        lake.table(ingest.QUARANTINED_INVOICES).read().select("fetch_id", "body")
    )
    assert_same_rows(
        quarantined_df, query_duckdb(awkward, f"WITH {FETCHES_CTE} {invalid_sql}")
    )


def test_checkpoint_loss_does_not_drop_or_duplicate_invoices(
    spark, awkward, tmp_path, lake, monkeypatch
):
    job = ingest.stream_silver_invoices
    rows = read_rows(awkward, "source_documents")
    job(
        spark,
        write_extract(tmp_path, "source_documents", rows[::2], part="early"),
        lake.root,
    )
    write_extract(tmp_path, "source_documents", rows[1::2], part="late")
    original_path = Lake.path
    monkeypatch.setattr(
        Lake,
        "path",
        lambda self, name: original_path(self, name.replace("checkpoints", "new")),
    )
    assert_matches_sql(
        job(spark, str(tmp_path), lake.root), awkward, get_reference_sql(job)
    )


@pytest.mark.parametrize("name", ["stream_order_upsert", "stream_daily_order_totals"])
def test_micro_batch_reads_only_affected_buckets(
    spark, tmp_path, lake, monkeypatch, name
):
    original_scan, row_counts = Table.scan, []

    def scan_and_count(table, partitions=None):
        df = original_scan(table, partitions)
        if "/current_" in table.path:
            row_counts.append(df.count())
        return df

    for year in range(2018, 2024):
        orders = [
            {"name": f"SO-{year}-{n:08d}", "creationdate": RUN_TIMESTAMPS[0]}
            for n in range(10)
        ]
        write_extract(tmp_path, "sales_orders", orders, part=str(year))
    monkeypatch.setattr(Table, "scan", scan_and_count)
    discover_jobs()[name](spark, str(tmp_path), lake.root, files_per_batch=1)
    assert len(row_counts) >= 6 and max(row_counts[:-1]) <= 20

    paths_before = set(Path(lake.path("orders")).rglob("*"))
    write_extract(tmp_path, "sales_orders", [], part="empty")
    discover_jobs()[name](spark, str(tmp_path), lake.root)
    assert set(Path(lake.path("orders")).rglob("*")) == paths_before


def test_small_micro_batch_writes_one_file_per_partition(spark, awkward, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "200"})
    files = documents.stream_order_upsert(spark, awkward).inputFiles()
    assert len(files) == len({Path(file).parent for file in files}) < 10


def test_running_stream_retracts_updated_order_from_previous_date(
    spark, tmp_path, lake
):
    def write_order(run, order_date):
        order = {
            "name": "SO",
            "transaction_date": order_date,
            "items": [{"amount": 5.0}],
        }
        write_extract(
            tmp_path,
            "sales_orders",
            [order | {"creationdate": RUN_TIMESTAMPS[run]}],
            str(run),
        )

    def process_and_collect_totals():
        query.processAllAvailable()
        return lake.table(documents.DAILY_TOTALS).read().collect()

    write_order(1, date(2025, 1, 1))
    orders_df = stream_extract(spark, str(tmp_path), "sales_orders")
    query = documents.start_daily_totals(orders_df, lake, every="100 milliseconds")
    try:
        assert process_and_collect_totals() == [(date(2025, 1, 1), 1, 5.0, 0.0)]
        write_order(2, date(2025, 2, 2))
        assert process_and_collect_totals() == [(date(2025, 2, 2), 1, 5.0, 0.0)]
        write_order(0, date(2025, 3, 3))
        assert process_and_collect_totals() == [(date(2025, 2, 2), 1, 5.0, 0.0)]
        write_order(3, None)
        assert process_and_collect_totals() == []
    finally:
        query.stop()
