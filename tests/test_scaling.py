"""Tests for query plan properties that small results can't reveal: pruning, pushdown and skew."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, spark_partition_id, when

from saleslake.operators.incremental import filter_new_records
from saleslake.operators.lookup import lookup
from saleslake.operators.ranking import top_n_per_group
from saleslake.operators.versions import latest_per_key
from saleslake.plans import documents
from saleslake.plans.ingest import audit, silver
from saleslake.plans.marts import backlog, delivery, invoices
from saleslake.plans.warehouse.facts import get_fact_table, read_order_fact
from saleslake.plans.warehouse.maintenance import upsert_orders
from saleslake.session import JSON_SETTINGS
from saleslake.sources.extracts import read_extract
from saleslake.sources.schemas import SALES_INVOICE
from tests.comparing import assert_same_rows, get_query_plan
from tests.made_up import write_extract

NO_BROADCAST_AND_TINY_TASKS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_read_schemas(df):
    return re.findall(r"ReadSchema: (.*)", get_query_plan(df))


def count_scanned_rows(df, set_conf):
    """Execute ``df`` and count the rows output by its Parquet scans, excluding subqueries."""
    set_conf({"spark.sql.adaptive.enabled": "false"})
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = [leaves.apply(index) for index in range(leaves.size())]
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_splits_skewed_join_key_across_tasks(spark, set_conf, hot_key):
    set_conf(NO_BROADCAST_AND_TINY_TASKS)
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id") % 5000)
    lines_df = (
        spark.range(0, 150_000, 1, 16).select(key, md5(F.hex("id"))).toDF("key", "text")
    )
    versions_df = spark.range(10_000).selectExpr("id % 5000 AS key", "id AS run")
    joined_df = lookup(
        lines_df, latest_per_key(versions_df, ["key"], "run"), {"key": "key"}
    )

    by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    tasks = by_task.agg(
        count("text").alias("rows"), F.max("text"), F.max("run")
    ).collect()
    assert sum(task.rows for task in tasks) == 150_000
    assert max(task.rows for task in tasks) < 150_000 / 15


def test_fact_write_splits_only_large_partitions_into_multiple_files(
    spark, lake, set_conf
):
    set_conf(NO_BROADCAST_AND_TINY_TASKS)
    date_expr = (
        "make_date(2025, if(id % 100 = 0, id div 100 % 11 + 2, 1), 1) AS order_date"
    )
    lines_df = spark.range(0, 40_000, 1, 16).selectExpr("id", date_expr)
    table = get_fact_table(lake, "fact_sales_order")
    assert_same_rows(table.overwrite(lines_df), lines_df)

    n_files = {
        month: len(table.read([month]).inputFiles()) for month in table.live_folders()
    }
    assert n_files.pop("part=202501") >= 8
    assert list(n_files.values()) == [1] * 11


def test_only_json_parsing_sets_session_conf_and_keeps_user_overrides(spark, sample):
    session = spark.newSession()
    user_conf = {"spark.sql.parquet.columnarReaderBatchSize": "32"}
    session.conf.set(*next(iter(user_conf.items())))
    conf_before = session.conf.getAll
    backlog.backlog_kpis(session, sample)
    assert session.conf.getAll == conf_before
    silver.parse_pages(read_extract(session, sample, "bronze_batches"), SALES_INVOICE)
    assert session.conf.getAll == conf_before | JSON_SETTINGS | user_conf


def test_customer_lookup_runs_before_orders_are_flattened(spark, sample):
    plan = (
        read_order_fact(spark, sample)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert re.findall(r"Join|Generate", plan) == ["Join", "Generate", "Join"]


def test_reports_prune_unused_columns_and_nested_fields(spark, sample):
    (read_schema,) = get_read_schemas(delivery.delivery_kpis(spark, sample))
    assert "items:array<struct<qty:double,delivered_qty:double>>" in read_schema
    (read_schema,) = get_read_schemas(invoices.receivables_aging(spark, sample))
    assert "items" not in read_schema and "remarks" not in read_schema
    assert "warehouse" not in "".join(
        get_read_schemas(backlog.backlog_kpis(spark, sample))
    )


def test_unused_lookup_join_is_eliminated(spark, sample):
    assert "customer" not in "".join(
        get_read_schemas(delivery.top_items_by_quantity(spark, sample))
    )


def test_deduplication_and_top_n_reduce_rows_before_shuffle(spark, sample):
    orders_df = read_extract(spark, sample, "sales_orders")
    assert "partial_max_by" in get_query_plan(documents.current_orders(orders_df))
    assert "row_number(), 1, Partial" in get_query_plan(
        documents.order_lines(orders_df)
    )
    top_n_plan = get_query_plan(
        top_n_per_group(orders_df, "customer", "grand_total", "name", 5)
    )
    assert "row_number(), 5, Partial" in top_n_plan


def test_skip_early_runs_prunes_older_run_partitions(
    spark, awkward, tmp_path, set_conf
):
    orders_df = read_extract(spark, awkward, "sales_orders")
    orders_df.write.partitionBy("creationdate").parquet(
        f"{tmp_path}/sales_orders.parquet"
    )
    partitioned_df = read_extract(spark, str(tmp_path), "sales_orders")
    recent_df = documents.skip_early_runs(
        partitioned_df, "transaction_date", date(2025, 6, 1)
    )
    assert (
        count_scanned_rows(recent_df, set_conf)
        == orders_df.filter("creationdate >= '2025-04-01'").count()
    )


def test_merge_scans_only_affected_partition(spark, lake, set_conf):
    def make_orders(year):
        id_expr = f"format_string('SO-{year}-%08d', id) AS sales_order_id"
        return spark.range(100).selectExpr(
            id_expr, f"TIMESTAMP_NTZ '{year}-01-01' AS creationdate"
        )

    table = lake.table("orders")
    for year in (2023, 2024, 2025):
        upsert_orders(table, make_orders(year))
    new_df = filter_new_records(
        make_orders(2025), table, ["sales_order_id"], "creationdate"
    )
    assert count_scanned_rows(new_df, set_conf) == 100 and new_df.isEmpty()


def test_json_is_parsed_once_and_only_for_latest_batch(spark, sample):
    pages_df = silver.get_latest_batch(
        read_extract(spark, sample, "bronze_batches"), SALES_INVOICE
    )
    plan = get_query_plan(
        silver.flatten_invoices(silver.parse_pages(pages_df, SALES_INVOICE))
    )
    assert plan.count("parseJson") == 1
    assert (
        "EqualTo(doctype,Sales Invoice)" in plan
        and "EqualTo(creationdate,Scalar" in plan
    )
    for job in (
        audit.changed_documents,
        audit.source_document_counts,
        audit.document_listing,
    ):
        assert get_query_plan(job(spark, sample)).count("parseJson") == 1


def test_large_order_is_flattened_in_linear_time(spark, tmp_path):
    lines = [
        {"item_code": f"I-{n}", "qty": 2.0, "delivered_qty": 1.0}
        for n in range(200_000)
    ]
    order = {"name": "big", "items": lines, "creationdate": datetime(2025, 1, 1)}
    df = read_extract(
        spark, write_extract(tmp_path, "sales_orders", [order]), "sales_orders"
    )
    totals_df = documents.order_lines(df).agg(F.sum("open_qty"), F.max("item_code"))
    assert totals_df.first() == (200_000.0, "I-99999")
