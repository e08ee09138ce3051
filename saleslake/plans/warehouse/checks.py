"""Warehouse data tests, orphaned reference checks and column profiling."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    lit,
    posexplode,
    trim,
    when,
)

from saleslake.functions.text import match_key
from saleslake.operators import quality
from saleslake.operators.columns import union_all
from saleslake.operators.lookup import lookup
from saleslake.operators.profile import profile_columns
from saleslake.operators.versions import latest_per_key
from saleslake.plans import documents
from saleslake.plans.warehouse import dimensions, facts, staging
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake

log = logging.getLogger(__name__)

# Post-build data tests: the columns that must be non-null or unique in each model.
NOT_NULL_TESTS = {
    "stg_sales_order": ["sales_order_id"],
    "stg_customer": ["customer_id"],
    "stg_sales_invoice": [
        "sales_invoice_id",
        "customer_name",
        "company",
        "creationdate",
    ],
    "stg_quotation": ["quotation_id", "customer_name", "company", "creation_ts"],
    "fact_sales_order": "sales_order_id customer_name item_code order_date qty amount".split(),
    "dim_customer": (
        "customer_key customer_id customer_name territory customer_type customer_group".split()
    ),
    "dim_item": ["item_key", "item_code", "item_name"],
    "dim_company": ["company_key", "company"],
    "dim_date": ["date_key", "date_value", "year", "month", "day"],
    "fact_sales_invoice": ["sales_invoice_id"],
    "fact_quotation": ["fact_quotation_item_key", "quotation_id"],
}
UNIQUE_TESTS = {
    "stg_sales_invoice": ["sales_invoice_id"],
    "stg_quotation": ["quotation_id"],
    "dim_company": ["company_key"],
    "fact_quotation": ["fact_quotation_item_key"],
}

# Tests that depend on the ERP source data. They can be run on the extracts before a build.
SOURCE_NOT_NULL_TESTS = {
    "fact_sales_order": ["sales_order_id", "item_code", "order_date"],
    "dim_customer": ["customer_name", "customer_type"],
    "dim_item": ["item_code", "item_name"],
    "stg_sales_invoice": ["customer_name", "company"],
    "stg_quotation": ["customer_name", "company"],
}
SOURCE_UNIQUE_TESTS = {
    "invoice_versions": ["sales_invoice_id"],
    "quotation_versions": ["quotation_id"],
    "fact_quotation": ["fact_quotation_item_key"],
}

_PROFILED_ORDER_COLUMNS = """
    name customer status company currency quotation_item item_code item_name warehouse
    transaction_date delivery_date grand_total qty delivered_qty rate amount
""".split()


def run_data_tests(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run ``NOT_NULL_TESTS`` and ``UNIQUE_TESTS`` on the models and return one row per test.

    Staging is at line grain, so document ID uniqueness is tested on first lines only.
    """
    first_line_dfs = {
        name: documents.first_lines(models[name])
        for name in ("stg_sales_invoice", "stg_quotation")
    }
    results = {
        "not_null": quality.check_not_null(models, NOT_NULL_TESTS),
        "unique": quality.summarize_unique({**models, **first_line_dfs}, UNIQUE_TESTS),
    }
    return union_all(
        _report_outcome(result).select(lit(test_type).alias("test"), "*")
        for test_type, result in results.items()
    )


def run_source_not_null_tests(
    spark: SparkSession,
    data_dir: str,
    columns_by_model: quality.ColumnsByModel = SOURCE_NOT_NULL_TESTS,
) -> quality.DataTestResult:
    """Run not-null tests on models computed directly from the extracts."""
    invoices_df = documents.invoice_lines(
        read_extract(spark, data_dir, "sales_invoices")
    )
    quotations_df = documents.quotation_lines(
        read_extract(spark, data_dir, "quotations")
    )
    models = {
        "fact_sales_order": facts.read_order_fact(spark, data_dir),
        "dim_customer": dimensions.read_customers(spark, data_dir),
        "dim_item": dimensions.read_items(spark, data_dir),
        "stg_sales_invoice": staging.stage_invoices(invoices_df),
        "stg_quotation": staging.stage_quotations(quotations_df),
    }
    return quality.check_not_null(models, columns_by_model)


def run_source_unique_tests(
    spark: SparkSession,
    data_dir: str,
    columns_by_model: quality.ColumnsByModel = SOURCE_UNIQUE_TESTS,
) -> quality.DataTestResult:
    """Run uniqueness tests on all fetched versions (as an append-only load would store them)
    and on the current quotation lines."""
    invoices_df = read_extract(spark, data_dir, "sales_invoices")
    quotations_df = read_extract(spark, data_dir, "quotations")
    lines_df = documents.quotation_lines(quotations_df)
    models = {
        "invoice_versions": invoices_df.withColumnRenamed("name", "sales_invoice_id"),
        "quotation_versions": quotations_df.withColumnRenamed("name", "quotation_id"),
        "fact_quotation": lines_df.withColumn(
            "fact_quotation_item_key", facts.quotation_item_key()
        ),
    }
    return quality.check_unique(models, columns_by_model)


def find_orphans(
    orders_df: DataFrame,
    invoices_df: DataFrame,
    quotations_df: DataFrame,
    customers_df: DataFrame,
    items_df: DataFrame,
) -> DataFrame:
    """Find customers and item codes with no master record in the extracts' current documents.

    Customers and invoice items are matched case-insensitively after trimming, order items exactly
    after trimming, and quotation items exactly. Document counts are aggregated by value first, so
    the join processes distinct values rather than individual documents.
    """
    references_df = union_all(
        [
            _extract_references(orders_df, "sales_orders", "customer"),
            _extract_references(invoices_df, "sales_invoices", "customer_name"),
            _extract_references(quotations_df, "quotations", "customer_name"),
        ]
    )
    reference_counts_df = references_df.groupBy("source", "reference", "value").agg(
        count("*").alias("documents")
    )

    source = col("source")
    use_normalized_key = (col("reference") == "customer") | (source == "sales_invoices")
    lookup_key = (
        when(use_normalized_key, match_key("value"))
        .when(source == "sales_orders", trim("value"))
        .otherwise(col("value"))
    )
    current_customers_df = documents.current_customers(customers_df)
    item_codes_df = items_df.select("item_code").distinct()
    key_dfs = [
        current_customers_df.select(
            lit("customer"), lit(True), match_key("customer_name")
        ),
        item_codes_df.select(lit("item"), lit(True), match_key("item_code")),
        item_codes_df.select(lit("item"), lit(False), "item_code"),
    ]
    master_keys_df = union_all(
        df.toDF("kind", "loosely", "spelling") for df in key_dfs
    ).distinct()
    join_keys = {
        "kind": "reference",
        "loosely": use_normalized_key,
        "spelling": lookup_key,
    }
    return lookup(reference_counts_df, master_keys_df, join_keys, "left_anti")


def _extract_references(
    versions_df: DataFrame, source: str, customer_col: str
) -> DataFrame:
    """Return one row per current document and distinct customer or item reference."""
    item_codes = coalesce(array_distinct("items.item_code"), array())
    references_df = versions_df.withColumn(
        "values", concat(array(customer_col), item_codes)
    )
    exploded_df = latest_per_key(references_df, ["name"], "creationdate").select(
        posexplode("values").alias("place", "value")
    )
    return exploded_df.filter("value IS NOT NULL").select(
        lit(source).alias("source"),
        when(col("place") == 0, "customer").otherwise("item").alias("reference"),
        "value",
    )


def _report_outcome(result: quality.DataTestResult, strict: bool = False) -> DataFrame:
    for model, column in result.missing_columns:
        log.warning(
            "A test is declared for %s.%s, but there is no such column", model, column
        )
    if strict and not result.passed():
        raise quality.DataTestError(
            "The extracts fail their tests; run without strict to see how"
        )
    return result.rows


def warehouse_not_null_tests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the rows that would fail each not-null test.

    With ``strict``, any failure raises an error. Use ``run_source_not_null_tests`` to run custom
    tests or get the overall pass/fail result without raising.
    """
    return _report_outcome(run_source_not_null_tests(spark, data_dir), strict)


def warehouse_unique_tests(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """List duplicate IDs and keys.

    With ``strict``, any duplicate raises an error. Use ``run_source_unique_tests`` to run custom
    tests or get the overall pass/fail result without raising.
    """
    duplicates_df = _report_outcome(run_source_unique_tests(spark, data_dir), strict)
    return duplicates_df.selectExpr("column_name AS test", "value", "occurrences")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers and items that are referenced by documents but have no master record."""
    extract_names = (
        "sales_orders",
        "sales_invoices",
        "quotations",
        "customer_masters",
        "item_masters",
    )
    return find_orphans(
        *[read_extract(spark, data_dir, name) for name in extract_names]
    )


def order_column_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile the raw order lines, returning each column's null count and value range.

    The stored report also includes each column's data type and the total column count.
    """
    lines_df = documents.order_lines(read_extract(spark, data_dir, "sales_orders"))
    raw_df = lines_df.withColumnsRenamed(
        {new: old for old, new in documents.ORDER_COLUMN_RENAMES.items()}
    )
    report_table = Lake.at(spark, out_dir).table("reports/order_column_profile")
    profile_df = report_table.overwrite(
        profile_columns(raw_df.select(*_PROFILED_ORDER_COLUMNS))
    )
    return profile_df.select(
        "column_name",
        "row_count",
        "null_count",
        "min_text",
        "max_text",
        "min_number",
        "max_number",
    )
