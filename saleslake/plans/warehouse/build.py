"""Build the warehouse (history, staging, dimensions and facts) and run its data tests."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from saleslake.operators.columns import union_all
from saleslake.operators.incremental import rebuild_if_stale
from saleslake.operators.lookup import lookup
from saleslake.operators.quality import DataTestError
from saleslake.plans import documents
from saleslake.plans.periods import CUT_OFFS, REPORT_DATE
from saleslake.plans.warehouse import dimensions, facts, snapshots, staging
from saleslake.plans.warehouse.checks import run_data_tests
from saleslake.session import run_concurrently
from saleslake.sources.extracts import read_extract
from saleslake.sources.tables import Lake, Table

log = logging.getLogger(__name__)

TEST_REPORT_TABLE = "reports/data_tests"


def build_warehouse(
    data_dir: str, lake: Lake, today: date, strict: bool = False
) -> dict[str, DataFrame]:
    """Refresh every table from the extracts and return the stored models by name.

    Tables within a layer are written concurrently from the previous layer's stored output. History
    and the date dimension are updated incrementally and all other tables are overwritten, so a
    build is idempotent and can be restarted at any point.
    """

    def read_source(name: str) -> DataFrame:
        return read_extract(lake.spark, data_dir, name)

    _take_snapshots(data_dir, lake)
    current_dfs = {
        "stg_customer": documents.current_customers(read_source("customer_masters")),
        "stg_item": documents.current_items(read_source("item_masters")),
        "stg_sales_order": documents.order_lines(read_source("sales_orders")),
        "stg_sales_invoice": documents.invoice_lines(read_source("sales_invoices")),
        "stg_quotation": documents.quotation_lines(read_source("quotations")),
    }
    cleaned_dfs = {
        name: staging.MODELS[name].clean(df) for name, df in current_dfs.items()
    }
    staging_tables = overwrite_staging(lake, cleaned_dfs)
    models = staging_tables | build_star_schema(staging_tables, lake, today)
    report_data_tests(models, lake, strict)
    return {name: table.read() for name, table in models.items()}


def get_full_staging_table(lake: Lake, name: str) -> Table:
    """Return the full-refresh staging table, which is separate from the incremental one."""
    return lake.table(f"staging_full/{name}")


def overwrite_staging(
    lake: Lake, cleaned_dfs: Mapping[str, DataFrame]
) -> dict[str, Table]:
    """Overwrite the full-refresh staging tables with cleaned DataFrames, keyed by model name."""
    tables = {name: get_full_staging_table(lake, name) for name in cleaned_dfs}
    run_concurrently(
        lake.spark, lambda name: tables[name].overwrite(cleaned_dfs[name]), tables
    )
    return tables


def build_star_schema(
    staging_tables: Mapping[str, Table],
    lake: Lake,
    today: date,
    keeps_versions: bool = False,
) -> dict[str, Table]:
    """Rebuild the dimensions, then the facts, whose inputs changed. ``dim_date`` is append-only.

    Set ``keeps_versions`` if staging retains multiple versions of an invoice, so that the invoice
    fact uses only the latest.
    """
    stg_orders = staging_tables["stg_sales_order"]
    dimension_specs = {
        "dim_customer": (staging_tables["stg_customer"], dimensions.customer_dimension),
        "dim_item": (staging_tables["stg_item"], dimensions.item_dimension),
        "dim_company": (stg_orders, dimensions.company_dimension),
    }

    def refresh_dimension(name: str) -> Table:
        table = lake.table(f"core/{name}")
        if name == "dim_date":
            return dimensions.append_missing_dates(table, stg_orders.read(), today)
        source, build_dimension = dimension_specs[name]
        return rebuild_if_stale(table, [source], build_dimension)

    dimension_names = [*dimension_specs, "dim_date"]
    dimension_tables = dict(
        zip(
            dimension_names,
            run_concurrently(lake.spark, refresh_dimension, dimension_names),
            strict=True,
        )
    )
    dim_customer, dim_item, dim_company, dim_date = dimension_tables.values()

    def build_invoice_fact(lines_df: DataFrame, *dimension_dfs: DataFrame) -> DataFrame:
        return facts.build_invoice_fact(
            _get_latest_invoices(lines_df) if keeps_versions else lines_df,
            *dimension_dfs,
        )

    fact_specs = {
        "fact_sales_order": ([stg_orders, dim_customer, dim_item], facts.order_fact),
        "fact_sales_invoice": (
            [staging_tables["stg_sales_invoice"], dim_customer, dim_company],
            build_invoice_fact,
        ),
        "fact_quotation": (
            [
                staging_tables["stg_quotation"],
                dim_customer,
                dim_item,
                dim_company,
                dim_date,
            ],
            facts.quotation_fact,
        ),
    }
    fact_tables = run_concurrently(
        lake.spark,
        lambda name: rebuild_if_stale(
            facts.get_fact_table(lake, name), *fact_specs[name]
        ),
        fact_specs,
    )
    return dimension_tables | dict(zip(fact_specs, fact_tables, strict=True))


def report_data_tests(
    models: Mapping[str, Table], lake: Lake, strict: bool = False
) -> None:
    """Write all data test results to ``TEST_REPORT_TABLE`` and log any failures.

    With ``strict``, failures also raise ``DataTestError`` so that a scheduler can detect them.
    The tables are not rolled back.
    """

    def run_tests(*model_dfs: DataFrame) -> DataFrame:
        return run_data_tests(dict(zip(models, model_dfs, strict=True)))

    report_df = rebuild_if_stale(
        lake.table(TEST_REPORT_TABLE), list(models.values()), run_tests
    ).read()
    failed_tests = (
        report_df.filter("NOT passed")
        .select("test", "model", "column_name", "failures")
        .collect()
    )
    for test in failed_tests:
        log.warning("The %s test of %s.%s has %s failures", *test)
    if failed_tests and strict:
        raise DataTestError(
            f"{len(failed_tests)} data tests failed; see {lake.path(TEST_REPORT_TABLE)}"
        )


def _take_snapshots(data_dir: str, lake: Lake) -> None:
    snapshots.update_all_snapshots(
        lake,
        snapshots.Listings.of_items(lake.spark, data_dir),
        snapshots.Listings.of_customers(lake.spark, data_dir),
        documents.current_orders(read_extract(lake.spark, data_dir, "sales_orders")),
    )


def _get_latest_invoices(lines_df: DataFrame) -> DataFrame:
    latest_df = lines_df.groupBy("sales_invoice_id").agg(
        F.max("creation_ts").alias("creation_ts")
    )
    return lookup(
        lines_df,
        latest_df,
        {column: column for column in latest_df.columns},
        "left_semi",
    )


def _summarize_models(models: Mapping[str, DataFrame]) -> DataFrame:
    def summarize_model(name: str) -> DataFrame:
        is_fact = name.startswith("fact_")
        unmatched_count = count_if(isnull("customer_key")) if is_fact else lit(None)
        return models[name].agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            unmatched_count.cast("bigint").alias("without_customer"),
        )

    return union_all(
        summarize_model(name) for name in models if not name.startswith("stg_")
    )


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = REPORT_DATE,
    strict: bool = False,
) -> DataFrame:
    """Build the whole warehouse from the extracts.

    Returns the row count of each dimension and fact table, and the number of fact rows with no
    matching customer. With ``strict``, failed data tests raise an error.
    """
    return _summarize_models(
        build_warehouse(data_dir, Lake.at(spark, out_dir), today, strict)
    )


def warehouse_incremental_build(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
    today: date = REPORT_DATE,
    strict: bool = False,
    look_back_days: int = 0,
) -> DataFrame:
    """Like ``warehouse_build``, but load staging incrementally by high-water mark.

    This is cheaper than a full refresh, but misses late-arriving rows behind the high-water mark.
    Staging retains every loaded version of an invoice; the fact table uses the latest.
    """
    lake = Lake.at(spark, out_dir)
    _take_snapshots(data_dir, lake)

    def load_staging_table(name: str) -> None:
        options = (
            {"look_back_days": look_back_days} if name == "stg_sales_order" else {}
        )
        staging.replay_loads(lake, data_dir, name, cut_offs, **options)

    run_concurrently(spark, load_staging_table, staging.LOADS)
    staging_tables = {
        name: staging.get_staging_table(lake, name) for name in staging.LOADS
    }
    star_tables = build_star_schema(staging_tables, lake, today, keeps_versions=True)
    report_data_tests(staging_tables | star_tables, lake, strict)
    return _summarize_models(
        {name: table.read() for name, table in star_tables.items()}
    )


def warehouse_data_tests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Build the warehouse and return the result of every data test on its stored tables."""
    lake = Lake.at(spark, out_dir)
    build_warehouse(data_dir, lake, today)
    return lake.table(TEST_REPORT_TABLE).read()
