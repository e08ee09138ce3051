"""Nightly jobs that load fetched documents into Bronze, Silver and the warehouse.

Each layer reads only the previous layer's stored output, and tables with unchanged inputs are not
rewritten. A job interrupted at any point can safely be rerun.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from saleslake.operators.columns import union_all
from saleslake.operators.incremental import high_water_mark, rebuild_if_stale
from saleslake.plans.dashboards import refresh_dashboards
from saleslake.plans.ingest import bronze, silver
from saleslake.plans.ingest.fetches import read_fetches
from saleslake.plans.marts.selection import Selection
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse import build, from_silver, snapshots, staging
from saleslake.plans.warehouse.from_silver import DOCTYPES
from saleslake.session import run_concurrently
from saleslake.sources.tables import Lake, Table

NIGHTLY_LOADS_TABLE = "reports/nightly_loads"

_LOAD_REPORT_SCHEMA = """
    creationdate timestamp_ntz, table_name string, rows_loaded bigint, row_count bigint,
    high_water_mark timestamp_ntz
"""


def refresh_lake(
    fetches_df: DataFrame, lake: Lake, today: date, strict: bool = False
) -> dict[str, DataFrame]:
    """Refresh the warehouse from each document type's latest batch and return its models by name.

    Changed document types are fully restaged to capture updates to old documents and deletions.
    """
    bronze.ingest_runs(fetches_df, lake)
    _update_silver_and_history(lake)

    def refresh_staging_table(name: str) -> Table:
        source = silver.get_silver_table(lake, DOCTYPES[name])
        target = build.get_full_staging_table(lake, name)
        return rebuild_if_stale(target, [source], partial(from_silver.staged, name))

    staging_tables = dict(
        zip(
            DOCTYPES,
            run_concurrently(lake.spark, refresh_staging_table, DOCTYPES),
            strict=True,
        )
    )
    models = staging_tables | build.build_star_schema(staging_tables, lake, today)
    build.report_data_tests(models, lake, strict)
    return {name: table.read() for name, table in models.items()}


def load_run_incrementally(
    fetches_df: DataFrame, lake: Lake, run: datetime, strict: bool = False
) -> None:
    """Process one run through all layers, loading staging incrementally by high-water mark.

    This is cheaper than ``refresh_lake``, but misses late-arriving rows and updates behind the
    high-water mark. Load metrics are appended to ``NIGHTLY_LOADS_TABLE``; runs already recorded
    there are skipped.
    """
    report_table = _get_load_report_table(lake)
    run_ts = run.isoformat(" ")
    if run_ts in report_table.progress():
        return
    bronze.ingest_run(fetches_df, lake, run)
    _update_silver_and_history(lake, until=max([run_ts, *report_table.progress()]))

    def load_staging_table(name: str) -> Table:
        source = silver.get_silver_table(lake, DOCTYPES[name])
        target = staging.get_staging_table(lake, name)
        progress = {"night": run_ts, "silver_version": source.version()}
        if target.progress().get("silver_version") != progress["silver_version"]:
            staged_df = from_silver.staged(name, source.read())
            staging.MODELS[name].load(
                target, staged_df, staging.MODELS[name].mark_of(target), progress
            )
        return target

    staging_tables = dict(
        zip(
            DOCTYPES,
            run_concurrently(lake.spark, load_staging_table, DOCTYPES),
            strict=True,
        )
    )
    star_tables = build.build_star_schema(
        staging_tables, lake, run.date(), keeps_versions=True
    )
    build.report_data_tests(staging_tables | star_tables, lake, strict)
    report_table.append(
        _build_load_report(
            run_ts, staging_tables, star_tables["dim_date"], report_table
        ),
        {run_ts: "loaded"},
    )


def _get_load_report_table(lake: Lake) -> Table:
    report_table = lake.table(NIGHTLY_LOADS_TABLE)
    report_table.create(StructType.fromDDL(_LOAD_REPORT_SCHEMA))
    return report_table


def _update_silver_and_history(lake: Lake, until: str | None = None) -> None:
    stored_runs = bronze.get_stored_runs(lake, until)
    silver.refresh_stale_tables(bronze.bronze_table(lake), stored_runs, lake)
    from_silver.take_snapshots(lake, stored_runs)


def _build_load_report(
    run_ts: str,
    staging_tables: Mapping[str, Table],
    dim_date: Table,
    report_table: Table,
) -> DataFrame:
    def build_report_row(
        name: str, table: Table, rows_loaded: Column | int, watermark: str | None
    ) -> DataFrame:
        return table.read().agg(
            lit(run_ts).cast("timestamp_ntz").alias("creationdate"),
            lit(name).alias("table_name"),
            lit(rows_loaded).cast("bigint").alias("rows_loaded"),
            count("*").alias("row_count"),
            lit(watermark).cast("timestamp_ntz").alias("high_water_mark"),
        )

    def build_staging_report_row(name: str) -> DataFrame:
        progress = staging_tables[name].progress()
        rows_loaded = (
            progress[staging.ROWS_LOADED] if progress["night"] == run_ts else 0
        )
        watermark = high_water_mark(staging_tables[name], staging.MODELS[name].mark)
        return build_report_row(name, staging_tables[name], rows_loaded, watermark)

    previous_loads_df = report_table.read().filter("table_name = 'dim_date'")
    previous_date_count = previous_loads_df.agg(F.max("row_count")).first()[0] or 0
    date_report_df = build_report_row(
        "dim_date", dim_date, count("*") - previous_date_count, None
    )
    return union_all([*map(build_staging_report_row, staging_tables), date_report_df])


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = REPORT_DATE,
    strict: bool = False,
    dashboards: bool = False,
) -> DataFrame:
    """Refresh Bronze, Silver and the warehouse from the fetched documents.

    Returns the refreshed order fact lines with their open quantity and amount. With ``strict``,
    failed data tests raise an error. With ``dashboards``, the dashboards are also refreshed from
    the new fact tables.
    """
    lake = Lake.at(spark, out_dir)
    models = refresh_lake(read_fetches(spark, data_dir), lake, today, strict)
    if dashboards:
        fact_dfs = [
            models[f"fact_{name}"]
            for name in ("sales_order", "sales_invoice", "quotation")
        ]
        refresh_dashboards(*fact_dfs, lake, Selection(today=today))
    return models["fact_sales_order"].select(
        "sales_order_id",
        "line_no",
        "order_date",
        "customer_id",
        "item_code",
        "item_name",
        "open_qty",
        "open_amount",
    )


def nightly_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: datetime | None = None,
    strict: bool = False,
) -> DataFrame:
    """Process one run, or all runs in order, loading staging incrementally.

    Returns the rows loaded, resulting row count and high-water mark for each run and table.
    """
    fetches_df = read_fetches(spark, data_dir)
    lake = Lake.at(spark, out_dir)
    for run_ts in (
        [run]
        if run
        else map(datetime.fromisoformat, snapshots.get_run_timestamps(fetches_df))
    ):
        load_run_incrementally(fetches_df, lake, run_ts, strict)
    return _get_load_report_table(lake).read()
