"""History tables for items, customers and selling companies, which the ERP updates in place."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trim

from saleslake.operators.history import current_versions, merge_scd2_snapshot
from saleslake.operators.incremental import high_water_mark, filter_new_records
from saleslake.plans import documents
from saleslake.plans.periods import CUT_OFFS, get_cumulative_loads
from saleslake.plans.warehouse.staging import (
    CUSTOMER_ATTRIBUTES,
    ITEM_ATTRIBUTES,
    stage_customers,
)
from saleslake.session import run_concurrently
from saleslake.sources.extracts import read_extract
from saleslake.sources.scratch import Intermediates, create_temp_dir
from saleslake.sources.tables import Lake, Table

# Placeholder run timestamp for an empty extract, so that an empty history table is still created.
NO_RUN_SENTINEL = "0001-01-01 00:00:00"


def get_run_timestamps(master_df: DataFrame) -> list[str]:
    """Return an extract's distinct run start timestamps as strings, oldest first."""
    runs = (
        master_df.select("creationdate").distinct().selectExpr("string(creationdate)")
    )
    return sorted(run for (run,) in runs.collect())


@dataclass(frozen=True)
class Listings:
    """Snapshots of one master data type: run timestamps, oldest first, and a per-run reader."""

    runs: Sequence[str]
    records: Callable[[str], DataFrame]

    @classmethod
    def of_items(cls, spark: SparkSession, data_dir: str) -> "Listings":
        master_df = read_extract(spark, data_dir, "item_masters")
        return cls._of_extract(master_df, documents.current_items)

    @classmethod
    def of_customers(cls, spark: SparkSession, data_dir: str) -> "Listings":
        master_df = read_extract(spark, data_dir, "customer_masters")
        return cls._of_extract(master_df, documents.current_customers)

    @classmethod
    def _of_extract(
        cls, master_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> "Listings":
        def read_snapshot(run: str) -> DataFrame:
            run_ts = lit(run).cast("timestamp_ntz")
            return deduplicate(master_df.filter(col("creationdate") == run_ts))

        return cls(get_run_timestamps(master_df), read_snapshot)

    def merge_into(
        self, history: Table, merge: Callable[[Table, DataFrame, str], None]
    ) -> None:
        """Merge all pending runs into the history table, in order.

        A late-arriving run triggers a full replay into a temporary table, which then overwrites the
        history. A late run raises an error if any previously merged run is no longer available.
        """
        merged_runs = set(history.progress()) - {NO_RUN_SENTINEL}
        pending_runs = [run for run in self.runs if run not in merged_runs]
        if (
            pending_runs
            and pending_runs[0] < max(merged_runs, default="")
            and merged_runs <= set(self.runs)
        ):
            with Intermediates(history.spark):
                rebuilt_history = Table(history.spark, create_temp_dir(history.spark))
                self.merge_into(rebuilt_history, merge)
                history.overwrite(rebuilt_history.read(), rebuilt_history.progress())
            return
        for run in pending_runs or ([] if history.exists() else [NO_RUN_SENTINEL]):
            merge(history, self.records(run), run)


def merge_items(history: Table, items: DataFrame, run: str) -> None:
    """Merge a full item snapshot. Versions start at the run timestamp; missing items are closed."""
    snapshot = items.withColumnRenamed("creationdate", "version_from")
    merge_scd2_snapshot(
        history, snapshot, run, "item_code", ITEM_ATTRIBUTES, close_missing=True
    )


def merge_customers(history: Table, customers: DataFrame, run: str) -> None:
    """Merge a customer snapshot. Versions start on the ERP's last modified date; customers
    missing from the snapshot stay open."""
    effective_date = coalesce("modified_date", lit(run).cast("date"))
    snapshot = stage_customers(customers).withColumn("version_from", effective_date)
    merge_scd2_snapshot(history, snapshot, run, "customer_id", CUSTOMER_ATTRIBUTES)


def merge_companies(history: Table, orders: DataFrame, load_no: int) -> None:
    """Append companies seen on an order for the first time. Existing rows are never updated."""
    companies = (
        orders.filter("company IS NOT NULL")
        .groupBy(trim("company").alias("company"))
        .agg(F.min("modified").alias("version_from"), lit(load_no).alias("first_load"))
    )
    history.append(filter_new_records(companies, history, ["company"]))


def update_all_snapshots(
    lake: Lake, items: Listings, customers: Listings, orders: DataFrame
) -> None:
    """Update the item, customer and company history tables concurrently."""
    company_history = lake.table("history/company")
    load_no = int(high_water_mark(company_history, "first_load") or 0) + 1
    steps = [
        lambda: items.merge_into(lake.table("history/item"), merge_items),
        lambda: customers.merge_into(lake.table("history/customer"), merge_customers),
        lambda: merge_companies(company_history, orders, load_no),
    ]
    run_concurrently(lake.spark, lambda step: step(), steps)


def _replay_runs(
    lake: Lake,
    name: str,
    listings: Listings,
    merge: Callable[[Table, DataFrame, str], None],
) -> DataFrame:
    table = lake.table(f"history/{name}")
    listings.merge_into(table, merge)
    history = table.read()
    current_versions(history).createOrReplaceTempView(f"current_{name}_versions")
    return history


def item_history_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each item snapshot into the SCD2 item history, and return all versions.

    Current versions are also registered as the temporary view ``current_item_versions``.
    """
    listings = Listings.of_items(spark, data_dir)
    return _replay_runs(Lake.at(spark, out_dir), "item", listings, merge_items).drop(
        "version_no"
    )


def customer_history_snapshot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each customer snapshot into the SCD2 customer history, and return all versions.

    Current versions are also registered as the temporary view ``current_customer_versions``.
    """
    listings = Listings.of_customers(spark, data_dir)
    return _replay_runs(Lake.at(spark, out_dir), "customer", listings, merge_customers)


def company_history_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = CUT_OFFS,
) -> DataFrame:
    """Record when, and in which load, each selling company was first seen on an order."""
    history = Lake.at(spark, out_dir).table("history/company")
    loads = get_cumulative_loads(
        read_extract(spark, data_dir, "sales_orders"), cut_offs
    )
    for load_no, versions in enumerate(loads, start=1):
        merge_companies(history, documents.current_orders(versions), load_no)
    return history.read()
