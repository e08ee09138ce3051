"""Compaction and vacuuming of incrementally loaded tables, preserving rows and writer progress."""

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, xxhash64

from saleslake.functions.numbers import money_total
from saleslake.operators.columns import union_all
from saleslake.operators.incremental import append_new
from saleslake.plans.periods import MONTHLY_CUT_OFFS, get_incremental_loads
from saleslake.plans.warehouse import maintenance
from saleslake.session import run_concurrently
from saleslake.sources.extracts import read_extract
from saleslake.sources.files import FileSystem
from saleslake.sources.tables import Lake, Table

log = logging.getLogger(__name__)

INVOICE_VERSIONS_TABLE = "invoices/versions"
TARGET_FILE_BYTES = 256 << 20


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite each partition that has multiple small files into files of about the target size."""
    fs = FileSystem(table.spark, table.path)
    partitions_by_file_count = defaultdict(set)
    for partition, directories in table.live_folders().items():
        sizes = [
            size
            for directory in directories
            for size in fs.parquet_files(directory).values()
        ]
        if sum(size < target_file_bytes / 4 for size in sizes) > 1:
            n_files = min(max(sum(sizes) // target_file_bytes, 1), len(sizes) - 1)
            partitions_by_file_count[n_files].add(partition)
    for n_files, partitions in partitions_by_file_count.items():
        df = table.read(partitions)
        bucket = pmod(xxhash64(*df.columns), lit(n_files))
        repartitioned_df = df.repartition(
            n_files * len(partitions), *table.partition_keys(), bucket
        )
        table.replace_partitions(partitions, repartitioned_df)


def vacuum_superseded(table: Table) -> list[str]:
    """Delete superseded directories written by this run, and return those left by earlier runs.

    The library never deletes pre-existing data. The returned directories are safe for the lake's
    owner to delete once the table has no active readers or writers.
    """
    fs = FileSystem(table.spark, table.path)
    return [
        directory
        for directory in table.superseded_folders()
        if not fs.remove_own(directory)
    ]


def compact_and_vacuum(
    lake: Lake, tables: Sequence[str], target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact and vacuum the given Parquet tables. An interruption causes no data loss.

    Returns one row per ``table`` with its data file counts before and after, and the remaining
    ``superseded`` directories.
    """
    fs = FileSystem(lake.spark, lake.root)

    def compact_and_vacuum_table(name: str) -> DataFrame:
        table = lake.table(name)
        files_before = len(fs.parquet_files(table.path)) if table.exists() else 0
        compact(table, target_file_bytes)
        if superseded_dirs := vacuum_superseded(table):
            log.info(
                "Earlier runs left %s superseded folders in %s",
                len(superseded_dirs),
                table.path,
            )
        return lake.spark.range(1).select(
            lit(name).alias("table"),
            lit(files_before).cast("long").alias("files_before"),
            lit(len(fs.parquet_files(table.path))).cast("long").alias("files_after"),
            lit(superseded_dirs).cast("array<string>").alias("superseded"),
        )

    return union_all(run_concurrently(lake.spark, compact_and_vacuum_table, tables))


def lake_compaction(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = (maintenance.ORDER_LINES_TABLE,),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact tables of the lake in the given directory, and list their superseded directories."""
    return compact_and_vacuum(Lake.at(spark, data_dir), tables, target_file_bytes)


def lake_maintenance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_offs: Sequence[date] = MONTHLY_CUT_OFFS,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load order lines and invoice versions month by month, then compact and vacuum both tables.

    Returns each table's row count, document count and total amount, computed over all Parquet
    files remaining in its directory, and its file counts before and after.
    """
    lake = Lake.at(spark, out_dir)
    maintenance.order_upsert(spark, data_dir, lake.root, cut_offs)
    for batch_df in get_incremental_loads(
        read_extract(spark, data_dir, "sales_invoices"), cut_offs
    ):
        append_new(
            lake.table(INVOICE_VERSIONS_TABLE), batch_df, ["name", "creationdate"]
        )
    report_df = compact_and_vacuum(
        lake, [maintenance.ORDER_LINES_TABLE, INVOICE_VERSIONS_TABLE], target_file_bytes
    )

    def compute_table_stats(
        label: str, name: str, id_col: str, amount_col: str
    ) -> DataFrame:
        reader = spark.read.schema(lake.table(name).read().schema)
        return reader.parquet(lake.path(name), recursiveFileLookup=True).agg(
            lit(label).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(id_col).alias("documents"),
            money_total(amount_col).alias("total_amount"),
            *[
                report_df.filter(col("table") == name)
                .select(count_col)
                .scalar()
                .alias(count_col)
                for count_col in ("files_before", "files_after")
            ],
        )

    return compute_table_stats(
        "order_lines", maintenance.ORDER_LINES_TABLE, "sales_order_id", "amount"
    ).union(
        compute_table_stats(
            "invoice_versions", INVOICE_VERSIONS_TABLE, "name", "grand_total"
        )
    )
