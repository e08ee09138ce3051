"""Full-table exports for downstream tools."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, xxhash64

from saleslake.functions.numbers import money_total, total
from saleslake.operators.columns import union_all
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse.build import build_warehouse
from saleslake.session import run_concurrently
from saleslake.sources.exports import export_tables
from saleslake.sources.extracts import read_with_inferred_schema
from saleslake.sources.files import FileSystem
from saleslake.sources.tables import Lake

DEFAULT_EXPORT_TABLES = (
    "sales_orders",
    "sales_invoices",
    "quotations",
    "customer_masters",
    "item_masters",
)

# Surrogate key and sales amount columns of the star schema tables.
STAR_KEY_COLUMNS = {
    "dim_customer": "customer_key",
    "dim_item": "item_key",
    "dim_company": "company_key",
    "dim_date": "date_key",
    "fact_sales_order": "fact_sales_key",
    "fact_quotation": "fact_quotation_item_key",
    "fact_sales_invoice": "sales_invoice_key",
}
_STAR_AMOUNT_COLUMNS = {
    "fact_sales_order": "amount",
    "fact_sales_invoice": "item_amount",
}


def export_layer(
    lake: Lake, layer: str, tables: Sequence[str], export_dir: str
) -> DataFrame:
    """Export stored tables to ``export_dir/<table>``, then verify and summarize each export.

    Tables outside the star schema use their first column as the key in the summary.
    """
    spark = lake.spark
    source_dfs = {name: lake.table(f"{layer}/{name}").read() for name in tables}
    export_tables(spark, source_dfs, export_dir)

    def verify_export(name: str) -> DataFrame:
        exported_df = spark.read.parquet(f"{export_dir}/{name}")
        if exported_df.dtypes != source_dfs[name].dtypes or _compute_checksum(
            exported_df
        ) != _compute_checksum(source_dfs[name]):
            raise OSError(
                f"The copy in {export_dir}/{name} differs from the stored table"
            )
        return _compute_key_stats(name, exported_df)

    return union_all(run_concurrently(spark, verify_export, tables))


def _compute_checksum(df: DataFrame) -> tuple:
    return df.agg(count("*"), F.sum(xxhash64("*").cast("decimal(28)"))).first()


def _compute_key_stats(name: str, df: DataFrame) -> DataFrame:
    """Compute the row count, distinct key count, key range and total amount.

    Groups by key first, because a distinct count combined with a string min/max forces a sort.
    """
    key_col = df[STAR_KEY_COLUMNS.get(name, 0)].cast("string")
    amount_col = _STAR_AMOUNT_COLUMNS.get(name)
    null_amount = lit(None).cast("double")
    key_totals = df.groupBy(key_col.alias("key")).agg(
        count("*").alias("n_rows"), F.sum(amount_col or null_amount).alias("amount")
    )
    return key_totals.agg(
        lit(name).alias("table_name"),
        total("n_rows").alias("row_count"),
        count("key").alias("distinct_keys"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
        (money_total("amount") if amount_col else null_amount).alias("total_amount"),
    )


def summarize_export(name: str, df: DataFrame) -> DataFrame:
    """Compute metrics to reconcile an export with its source. The first column is the ID."""
    run_ts = col("creationdate") if "creationdate" in df.columns else lit(None)
    run_ts = run_ts.try_cast("timestamp_ntz")
    return df.agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        count_distinct(df[0]).alias("distinct_ids"),
        F.min(run_ts).alias("first_run"),
        F.max(run_ts).alias("last_run"),
    )


def warehouse_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tables: Sequence[str] = DEFAULT_EXPORT_TABLES,
) -> DataFrame:
    """Export tables as Parquet to ``<out_dir>/exports/<table>`` and return a summary of each."""
    export_dir = Lake.at(spark, out_dir).path("exports")
    export_tables(
        spark,
        {name: read_with_inferred_schema(spark, data_dir, name) for name in tables},
        export_dir,
    )
    return union_all(
        summarize_export(name, spark.read.parquet(f"{export_dir}/{name}"))
        for name in tables
    )


def star_schema_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    layer: str = "core",
    tables: Sequence[str] = tuple(STAR_KEY_COLUMNS),
    today: date = REPORT_DATE,
) -> DataFrame:
    """Export warehouse tables as plain Parquet to ``<out_dir>/exports/<table>``, and verify them.

    If ``data_dir`` is a lake, its tables are exported as is. If it holds extracts, the warehouse is
    first built in ``out_dir``. Returns each export's row count, key statistics and total amount.
    """
    source = Lake.at(spark, data_dir)
    target = Lake.at(spark, out_dir)
    if not FileSystem(spark, source.root).exists(source.path(layer)):
        build_warehouse(data_dir, target, today)
        source = target
    return export_layer(source, layer, tables, target.path("exports"))
