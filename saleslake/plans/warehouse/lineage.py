"""Document-level lineage from the quotation and invoice facts back to their Bronze pages."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lit

from saleslake.functions.parsing import parse_timestamp
from saleslake.operators.columns import union_all
from saleslake.operators.versions import first_n_per_key
from saleslake.plans.ingest import silver
from saleslake.plans.periods import REPORT_DATE
from saleslake.plans.warehouse import build, facts, from_silver
from saleslake.plans.warehouse.from_silver import DOCTYPES, ID_COLUMNS
from saleslake.sources.schemas import QUOTATION, SALES_INVOICE
from saleslake.sources.tables import Lake

# Document type and document ID column of each traced fact table.
TRACED_FACTS = {
    "fact_quotation": (QUOTATION, "quotation_id"),
    "fact_sales_invoice": (SALES_INVOICE, "sales_invoice_id"),
}


def deduplicate_documents(df: DataFrame, doctype: str) -> DataFrame:
    """Keep the Silver rows of one copy per document, dropping documents with a null ID.

    Duplicates are ranked by latest creation time (quotations only), then latest page, then lowest
    page checksum, then highest line count.
    """
    created_ts = parse_timestamp(col("creation")) if doctype == QUOTATION else lit(0)
    line_no = col("line_no") if "line_no" in df.columns else lit(0)
    copies = (
        df.filter(col(ID_COLUMNS[doctype]).isNotNull())
        .groupBy(ID_COLUMNS[doctype], silver.COPY_NO, "creationdate", "md5")
        .agg(F.max(created_ts).alias("created"), F.max(line_no).alias("n_lines"))
    )
    order_by = [
        desc("created"),
        desc("creationdate"),
        "md5",
        desc("n_lines"),
        silver.COPY_NO,
    ]
    selected_copies = first_n_per_key(copies, [ID_COLUMNS[doctype]], order_by, 1)
    return df.join(selected_copies.select(silver.COPY_NO), silver.COPY_NO, "left_semi")


def trace_lineage(lake: Lake, fact_name: str) -> DataFrame:
    """Return each document's Silver copy and row counts, fact row count and source Bronze page."""
    doctype, id_column = TRACED_FACTS[fact_name]
    silver_df = silver.read_silver(lake, doctype)
    fact_df = facts.get_fact_table(lake, fact_name).read()
    silver_stats = silver_df.groupBy(col(ID_COLUMNS[doctype]).alias("document_id")).agg(
        count_distinct(silver.COPY_NO).alias("copies"), count("*").alias("silver_rows")
    )
    page_aggs = [F.max(name).cast("string").alias(name) for name in silver.PAGE_COLUMNS]
    fact_stats = fact_df.groupBy(col(id_column).alias("document_id")).agg(
        count("*").alias("fact_rows"), *page_aggs
    )
    lineage_df = silver_stats.filter("document_id IS NOT NULL").join(
        fact_stats, "document_id", "left"
    )
    return lineage_df.fillna(0, ["fact_rows"]).select(
        lit(fact_name).alias("table_name"), "*"
    )


def fact_lineage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Build the warehouse from stored Bronze pages and trace quotation and invoice lineage.

    Returns one row per fact table and document, with the number of copies ingested, the Silver and
    fact row counts, and the ``batchid``, ``creationdate`` and ``md5`` of the fact's source page.
    """
    lake = Lake.at(spark, out_dir)
    silver.refresh_all_tables(silver.read_pages(spark, data_dir), lake)
    staged_dfs = {
        name: from_silver.staged(
            name, deduplicate_documents(silver.read_silver(lake, doctype), doctype)
        )
        for name, doctype in DOCTYPES.items()
    }
    build.build_star_schema(build.overwrite_staging(lake, staged_dfs), lake, today)
    return union_all(trace_lineage(lake, name) for name in TRACED_FACTS)
