"""Streaming ingestion of fetched documents into the Bronze and Silver layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, isnull, md5, when
from pyspark.sql.streaming import StreamingQuery

from saleslake.functions.strict_json import stringify_leaves
from saleslake.operators.incremental import append_new
from saleslake.operators.versions import first_per_key
from saleslake.plans.ingest.fetches import parse_body, with_content_hash
from saleslake.plans.ingest.silver import flatten_invoice_lines
from saleslake.session import JSON_SETTINGS, set_defaults
from saleslake.sources.extracts import stream_extract
from saleslake.sources.schemas import DOCUMENT_SCHEMAS, SALES_INVOICE
from saleslake.sources.tables import Lake
from saleslake.streaming.batches import shared, start_foreach_batch

DOCUMENT_VERSIONS = "bronze/document_versions"
INVOICE_LINES = "silver/fetched_invoice_lines"
QUARANTINED_INVOICES = "quarantine/invoice_fetches"

_VERSION_KEY = ["name", "doctype", "md5"]


def deduplicate_versions(fetches: DataFrame) -> DataFrame:
    """Return the first valid fetch per document and content hash, with the hash as ``md5``.

    Most fetches are exact duplicates, so these are dropped before the expensive parsing step.
    """
    hashed_df = fetches.withColumn("text_hash", md5("body"))
    deduplicated_df = first_per_key(
        hashed_df, ["doctype", "name", "text_hash"], "fetch_id"
    ).drop("text_hash")
    valid_df = with_content_hash(deduplicated_df).filter("md5 IS NOT NULL")
    return first_per_key(valid_df, _VERSION_KEY, "fetch_id")


def start_bronze_ingest(
    fetches: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends previously unseen document versions to Bronze."""
    set_defaults(lake.spark, JSON_SETTINGS)
    table = lake.table(DOCUMENT_VERSIONS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with shared(deduplicate_versions(batch_df)) as versions:
            append_new(table, versions, _VERSION_KEY)

    return start_foreach_batch(
        fetches, process_batch, lake.path("checkpoints/bronze"), every
    )


def start_invoice_ingest(
    fetches: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start a query that appends lines of valid invoice fetches to Silver and quarantines the rest.

    Writes to both tables are idempotent on ``fetch_id``, so no data is lost or duplicated even if
    the stream restarts without its checkpoint.
    """
    set_defaults(lake.spark, JSON_SETTINGS)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with shared(_parse_invoices(batch_df)) as parsed_df:
            invalid_df = parsed_df.filter("invoice IS NULL").drop("invoice")
            for table_name, df in (
                (INVOICE_LINES, _extract_invoice_lines(parsed_df)),
                (QUARANTINED_INVOICES, invalid_df),
            ):
                append_new(lake.table(table_name), df, ["fetch_id"])

    invoices = fetches.filter(col("doctype") == SALES_INVOICE)
    return start_foreach_batch(
        invoices, process_batch, lake.path("checkpoints/invoices"), every
    )


def _parse_invoices(fetches: DataFrame) -> DataFrame:
    """Add the parsed ``invoice`` column, keeping the raw ``body`` only where parsing fails."""
    parsed_df = fetches.withColumn(
        "invoice", stringify_leaves(parse_body(), DOCUMENT_SCHEMAS[SALES_INVOICE])
    )
    return parsed_df.withColumn("body", when(isnull("invoice"), col("body")))


def _extract_invoice_lines(parsed_df: DataFrame) -> DataFrame:
    pages = parsed_df.filter("invoice IS NOT NULL").select(
        "fetch_id", "batchid", "creationdate", array("invoice").alias("documents")
    )
    return flatten_invoice_lines(pages).drop("payments", "sales_team")


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all available fetches, storing each distinct document version in Bronze once.

    Returns the number of versions in Bronze for each document.
    """
    lake = Lake.at(spark, out_dir)
    fetches = stream_extract(spark, data_dir, "source_documents", files_per_batch)
    start_bronze_ingest(fetches, lake).awaitTermination()
    bronze_df = lake.table(DOCUMENT_VERSIONS).read()
    return bronze_df.groupBy("doctype", "name").agg(count("*").alias("versions"))


def stream_silver_invoices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest all available invoice fetches, flattening each into lines or quarantining it.

    Returns the main columns of all lines stored so far.
    """
    lake = Lake.at(spark, out_dir)
    fetches = stream_extract(spark, data_dir, "source_documents", files_per_batch)
    start_invoice_ingest(fetches, lake).awaitTermination()
    silver_df = lake.table(INVOICE_LINES).read()
    return silver_df.select(
        "fetch_id",
        "line_no",
        "sales_invoice_id",
        "customer",
        "posting_date",
        "outstanding_amount",
        "item_code",
        "item_qty",
        "item_amount",
    )
