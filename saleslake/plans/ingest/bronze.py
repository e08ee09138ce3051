"""Bronze layer: raw ERP documents, stored only when a batch's content has changed.

Maintains three tables. ``landing`` holds every run's documents as JSON Lines. ``bronze/batches``
holds the batches that differ from the previous one, with one document per row so that downstream
parsing runs in parallel. ``bronze/ingest_log`` records the action taken for each batch.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    isnull,
    last,
    lit,
    md5,
    regexp_replace,
    when,
)

from saleslake.functions.keys import set_digest
from saleslake.operators.columns import union_all
from saleslake.operators.lookup import lookup
from saleslake.plans.ingest.fetches import BATCH_KEYS, read_fetches, with_content_hash
from saleslake.session import JSON_SETTINGS, run_concurrently, set_defaults
from saleslake.sources.scratch import Intermediates, materialize
from saleslake.sources.tables import Lake, Table

INGEST_LOG = "bronze/ingest_log"


def landing_table(lake: Lake) -> Table:
    """Return the landing table: raw documents as JSON Lines, partitioned by batch."""
    return Table(
        lake.spark, lake.path("landing"), partition_by=BATCH_KEYS, file_format="text"
    )


def bronze_table(lake: Lake) -> Table:
    """Return the Bronze table, which stores batches as single-document pages."""
    return Table(lake.spark, lake.path("bronze/batches"), partition_by=BATCH_KEYS)


def ingest_run(
    fetches: DataFrame, lake: Lake, run: datetime, doctypes: Sequence[str] = ()
) -> DataFrame:
    """Ingest the given document types of the run that started at ``run``. See ``ingest_runs``."""
    run_start = lit(run.isoformat()).cast("timestamp_ntz")
    return ingest_runs(fetches.filter(col("creationdate") == run_start), lake, doctypes)


def ingest_runs(
    fetches: DataFrame, lake: Lake, doctypes: Sequence[str] = ()
) -> DataFrame:
    """Ingest every batch not yet in the ingest log, and return the full log.

    Empty ``doctypes`` selects all types. Runs must be complete, but may arrive out of order: the
    log is the same as if they had arrived chronologically. Each of the three tables tracks its own
    batches, and the log is written last, so reruns are idempotent even after an interrupted job.
    """
    set_defaults(fetches.sparkSession, JSON_SETTINGS)
    log = lake.table(INGEST_LOG)
    pending = fetches.filter(col("doctype").isin(*doctypes)) if doctypes else fetches
    if log.exists():
        new_keys = (
            pending.select(*BATCH_KEYS)
            .distinct()
            .join(log.read(), BATCH_KEYS, "left_anti")
        )
        batches = new_keys.select(
            _batch_label().alias("label"), _run_id().alias("run")
        ).collect()
        if not batches:
            return log.read().drop("batchid")
        runs = [
            lit(run).cast("timestamp_ntz") for run in {batch.run for batch in batches}
        ]
        pending = _filter_by_batches(
            pending.filter(col("creationdate").isin(runs)), batches
        )
    with Intermediates(lake.spark):
        _ingest_batches(pending, lake, log)
    return log.read().drop("batchid")


def get_stored_runs(lake: Lake, until: str | None = None) -> dict[str, list[str]]:
    """Return the runs stored in Bronze up to ``until`` for each document type, oldest first."""
    runs: dict[str, list[str]] = {}
    for doctype, _, run in sorted(
        label.rpartition("/") for label in bronze_table(lake).progress()
    ):
        if until is None or run <= until:
            runs.setdefault(doctype, []).append(run)
    return runs


def _ingest_batches(pending: DataFrame, lake: Lake, log: Table) -> None:
    """Detect changes using only IDs and hashes, then write bodies directly from the input."""
    hashed = materialize(with_content_hash(pending).drop("body"))
    usable = hashed.filter("md5 IS NOT NULL")
    latest_fetch_ids = usable.groupBy(*BATCH_KEYS, "name").agg(
        F.max("fetch_id").alias("last")
    )
    flagged = lookup(
        hashed, latest_fetch_ids, {key: key for key in (*BATCH_KEYS, "name")}
    )
    flagged = materialize(flagged.withColumn("counts", expr("fetch_id <=> last")))
    summaries = _summarize_batches(flagged)
    updated_log = materialize(
        _with_ingest_action(
            summaries.unionByName(log.read()) if log.exists() else summaries
        )
    )
    # Safe to collect: one row per document type and run.
    batches = updated_log.withColumns(
        {"label": _batch_label(), "run": _run_id()}
    ).collect()

    documents = pending.join(
        materialize(flagged.filter("NOT counts")), "fetch_id", "left_anti"
    )
    documents = documents.withColumn("creationdate", _run_id())
    new_labels = {
        label for (label,) in flagged.select(_batch_label()).distinct().collect()
    }
    bronze = bronze_table(lake)
    pages = _to_bronze_pages(documents)
    bronze.create(pages.schema)
    changed = _find_missing_batches(
        bronze, [batch for batch in batches if batch.action == "written"]
    )
    backfills = [
        _backfill_skipped_batch(batch, batches, bronze)
        for batch in changed
        if batch.label not in new_labels
    ]
    non_empty = [batch for batch in batches if batch.action != "empty"]
    writes = [
        (
            landing_table(lake),
            _to_json_lines(documents),
            _find_missing_batches(landing_table(lake), non_empty),
        ),
        (bronze, union_all([pages, *backfills]), changed),
    ]
    run_concurrently(
        lake.spark, lambda write_args: _append_batches(*write_args), writes
    )
    log.overwrite(updated_log)


def _summarize_batches(flagged_fetches: DataFrame) -> DataFrame:
    return flagged_fetches.groupBy(*BATCH_KEYS).agg(
        count_if("counts").alias("documents"),
        count_if(isnull("md5")).alias("failed_fetches"),
        lit(None).cast("string").alias("action"),
        set_digest(when(col("counts"), concat("md5", "name"))).alias("content_hash"),
        F.max("batchid").alias("batchid"),
    )


def _with_ingest_action(batches: DataFrame) -> DataFrame:
    """Set ``action`` by comparing each batch with the previous non-empty batch of its type."""
    doctype_window = Window.partitionBy("doctype").orderBy("creationdate")
    preceding_window = doctype_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_hash = last("content_hash", ignorenulls=True).over(preceding_window)
    action = (
        when(col("documents") == 0, "empty")
        .when(col("content_hash") == previous_hash, "unchanged")
        .otherwise("written")
    )
    return batches.withColumn("action", action)


def _backfill_skipped_batch(
    batch: Row, batches: Sequence[Row], bronze: Table
) -> DataFrame:
    """Rebuild the pages of a batch skipped as unchanged that a late-arriving run now precedes."""
    stored = bronze.progress()
    content_key = (batch.doctype, batch.content_hash)
    matching_batch = next(
        b
        for b in batches
        if b.label in stored and (b.doctype, b.content_hash) == content_key
    )
    batch_metadata = {
        "creationdate": lit(batch.run),
        "batchid": lit(batch.batchid).cast("string"),
    }
    return _filter_by_batches(bronze.read(), [matching_batch]).withColumns(
        batch_metadata
    )


def _to_json_lines(documents: DataFrame) -> DataFrame:
    # In well-formed JSON a raw line break can only be whitespace, so it is safe to replace.
    return documents.select(
        regexp_replace("body", "[\r\n]", " ").alias("value"), *BATCH_KEYS
    )


def _to_bronze_pages(documents: DataFrame) -> DataFrame:
    data = concat(lit("["), "body", lit("]"))
    return documents.select(
        *BATCH_KEYS,
        col("name").alias("listed_name"),
        data.alias("data"),
        md5(data).alias("md5"),
        "batchid",
        lit(True).alias("islatest"),
    )


def _find_missing_batches(table: Table, batches: Sequence[Row]) -> list[Row]:
    stored = table.progress()
    return [batch for batch in batches if batch.label not in stored]


def _append_batches(table: Table, df: DataFrame, batches: Sequence[Row]) -> None:
    if batches:
        table.append(
            _filter_by_batches(df, batches),
            {batch.label: "stored" for batch in batches},
        )


def _filter_by_batches(df: DataFrame, batches: Sequence[Row]) -> DataFrame:
    return df.filter(_batch_label().isin([batch.label for batch in batches]))


def _batch_label() -> Column:
    return concat_ws("/", "doctype", _run_id())


def _run_id() -> Column:
    return col("creationdate").cast("string")


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run: datetime | None = None,
    doctypes: Sequence[str] = (),
) -> DataFrame:
    """Write fetched documents to the landing table and store changed batches in Bronze.

    Ingests one run or all new runs, optionally filtered by document type. Returns the ingest log:
    per type and run, the document count, the failed fetch count, and whether the batch was
    'written', 'unchanged' or 'empty'.
    """
    fetches = read_fetches(spark, data_dir)
    lake = Lake.at(spark, out_dir)
    return (
        ingest_run(fetches, lake, run, doctypes)
        if run
        else ingest_runs(fetches, lake, doctypes)
    )
