"""Audits of ERP source data: completeness, change detection, field profiling and listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    inline,
    last,
    lead,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import StructType

from saleslake.functions.parsing import parse_as
from saleslake.functions.strict_json import stringify_leaves, members, type_name
from saleslake.operators.columns import with_column_evaluated_once
from saleslake.operators.lookup import lookup
from saleslake.operators.versions import latest_per_key, filter_latest_run
from saleslake.plans.ingest.fetches import (
    BATCH_KEYS,
    deduplicate_fetches,
    parse_body,
    read_fetches,
)
from saleslake.session import JSON_SETTINGS, set_defaults
from saleslake.sources.schemas import DOCUMENT_SCHEMAS, SALES_ORDER
from saleslake.sources.scratch import materialize

JSON_TYPES = ("string", "number", "boolean", "list", "object", "null")
ORDER_LISTING_FIELDS = (
    "customer",
    "status",
    "transaction_date",
    "delivery_date",
    "grand_total",
)


def count_documents(fetches: DataFrame) -> DataFrame:
    """Count fetch attempts and listed, loaded and missing documents per batch."""
    set_defaults(fetches.sparkSession, JSON_SETTINGS)
    flagged = with_column_evaluated_once(fetches, "usable", parse_body().isNotNull())
    per_document = flagged.groupBy(*BATCH_KEYS, "name").agg(
        count("*").alias("attempts"), bool_or("usable").alias("arrived")
    )
    return per_document.groupBy(*BATCH_KEYS).agg(
        F.sum("attempts").alias("attempts"),
        count("*").alias("listed"),
        count_if("arrived").alias("loaded"),
        count_if(~col("arrived")).alias("missing"),
        bool_and("arrived").alias("complete"),
    )


def detect_changes(fetches: DataFrame) -> DataFrame:
    """Return the runs in which each document was 'new', 'changed' or 'removed'.

    A failed fetch is not a change. A document is marked removed in its type's first run after the
    last one that listed it, so a temporary absence is not a removal. Only hashes are shuffled, and
    each window partition has one row per run.
    """
    set_defaults(fetches.sparkSession, JSON_SETTINGS)
    runs = fetches.select(*BATCH_KEYS).distinct()
    next_run = lead("creationdate").over(
        Window.partitionBy("doctype").orderBy("creationdate")
    )

    document_window = Window.partitionBy("doctype", "name").orderBy("creationdate")
    preceding_window = document_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_hash = last("md5", ignorenulls=True).over(preceding_window)
    change_type = when(previous_hash.isNull() & col("md5").isNotNull(), "new").when(
        col("md5") != previous_hash, "changed"
    )
    history = deduplicate_fetches(fetches).withColumns(
        {
            "edit": change_type,
            "is_last": lead("creationdate").over(document_window).isNull(),
        }
    )
    events = array(
        struct("creationdate", col("edit").alias("change")),
        struct(
            when(col("is_last"), col("next_run")).alias("creationdate"),
            lit("removed").alias("change"),
        ),
    )
    joined = lookup(
        history, runs.withColumn("next_run", next_run), {key: key for key in BATCH_KEYS}
    )
    return joined.select("doctype", "name", inline(events)).dropna()


def profile_fields(fetches: DataFrame) -> DataFrame:
    """Count usable fetches per document type and top-level field, by JSON type or absence."""
    set_defaults(fetches.sparkSession, JSON_SETTINGS)
    fields = fetches.select(
        "doctype", posexplode(members(parse_body())).alias("place", "field", "value")
    )
    # Every usable fetch has exactly one field at position 0, so the same pass counts the fetches.
    type_counts = fields.groupBy(
        "doctype", "field", type_name(col("value")).alias("type")
    ).agg(count("*").alias("n"), count_if(col("place") == 0).alias("fetches"))
    type_counts = materialize(type_counts)
    usable_counts = type_counts.groupBy("doctype").agg(F.sum("fetches").alias("usable"))
    return (
        lookup(type_counts, usable_counts, {"doctype": "doctype"})
        .groupBy("doctype", "field")
        .agg(
            *[
                F.sum(when(col("type") == name, col("n")).otherwise(0)).alias(
                    f"{name}s"
                )
                for name in JSON_TYPES
            ],
            (F.max("usable") - F.sum("n")).alias("absent"),
        )
    )


def requested_fields(doctype: str, fields: Sequence[str]) -> StructType:
    """Return the declared schema of the requested fields. Unknown names raise a ``ValueError``."""
    if doctype not in DOCUMENT_SCHEMAS:
        raise ValueError(
            f"Unknown document type {doctype!r}; choose from {list(DOCUMENT_SCHEMAS)}"
        )
    schema = DOCUMENT_SCHEMAS[doctype]
    field_names = [name for name in dict.fromkeys(fields) if name != "name"]
    unknown = [name for name in field_names if name not in schema.names]
    if unknown:
        raise ValueError(
            f"{doctype} has no fields {unknown}; choose from {schema.names}"
        )
    return StructType([schema[name] for name in field_names])


def list_documents(
    fetches: DataFrame, doctype: str, fields: Sequence[str]
) -> DataFrame:
    """Return ``name`` and ``fields`` per document from the type's latest run with a usable fetch.

    Only the latest run is parsed, unless every fetch in it failed.
    """
    schema = requested_fields(doctype, fields)
    set_defaults(fetches.sparkSession, JSON_SETTINGS)
    doctype_fetches = fetches.filter(col("doctype") == doctype)
    is_usable = parse_body().isNotNull()
    latest_run = filter_latest_run(doctype_fetches)
    if latest_run.filter(is_usable).isEmpty():
        latest_run = filter_latest_run(doctype_fetches.filter(is_usable))
    parsed = with_column_evaluated_once(
        latest_run, "fields", stringify_leaves(parse_body(), schema)
    )
    usable = parsed.filter("fields IS NOT NULL").select("name", "fetch_id", "fields")
    return latest_per_key(usable, ["name"], "fetch_id").select(
        "name",
        *[
            parse_as(col("fields")[field.name], field.dataType).alias(field.name)
            for field in schema
        ],
    )


def source_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for each document type and run that every listed document was fetched successfully."""
    return count_documents(read_fetches(spark, data_dir))


def changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new, changed and removed documents in each run."""
    return detect_changes(read_fetches(spark, data_dir))


def source_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types received from the ERP to detect schema drift."""
    return profile_fields(read_fetches(spark, data_dir))


def document_listing(
    spark: SparkSession,
    data_dir: str,
    doctype: str = SALES_ORDER,
    fields: Sequence[str] = ORDER_LISTING_FIELDS,
) -> DataFrame:
    """List all current documents of one type with the given fields, parsed from the raw JSON."""
    requested_fields(doctype, fields)
    return list_documents(read_fetches(spark, data_dir), doctype, fields)
