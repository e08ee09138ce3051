"""Read, parse and deduplicate document fetch attempts.

A fetch is usable if its body is one well-formed JSON object with at least one field. If a document
has several usable fetches in one run, the latest is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, max_by, when

from saleslake.functions.strict_json import content_hash, parse_object
from saleslake.operators.columns import with_column_evaluated_once
from saleslake.sources.extracts import read_extract

# A batch is all fetches of one document type in one run.
BATCH_KEYS = ["doctype", "creationdate"]


def read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source documents extract, which has one row per fetch attempt."""
    return read_extract(spark, data_dir, "source_documents")


def parse_body() -> Column:
    """Parse ``body`` as a JSON object, returning null for an unusable fetch."""
    return parse_object(col("body"))


def with_content_hash(fetches: DataFrame) -> DataFrame:
    """Add ``md5``, which is equal for equal JSON values and null for an unusable fetch."""
    return with_column_evaluated_once(fetches, "md5", content_hash(parse_body()))


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Return one row per batch and name, with the latest usable fetch and ``failed_fetches``.

    ``body``, ``md5`` and ``batchid`` are null if no fetch was usable. Bodies are shuffled only if
    the caller uses them.
    """
    is_unusable = col("md5").isNull()
    usable_fetch_id = when(~is_unusable, col("fetch_id"))
    return (
        with_content_hash(fetches)
        .groupBy(*BATCH_KEYS, "name")
        .agg(
            *[
                max_by(name, usable_fetch_id).alias(name)
                for name in ("body", "md5", "batchid")
            ],
            count_if(is_unusable).alias("failed_fetches"),
        )
    )
