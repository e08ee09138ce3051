"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

# Composite key that identifies and orders documents. Rows with the same id and text share a key.
ROW_KEY = ["row_id", "text_hash"]

_MAX_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def keyed(docs: DataFrame) -> DataFrame:
    """Project documents to the ``ROW_KEY`` columns, a non-null ``text`` and a ``doc`` struct.

    The struct holds the original columns to avoid name collisions with an operator's columns. The
    key depends only on the row, so it is stable across task retries. Null ids sort last.
    """
    metadata = struct("*").withField("text", when(col("text").isNotNull(), lit("")))
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID_SENTINEL)).alias("row_id"),
        xxhash64("text").alias("text_hash"),
        text_or_empty(),
        metadata.alias("doc"),
    )


def restore_original_columns(keyed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the original columns of ``keyed`` rows, replacing non-null text with ``text``."""
    doc = col("doc").withField("text", when(col("doc.text").isNotNull(), text))
    return keyed_df.select(inline(array(doc)))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty tokens on ASCII whitespace (space, tab, LF, VT, FF and CR)."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
