"""Plain Parquet and CSV exports for downstream tools."""

import logging
import posixpath
import uuid
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from saleslake.session import run_concurrently
from saleslake.sources.files import FileSystem
from saleslake.sources.tables import PARQUET_OPTIONS

log = logging.getLogger(__name__)

# RFC 4180: write a header row and escape embedded quotes by doubling them.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_dir: str
) -> None:
    """Export each table as Parquet to ``out_dir/<name>``."""
    run_concurrently(
        spark, lambda name: export_parquet(tables[name], f"{out_dir}/{name}"), tables
    )


def export_parquet(df: DataFrame, path: str) -> None:
    """Write a directory of Parquet files, replacing any previous export."""
    _export_safely(df.sparkSession, path, df.write.options(**PARQUET_OPTIONS).parquet)


def export_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, replacing any previous export.

    Sort order is preserved when the files are read in filename order.
    """
    _export_safely(df.sparkSession, path, df.write.options(**CSV_OPTIONS).csv)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``export_csv``. Empty strings are read as null."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True).schema(schema).csv(path)


def _export_safely(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write to ``path`` without risking data loss from a failed job or a mistyped path.

    The previous export stays until the new one is complete, then moves to the sibling ``_replaced``
    directory. Raises ``FileExistsError`` if ``path`` holds data without a ``_SUCCESS`` marker.
    """
    log.info("Exporting to %s", path)
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        write_fn(path)
        return
    has_content = fs.is_file(path) or fs.matches(f"{path}/[^_]*")
    if has_content and not fs.exists(f"{path}/_SUCCESS"):
        raise FileExistsError(f"{path} exists and is not an earlier export")
    parent, name = posixpath.split(fs.qualified(path))
    export_id = f"{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    write_fn(f"{parent}/_incoming/{export_id}")
    fs.move(path, f"{parent}/_replaced/{export_id}")
    fs.move(f"{parent}/_incoming/{export_id}", path)
