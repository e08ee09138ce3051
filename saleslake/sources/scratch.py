"""Scratch directories and intermediate results, in shared storage that survives executor loss."""

import re
import uuid
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from saleslake.sources.files import FileSystem

# These files are read only once or twice, so use light compression that is cheap to write.
_FAST_PARQUET_OPTIONS = {
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# Scratch directories of the innermost active ``Intermediates`` block.
_scoped_dirs: ContextVar[list[str] | None] = ContextVar("block_folders", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may do without it, and then uses its SQL warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return (checkpoint_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/saleslake/{prefix}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create a temporary directory with the same lifetime as a materialized result."""
    return _create_scratch_dir(spark, _scoped_dirs.get())


def materialize(rows: DataFrame, compress: bool = True) -> DataFrame:
    """Write ``rows`` to a scratch directory and read them back.

    This truncates the lineage of a result that is used several times or in a loop. Unlike a cache,
    it survives executor loss, and later joins are planned with its actual size. The files are
    deleted when the enclosing ``Intermediates`` block exits, or otherwise on application exit.
    Disable ``compress`` for rows that are mostly hashes, as they compress poorly.
    """
    return _materialize_to_parquet(rows, compress, _scoped_dirs.get())


class Intermediates:
    """Context manager that, on exit, deletes the results materialized within its scope."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def __enter__(self) -> "Intermediates":
        self._outer_folders = _scoped_dirs.get()
        _scoped_dirs.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _scoped_dirs.set(self._outer_folders)
        for scratch_dir in self._folders:
            FileSystem(self._spark, scratch_dir).remove_own(scratch_dir)

    def keep(self, rows: DataFrame, compress: bool = True) -> DataFrame:
        """Materialize a result in the enclosing scope, so that it outlives this block."""
        return _materialize_to_parquet(rows, compress, self._outer_folders)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of completed queries' shuffle files to reduce peak disk usage.

    Spark detects unused shuffle files only on garbage collection, by default every 30 minutes.
    It also retains a reference to its latest query, so a trivial one is run first.
    """
    spark.range(0, 1, 1, 1).collect()
    spark._jvm.System.gc()


def _create_scratch_dir(spark: SparkSession, cleanup_dirs: list[str] | None) -> str:
    scratch_dir = new_scratch_path(spark, "intermediate")
    FileSystem(spark, scratch_dir).make_folder(scratch_dir, temporary=True)
    if cleanup_dirs is not None:
        cleanup_dirs.append(scratch_dir)
    return scratch_dir


def _materialize_to_parquet(
    rows: DataFrame, compress: bool, cleanup_dirs: list[str] | None
) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = _create_scratch_dir(spark, cleanup_dirs)
    codec = "zstd" if compress else "none"
    rows.write.options(**_FAST_PARQUET_OPTIONS).parquet(
        scratch_dir, "append", compression=codec
    )
    return spark.read.schema(rows.schema).parquet(scratch_dir)
