"""Readers for ERP extracts, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from saleslake.sources.files import FileSystem
from saleslake.sources.schemas import EXTRACT_SCHEMAS
from saleslake.sources.tables import MissingTableError

# Maximum on-disk bytes per core in a micro-batch, so that a large backlog is split into batches.
STREAM_BYTES_PER_CORE = 256 * 1024 * 1024


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        _require_existing_path(spark, data_dir, name)
    )


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table in ``data_dir``, inferring the schema from its files."""
    return spark.read.parquet(_require_existing_path(spark, data_dir, name))


def stream_extract(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an extract as a file stream with its declared schema."""
    # By default Spark ignores a file that is moved in with a modification time over a week old.
    reader = spark.readStream.schema(EXTRACT_SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * STREAM_BYTES_PER_CORE)
    _require_existing_path(spark, data_dir, name)
    # A file stream accepts a directory or a glob pattern, but not the plain path of a single file.
    return reader.parquet(_path(data_dir, f"{{{name}}}"))


def _path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def _require_existing_path(spark: SparkSession, data_dir: str, name: str) -> str:
    path = _path(data_dir, name)
    if not FileSystem(spark, path).exists(path):
        raise MissingTableError(
            f"The input table {name} is missing: {path} does not exist"
        )
    return path
