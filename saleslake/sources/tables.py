"""Versioned tables made of immutable data folders and a manifest that lists the active ones.

    orders/load=00000001-5c1d7e0b/part=3/part-*.parquet
    orders/_manifests/00000001.json

Each write goes to a new folder and is committed by publishing the next manifest. Readers never see
a partial write, and a failed job leaves the previous version intact. The active folders contain
exactly the current rows, for any Parquet reader. Concurrent writes to a table are not supported.
"""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from saleslake.sources.files import FileSystem
from saleslake.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Partition column of tables that are partitioned by an expression.
PART = "part"

# Columns whose dictionary exceeds this size fall back to plain encoding. With the default of 1 MB,
# building dictionaries for keys and names takes much of the write time and saves little space.
PARQUET_OPTIONS = {"parquet.dictionary.page.size": 16 * 1024}

# Metadata about the input that writers have processed, such as runs or a high-water mark.
Progress = Mapping[str, str | int | None]


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class EmptyLoadError(ValueError):
    """Raised when an empty load would overwrite a non-empty table. The table is left unchanged."""


@dataclass(frozen=True)
class _Manifest:
    schema: dict
    partition_by: list[str]
    split: str | None
    folders: list[str]
    progress: Progress

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def folder_columns(self) -> list[str]:
        return [PART] if self.split else self.partition_by


@dataclass(frozen=True)
class Table:
    """A handle to the table at ``path``, which may not exist yet.

    The table is partitioned by columns or by the integer SQL expression ``split``, fixed on first
    write. Partitions are identified by folder name, such as "part=3", or "" if unpartitioned.

    Each task writes one file per partition it has rows for. ``gather_partitions`` reduces the file
    count by rebalancing on the partition columns before writing, which also splits large partitions.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    split: str | None = None
    file_format: str = "parquet"
    gather_partitions: bool = False

    def split_by(self, expression: str) -> "Table":
        """Return a handle partitioned by ``expression``. Existing tables keep their partitioning."""
        manifest = self._manifest()
        return replace(self, split=manifest.split if manifest else expression)

    def exists(self) -> bool:
        return self._files.exists(self._manifest_path(1))

    def version(self) -> int:
        """Return the number of commits, using binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def progress(self) -> Progress:
        """Return each writer's progress, which is committed atomically with the data."""
        manifest = self._manifest()
        return manifest.progress if manifest else {}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (default: all) with the merged schema."""
        df = self.scan(partitions)
        return df.drop(PART) if self._required_manifest().split else df

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but keep the ``PART`` column, if any, to allow partition pruning."""
        manifest = self._required_manifest()
        schema = (
            manifest.columns.add(PART, "integer")
            if manifest.split
            else manifest.columns
        )
        folders = [
            f"{self.path}/{folder}"
            for folder in _filter_by_partitions(manifest.folders, partitions)
        ]
        if not folders:
            return self._without_rows(schema)
        reader = self.spark.read.format(self.file_format).option("basePath", self.path)
        return (
            reader.schema(schema)
            .load(folders)
            .selectExpr(*[f"`{n}`" for n in schema.names])
        )

    def partition_keys(self) -> list[Column]:
        """Return the table's partitioning expressions."""
        manifest = self._required_manifest()
        return (
            [expr(manifest.split)]
            if manifest.split
            else [*map(col, manifest.partition_by)]
        )

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the partitions ``df`` maps to, or None (all) if the table has no ``split``."""
        partition_expr = self._required_manifest().split
        return partition_expr and {
            f"{PART}={n}" for (n,) in df.selectExpr(partition_expr).distinct().collect()
        }

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.overwrite(self._without_rows(schema))

    def overwrite(
        self, df: DataFrame, progress: Progress | None = None, may_empty: bool = True
    ) -> DataFrame:
        """Overwrite the data, schema and progress metadata, and return the stored rows."""
        base_manifest = self._manifest() or self._first_manifest(df)
        new_folders = self._write(df, base_manifest)
        if base_manifest.folders and not new_folders and not may_empty:
            raise EmptyLoadError(
                f"The load has no rows, so {self.path} was left as it is"
            )
        schema = df.schema.toNullable().jsonValue()
        self._publish(
            replace(
                base_manifest,
                schema=schema,
                folders=new_folders,
                progress=progress or {},
            )
        )
        return self.read()

    def append(self, df: DataFrame, progress: Progress | None = None) -> None:
        """Append rows with schema evolution: ``df`` may omit existing columns or add new ones."""
        self.replace_partitions((), df, progress)

    def replace_partitions(
        self,
        partitions: Collection[str] | None,
        df: DataFrame,
        progress: Progress | None = None,
    ) -> None:
        """Atomically drop the given partitions and append ``df``, which may target any partition.

        The commit is skipped if nothing changes.
        """
        current_manifest = self._manifest()
        base_manifest = current_manifest or self._first_manifest(df)
        dropped_folders = set(_filter_by_partitions(base_manifest.folders, partitions))
        retained_folders = [
            folder for folder in base_manifest.folders if folder not in dropped_folders
        ]
        new_manifest = replace(
            base_manifest,
            schema=self._merged_schema(base_manifest.columns, df.schema).jsonValue(),
            folders=retained_folders + self._write(df, base_manifest),
            progress={**base_manifest.progress, **(progress or {})},
        )
        if new_manifest != current_manifest:
            self._publish(new_manifest)

    def live_folders(self) -> dict[str, list[str]]:
        """Return the active data folders, grouped by partition."""
        by_partition: dict[str, list[str]] = {}
        for folder in self._required_manifest().folders:
            by_partition.setdefault(_get_partition_path(folder), []).append(
                f"{self.path}/{folder}"
            )
        return by_partition

    def superseded_folders(self) -> list[str]:
        """Return the folders that hold replaced data or uncommitted writes."""
        manifest = self._required_manifest()
        unreferenced = set(self._folders_in("load=*", manifest)) - set(manifest.folders)
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:08d}.json"

    def _manifest(self) -> _Manifest | None:
        if version := self.version():
            return _Manifest(
                **json.loads(self._files.read_text(self._manifest_path(version)))
            )
        return None

    def _required_manifest(self) -> _Manifest:
        manifest = self._manifest()
        if manifest is None:
            raise MissingTableError(f"No table has been written at {self.path}")
        return manifest

    def _first_manifest(self, df: DataFrame) -> _Manifest:
        return _Manifest(
            df.schema.jsonValue(), list(self.partition_by), self.split, [], {}
        )

    def _write(self, df: DataFrame, manifest: _Manifest) -> list[str]:
        """Write ``df`` as a new load and return its non-empty folders."""
        load_name = f"load={self.version() + 1:08d}-{uuid.uuid4().hex[:8]}"
        load_path = f"{self.path}/{load_name}"
        schema = df.schema
        self._files.make_folder(load_path)
        if manifest.split:
            df = df.withColumn(PART, expr(manifest.split))
        if self.gather_partitions:
            df = df.hint("rebalance", *manifest.folder_columns)
        writer = df.write.options(**PARQUET_OPTIONS)
        writer.save(
            load_path, self.file_format, "append", manifest.folder_columns or None
        )
        if manifest.folder_columns:
            new_folders = self._folders_in(load_name, manifest)
        else:
            is_empty = self.spark.read.load(
                load_path, self.file_format, schema
            ).isEmpty()
            new_folders = [] if is_empty else [load_name]
        if not new_folders:
            self._files.remove_own(load_path)
        return new_folders

    def _folders_in(self, load_glob: str, manifest: _Manifest) -> list[str]:
        segments = [load_glob, *[f"{name}=*" for name in manifest.folder_columns]]
        matched_paths = self._files.matches("/".join([self.path, *segments]))
        return ["/".join(path.split("/")[-len(segments) :]) for path in matched_paths]

    def _publish(self, manifest: _Manifest) -> None:
        path = self._manifest_path(self.version() + 1)
        self._files.publish_text(path, json.dumps(asdict(manifest)))
        log.info("Wrote %s", self.path)

    def _without_rows(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet()

    def _merged_schema(self, existing: StructType, incoming: StructType) -> StructType:
        """Merge schemas by name. Type changes are rejected because old files keep their types."""
        existing, incoming = existing.toNullable(), incoming.toNullable()
        if existing == incoming:
            return existing
        union_df = self._without_rows(existing).unionByName(
            self._without_rows(incoming), True
        )
        for name in set(existing.names) & set(incoming.names):
            dtypes = [
                schema[name].dataType.simpleString() for schema in (existing, incoming)
            ]
            if dtypes[0] != dtypes[1]:
                raise TypeError(
                    f"Column {name} is stored as {dtypes[0]}, but arrives as {dtypes[1]}"
                )
        return union_df.schema.toNullable()


@dataclass(frozen=True)
class Lake:
    """The root directory for a job's tables, exports and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Lake":
        """Return the lake at ``root``, defaulting to a new one in the shared scratch directory."""
        return cls(
            spark, str(root).rstrip("/") if root else new_scratch_path(spark, "lake")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        return Table(self.spark, self.path(name))


def _get_partition_path(folder: str) -> str:
    return folder.partition("/")[2]


def _filter_by_partitions(
    folders: Sequence[str], partitions: Collection[str] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _get_partition_path(folder) in partitions
    ]
