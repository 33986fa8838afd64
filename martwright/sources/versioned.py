"""Versioned Parquet tables with atomic, idempotent batch commits.

Each batch is written to its own directory, with a subdirectory for each affected partition:

    v000001-monday/added=2024-01-01      rows appended to the partition
    v000002-tuesday/whole=2024-01-01     rows that replace the partition's earlier contents
    v000002-tuesday/_loaded              optional manifest of all deliveries loaded so far

A batch is committed only once Spark writes its ``_SUCCESS`` marker, so the marked directories serve
as both the data and the commit log. An interrupted write leaves an unmarked directory that readers
ignore. Nothing is ever overwritten or deleted. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.filesystem import PathLike, join_path, find, escape_glob

log = logging.getLogger(__name__)

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_VERSION_GLOB = "v[0-9]*-*"
_ADDED = "added"
_WHOLE = "whole"
_LOADED = "_loaded"
_DEFAULT_PARTITION = "all"
_LOADED_SCHEMA = "name string, size bigint"

CombineFn = Callable[[DataFrame], DataFrame]
Partitions = Collection[str] | None
LoadedDeliveries = Mapping[str, int] | None


class Version(NamedTuple):
    """A table version: its sequence number, batch name and directory."""

    number: int
    batch: str
    folder: str


def _parse_version(version_dir: str) -> Version:
    number, batch = version_dir.rpartition("/")[2].removeprefix("v").split("-", 1)
    return Version(int(number), batch, version_dir)


def list_completed_versions(spark: SparkSession, table_dir: PathLike) -> list[Version]:
    """Return the committed versions of a table, oldest first."""
    markers = find(spark, table_dir, f"{_VERSION_GLOB}/_SUCCESS")
    return sorted(_parse_version(marker.rpartition("/")[0]) for marker in markers)


def next_version_folder(spark: SparkSession, table_dir: PathLike, batch: str) -> str:
    """Return a path for the batch, numbered after all existing versions, committed or not."""
    if not re.fullmatch(r"[\w.-]+", batch):
        raise ValueError(
            f"a batch name holds only letters, digits, '_', '.' and '-': {batch!r}"
        )
    version_numbers = [
        _parse_version(path).number for path in find(spark, table_dir, _VERSION_GLOB)
    ]
    return join_path(table_dir, f"v{max(version_numbers, default=0) + 1:06d}-{batch}")


class VersionedTable:
    """A table that applies each named batch at most once.

    ``part`` is the partition expression, such as a row's month; its values must be safe to use in
    directory names. ``schema`` is only needed to read a table that may still be empty.
    For methods that take ``parts``, None means all partitions. ``loaded`` is a manifest mapping
    the name of every delivery loaded so far to its size, and is committed with the batch.
    """

    max_pieces = 20

    def __init__(
        self,
        spark: SparkSession,
        folder: PathLike,
        schema: StructType | str | None = None,
        part: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        partition_value = (
            F.lit(_DEFAULT_PARTITION) if part is None else part.cast("string")
        )
        self.part = F.coalesce(partition_value, F.lit("none"))

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [
            version.batch
            for version in list_completed_versions(self.spark, self.folder)
        ]

    def last_mark(self, prefix: str) -> str | None:
        """Return the high-water mark: the suffix of the latest batch name with this prefix."""
        marks = [
            batch.removeprefix(prefix)
            for batch in self.batches()
            if batch.startswith(prefix)
        ]
        return marks[-1] if marks else None

    def loaded(self) -> dict[str, int]:
        """Return the delivery manifest committed with the latest batch."""
        versions = list_completed_versions(self.spark, self.folder)
        if not versions:
            return {}
        manifest_path = escape_glob(
            join_path(versions[-1].folder, _LOADED, "deliveries")
        )
        return dict(
            self.spark.read.schema(_LOADED_SCHEMA).parquet(manifest_path).collect()
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in the DataFrame."""
        return {row[0] for row in df.select(self.part).distinct().collect()}

    def read(self, parts: Partitions = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        input_paths = [
            escape_glob(path)
            for paths in self._pieces(parts).values()
            for path in paths
        ]
        if input_paths:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*input_paths)
        if not self.schema:
            raise FileNotFoundError(f"no rows have been committed to {self.folder}")
        null_cols = (
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_cols).limit(0)

    def append(
        self,
        batch: str,
        df: DataFrame,
        combine: CombineFn = lambda df: df,
        parts: Partitions = None,
        loaded: LoadedDeliveries = None,
    ) -> None:
        """Append a batch whose rows all belong to the partitions in ``parts``.

        To limit the number of small files, any partition that has reached ``max_pieces``
        directories is compacted with ``combine``. Other partitions are only appended to.
        """
        partition_paths = self._pieces(parts)
        to_compact = {
            part
            for part in partition_paths
            if len(partition_paths[part]) >= self.max_pieces
        }
        if not to_compact:
            self._commit(batch, {_ADDED: df}, loaded)
        elif to_compact == set(parts or [_DEFAULT_PARTITION]):
            self.merge(batch, df, combine, to_compact, loaded)
        else:
            compacted_df = self._combined(
                df.filter(self.part.isin(to_compact)), combine, to_compact
            )
            append_df = df.filter(~self.part.isin(to_compact))
            self._commit(batch, {_WHOLE: compacted_df, _ADDED: append_df}, loaded)

    def merge(
        self,
        batch: str,
        changes: DataFrame,
        combine: CombineFn,
        parts: Partitions = None,
        loaded: LoadedDeliveries = None,
    ) -> None:
        """Rewrite ``parts`` by applying ``combine`` to the union of their rows and ``changes``.

        All changes must belong to those partitions, and ``combine`` must not leave any of them empty.
        """
        self._commit(batch, {_WHOLE: self._combined(changes, combine, parts)}, loaded)

    def obsolete_folders(self) -> list[str]:
        """Return version directories that can be deleted without affecting readers or reruns."""
        active_dirs = {
            path.rpartition("/")[0]
            for paths in self._pieces().values()
            for path in paths
        }
        older_versions = list_completed_versions(self.spark, self.folder)[:-1]
        return [
            version.folder
            for version in older_versions
            if version.folder not in active_dirs
        ]

    def _combined(
        self, changes: DataFrame, combine: CombineFn, parts: Partitions
    ) -> DataFrame:
        return combine(self.read(parts).unionByName(changes, allowMissingColumns=True))

    def _commit(
        self,
        batch: str,
        dfs_by_write_type: Mapping[str, DataFrame],
        loaded: LoadedDeliveries,
    ) -> None:
        if batch in self.batches():
            log.info("skipped %s, which %s already holds", batch, self.folder)
            return
        version_dir = next_version_folder(self.spark, self.folder, batch)
        if loaded is not None:
            manifest = pa.table({"name": list(loaded), "size": list(loaded.values())})
            manifest_path = join_path(version_dir, _LOADED, "deliveries")
            self.spark.createDataFrame(manifest, _LOADED_SCHEMA).coalesce(
                1
            ).write.parquet(manifest_path)
        for write_number, (write_type, df) in enumerate(dfs_by_write_type.items(), 1):
            marker_options = dict.fromkeys(
                SUCCESS_MARKER_OPTIONS, write_number == len(dfs_by_write_type)
            )
            writer = df.withColumn(write_type, self.part).write.options(
                **marker_options
            )
            writer.partitionBy(write_type).parquet(version_dir, mode="append")
        log.info("committed %s", version_dir)

    def _pieces(self, parts: Partitions = None) -> dict[str, list[str]]:
        """Map each partition to the directories that contain its current data."""
        version_numbers = {
            v.folder: v.number for v in list_completed_versions(self.spark, self.folder)
        }
        committed_writes = []
        for path in find(self.spark, self.folder, f"{_VERSION_GLOB}/*=*"):
            version_dir, _, dir_name = path.rpartition("/")
            write_type, _, part = dir_name.partition("=")
            if version_dir in version_numbers and (parts is None or part in parts):
                committed_writes.append(
                    (version_numbers[version_dir], write_type, part, path)
                )
        partition_paths = {}
        for _, write_type, part, path in sorted(committed_writes):
            partition_paths[part] = (
                [path]
                if write_type == _WHOLE
                else [*partition_paths.get(part, []), path]
            )
        return partition_paths
