"""Versioned tables with atomic commits.

Spark's overwrite mode deletes a folder's contents before writing, so a failed job loses the table
and an upsert cannot read the data it replaces. Instead, each change is written to a new folder
under ``_data`` and committed with a small manifest under ``_versions`` that lists the table's
folders. The manifest also records the committed batches, which makes replays idempotent.

A table supports a single writer at a time and any number of concurrent readers.
"""

from __future__ import annotations

import json
import time
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from statistics import median
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from editpulse.functions.clock import to_column
from editpulse.sources.folders import LINE_END, Folder, OwnedFolder

# How long a superseded version is retained for readers that are still using it.
READER_GRACE_SECONDS = 3_600

# Maximum number of folders in a partition before an append triggers compaction.
MAX_PIECES = 64

VERSION_LOG = "_versions"

# Files and folders written by this process: table -> part -> (delete callback, time last in use).
_own_parts: dict[str, dict[str, tuple[Callable[[], None], float]]] = defaultdict(dict)


class BatchId(NamedTuple):
    """Identifies a batch by its source and a sequence number that increases within that source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 represents a table that has never been written."""

    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def file_name(self) -> str:
        """The manifest file name, zero-padded so that names sort in version order."""
        return f"{self.number:012d}.json"

    def folders_by_partition(self) -> dict[str, list[str]]:
        """Map each partition value, as a string, to its data folders."""
        grouped = defaultdict(list)
        for folder in self.folders:
            grouped[_parse_partition_value(folder)].append(folder)
        return dict(grouped)

    def parts(self) -> set[str]:
        """Return the paths needed to read this version: manifest, data folders and their parents."""
        return {
            self.file_name,
            *self.folders,
            *(name.partition("/")[0] for name in self.folders),
        }


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema that can be read without running a task."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class VersionedTable:
    """A Parquet or text table that supports atomic overwrites, appends and upserts.

    Each task writes one file per table partition in its input. To avoid small files, call
    ``rebalance_for_write`` first unless the rows are already clustered by partition.

    Args:
        partition_by: Partition column. Values must be dates, numbers or simple path-safe strings.
        schema: Schema of the empty result returned before the first write. If omitted, reading an
            unwritten table raises an error.
        read_options: Options forwarded to Spark's reader.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        schema: StructType | None = None,
        file_format: str = "parquet",
        **read_options: Any,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._schema = schema
        self._format = file_format
        self._data = Folder(spark, f"{path}/_data")
        self._read_options = {
            "basePath": self._data.path,
            "lineSep": LINE_END,
            **read_options,
        }
        self._versions = Folder(spark, f"{path}/{VERSION_LOG}")
        self._known = TableVersion()
        self._own = _own_parts[self._data.qualified_path()]

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        latest_manifest = self._versions.last_name("*.json")
        if latest_manifest not in (None, self._known.file_name):
            self._known = TableVersion(
                **json.loads(self._versions.read_text(latest_manifest))
            )
        return self._known

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self.current().batches.get(batch.source, -1) >= batch.number

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return sorted(self.current().folders_by_partition())

    def read(
        self, partitions: Iterable | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally pruned to the given partitions."""
        version = version or self.current()
        if version.schema is None:
            if self._schema is None:
                raise FileNotFoundError(f"no table has been published at {self.path}")
            return empty_table(self.spark, self._schema)
        folders = version.folders
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._scan(folders, StructType.fromJson(version.schema))

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable | None = None,
        batch: BatchId | None = None,
        notes: dict[str, Any] | None = None,
        check: Callable[[DataFrame], dict[str, Any] | None] | None = None,
    ) -> None:
        """Atomically overwrite the whole table, or the given partitions, with ``rows``.

        Args:
            batch: Batch ID to record in the commit, checked by ``holds``.
            notes: Small JSON metadata values to store in the commit. They persist until overwritten.
            check: Validation callback that receives the written rows, read back from storage. It
                may raise to abort the commit, or return additional notes.
        """
        before = self.current()
        target = self._next_write(before)
        new_folders = self._write(rows, target)
        validation_notes = (
            check(self._scan(new_folders, rows.schema)) if check else None
        )
        replaced = set(
            self.partitions() if partitions is None else map(str, partitions)
        )
        retained = [
            folder
            for folder in before.folders
            if _parse_partition_value(folder) not in replaced
        ]
        after = TableVersion(
            number=before.number + 1,
            schema=rows.schema.jsonValue(),
            folders=retained + new_folders,
            batches=before.batches | ({batch.source: batch.number} if batch else {}),
            notes=before.notes | (notes or {}) | (validation_notes or {}),
        )
        self._commit(before, after, target)

    def append(
        self,
        rows: DataFrame,
        batch: BatchId | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Append ``rows``, then compact the small folders of fragmented partitions.

        Compaction skips folders far above the median size to limit write amplification.
        """
        self.replace(rows, partitions=[], batch=batch, notes=notes)
        before, to_compact = self.current(), []
        for fragments in before.folders_by_partition().values():
            if len(fragments) > MAX_PIECES:
                sizes = {name: self._data.size_in_bytes(name) for name in fragments}
                to_compact += [
                    name
                    for name in fragments
                    if sizes[name] <= 4 * median(sizes.values())
                ]
        if to_compact:
            compacted = rebalance_for_write(
                self._scan(to_compact, rows.schema), self.partition_by or lit(0)
            )
            target = self._next_write(before)
            folders = [name for name in before.folders if name not in to_compact]
            folders += self._write(compacted, target)
            self._commit(
                before,
                replace(before, number=before.number + 1, folders=folders),
                target,
            )

    def clean_up(self, grace_seconds: float | None = None) -> None:
        """Delete files written by this process that were superseded more than a grace period ago.

        Data written by other runs is never deleted; use ``unused_folders`` to list it.
        """
        grace_seconds = READER_GRACE_SECONDS if grace_seconds is None else grace_seconds
        self._release(self.current().parts(), time.monotonic() - grace_seconds)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by the latest version, for manual cleanup."""
        write_dirs = (self._data / name for name in self._data.names())
        stored = {
            folder
            for write_dir in write_dirs
            for folder in _list_partition_folders(write_dir)
        }
        unused = stored.difference(self.current().folders)
        return [f"{self._data.path}/{folder}" for folder in sorted(unused)]

    def _next_write(self, before: TableVersion) -> OwnedFolder:
        return OwnedFolder(self.spark, self._data.path, f"_write=v{before.number + 1}")

    def _write(self, rows: DataFrame, target: OwnedFolder) -> list[str]:
        rows.write.save(
            target.path, self._format, partitionBy=self.partition_by, lineSep=LINE_END
        )
        return _list_partition_folders(target)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        paths = [f"{self._data.path}/{folder}" for folder in folders]
        rows = self.spark.read.load(paths, self._format, schema, **self._read_options)
        return rows.drop("_write")

    def _commit(
        self, before: TableVersion, after: TableVersion, write_dir: OwnedFolder
    ) -> None:
        """Commit a version and delete expired files so a long-running writer does not accumulate them."""
        self._versions.write_text(after.file_name, json.dumps(asdict(after)))
        self._known, now = after, time.monotonic()

        self._own[after.file_name] = (
            partial(self._versions.discard_text, after.file_name),
            now,
        )
        for part in after.parts() | {write_dir.name}:
            write_name, _, partition = part.partition("/")
            if write_name == write_dir.name:
                self._own[part] = partial(write_dir.discard, partition), now

        self._release(before.parts() | after.parts(), now - READER_GRACE_SECONDS)

    def _release(self, in_use: set[str], retention_cutoff: float) -> None:
        for part, (discard, last_in_use) in list(self._own.items()):
            if part in in_use:
                self._own[part] = discard, time.monotonic()
            elif last_in_use < retention_cutoff:
                discard()
                del self._own[part]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _list_partition_folders(write_dir: Folder) -> list[str]:
    """List the partition folders in ``write_dir``, or ``write_dir`` itself if it is unpartitioned."""
    names = [name for name in write_dir.names() if name[0] not in "._"]
    return sorted(
        {
            f"{write_dir.name}/{name}" if "=" in name else write_dir.name
            for name in names
        }
    )


def rebalance_for_write(rows: DataFrame, partition_key: Column | str) -> DataFrame:
    """Rebalance rows before a write, coalescing small partitions and splitting skewed ones."""
    return (
        rows.withColumn("_group", to_column(partition_key))
        .hint("rebalance", "_group")
        .drop("_group")
    )


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = VersionedTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def collect_partition_values(rows: DataFrame, partition_by: str) -> list:
    """Collect the distinct values of the partition column to the driver."""
    return [row[0] for row in rows.select(partition_by).distinct().collect()]
