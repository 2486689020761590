"""Gold layer: Parquet tables keyed by a ``window`` struct and partitioned by window date.

A stream appends finalized windows to the table directory. Batch jobs (backfill, compaction, repair
and retention) publish their rows to a versioned archive in the same directory, along with a cutoff
time, the *handover*. Windows ending in ``(handover, watermark]`` are read from the stream's output
and all others from the archive. This lets maintenance run alongside a live stream and lets a
stream start on a backfilled table, without any window being read twice.

For external readers unaware of this layout, the same rows can be mirrored as plain Parquet files
in ``<gold_dir>/plain/<table>``.
"""

import json
import time
from collections.abc import Callable, Iterable
from datetime import date
from typing import Any, NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    date_from_unix_date,
    lit,
    unix_seconds,
)
from pyspark.sql.types import StructType

from editpulse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    epoch_hour,
    utc_date,
)
from editpulse.schemas import DATE, GOLD_SCHEMAS, WINDOW_SCHEMA, struct_of
from editpulse.session import CONCURRENT_WRITERS_CONFIG, preferring
from editpulse.settings import DELAY_MINUTES, WINDOW_MINUTES
from editpulse.sources.folders import Folder
from editpulse.sources.plain import PlainTableMirror
from editpulse.sources.progress import (
    COMMIT_LOG,
    read_batch_watermark,
    last_committed_batch,
)
from editpulse.sources.published import (
    VersionedTable,
    TableVersion,
    empty_table,
    rebalance_for_write,
)

WINDOW_DATE = "window_date"

# Archive metadata keys: the handover time in epoch seconds, and unreadable stream output files.
HANDOVER = "handover"
LOST_FILES = "lost_files"

SKIP_UNREADABLE_OPTIONS = {"ignoreCorruptFiles": True, "ignoreMissingFiles": True}

_STREAM_METADATA_FILE = "_stream.json"

# Sentinel epoch seconds, earlier and later than any window end.
_DAWN, _DUSK = -(2**40), 2**40


def with_window_date(rows: DataFrame) -> DataFrame:
    """Add the partition column: the UTC date of the window start."""
    return rows.withColumn(WINDOW_DATE, utc_date("window.start"))


def flatten_gold_rows(rows: DataFrame) -> DataFrame:
    """Flatten gold or panel rows: expand ``window``, comma-join ``projects``, drop ``window_date``."""
    flat_cols = {
        "window": [
            col(f"window.{bound}").alias(f"window_{bound}")
            for bound in WINDOW_SCHEMA.names
        ],
        "projects": [array_join("projects", ",").alias("projects")],
        WINDOW_DATE: [],
    }
    return rows.select(
        *(column for name in rows.columns for column in flat_cols.get(name, [name]))
    )


class StreamMetadata(NamedTuple):
    """Metadata that batch jobs need about the stream appending to a table."""

    checkpoint: str | None = None
    window_minutes: int = WINDOW_MINUTES
    delay_minutes: int = DELAY_MINUTES


class Snapshot(NamedTuple):
    """Point-in-time table state. Files not written by a stream get an unbounded watermark."""

    version: TableVersion
    watermark: int
    stream: StreamMetadata

    @property
    def handover(self) -> int:
        """Cutoff in epoch seconds. The archive is authoritative for windows ending at or before it."""
        return self.version.notes.get(HANDOVER, _DAWN)

    def is_streamed(self) -> Column:
        """Return a predicate matching the windows that are read from the stream's output."""
        return _window_ends_between(self.handover, self.watermark)

    def ends_of(self, day: str) -> tuple[int, int]:
        """Return the range of end times, in epoch seconds, for windows starting on ``day``."""
        span_seconds = SECONDS_PER_DAY + self.stream.window_minutes * SECONDS_PER_MINUTE
        return _day_start_epoch(day), _day_start_epoch(day) + span_seconds

    def first_streamed_date(self) -> Column:
        """Return a lower bound on the start date of streamed windows, for partition pruning."""
        start = self.handover - self.stream.window_minutes * SECONDS_PER_MINUTE
        return date_from_unix_date(lit(start // SECONDS_PER_DAY))


class GoldTable:
    """A table from ``schemas.GOLD_SCHEMAS``, stored in a gold directory.

    With ``skip_unreadable``, reads skip corrupt and missing files instead of failing.
    """

    def __init__(
        self,
        spark: SparkSession,
        gold_dir: str,
        name: str,
        skip_unreadable: bool = False,
    ) -> None:
        self.spark = spark
        self.gold_dir = gold_dir
        self.name = name
        self.path = f"{gold_dir}/{name}"
        self.schema = struct_of(GOLD_SCHEMAS[name], window_date=DATE)
        self._options = SKIP_UNREADABLE_OPTIONS if skip_unreadable else {}
        self._folder = Folder(spark, self.path)
        self.archive = VersionedTable(
            spark, self.path, WINDOW_DATE, self.schema, **self._options
        )
        self.plain = PlainTableMirror(
            spark, f"{gold_dir}/plain/{name}", f"{self.path}/_plain"
        )

    def snapshot(self) -> Snapshot:
        """Return the current snapshot. A stream whose checkpoint is missing counts as terminated."""
        version = self.archive.current()
        metadata = StreamMetadata()
        if not self._folder.exists(_STREAM_METADATA_FILE):
            return Snapshot(
                version, _DAWN if version.notes.get("rebuilt") else _DUSK, metadata
            )
        metadata = StreamMetadata(
            **json.loads(self._folder.read_text(_STREAM_METADATA_FILE))
        )
        batch_id = last_committed_batch(self._folder)
        if batch_id is None:
            return Snapshot(version, _DAWN, metadata)
        if not Folder(self.spark, metadata.checkpoint).exists():
            return Snapshot(version, _DUSK, metadata._replace(checkpoint=None))
        return Snapshot(
            version,
            read_batch_watermark(self.spark, metadata.checkpoint, batch_id),
            metadata,
        )

    def read(self, at: Snapshot | None = None) -> DataFrame:
        """Read all committed rows. A missing or empty directory yields an empty DataFrame."""
        at = at or self.snapshot()
        if at.version.number == 0:
            return self.streamed(at)
        if at.watermark <= at.handover:
            return self.archived(at=at)
        return self.archived(at=at).unionByName(
            self.streamed(at), allowMissingColumns=True
        )

    def read_stream(self) -> DataFrame:
        """Stream the windows appended by the table's streaming job, in the order they were finalized."""
        return self.spark.readStream.schema(self.schema).parquet(
            self._folder.create().path
        )

    def archived(
        self, dates: Iterable | None = None, at: Snapshot | None = None
    ) -> DataFrame:
        """Read the rows published by batch jobs, excluding windows covered by the stream."""
        at = at or self.snapshot()
        rows = self.archive.read(dates, at.version)
        return rows if at.watermark <= at.handover else rows.filter(~at.is_streamed())

    def streamed(self, at: Snapshot | None = None) -> DataFrame:
        """Read the appended rows that the archive has not superseded.

        Stream output files are listed from the commit log. Without a commit log, all files are
        read and their schema is inferred.
        """
        at = at or self.snapshot()
        rows = self._appended() if at.watermark > at.handover else None
        if rows is None:
            return empty_table(self.spark, self.schema)
        if (at.handover, at.watermark) == (_DAWN, _DUSK):
            return rows
        if lost_files := at.version.notes.get(LOST_FILES):
            rows = rows.filter(~col("_metadata.file_name").isin(lost_files))
        if WINDOW_DATE not in rows.columns:
            rows = with_window_date(rows)
        return rows.filter(
            (col(WINDOW_DATE) >= at.first_streamed_date()) & at.is_streamed()
        )

    def files(self, at: Snapshot) -> list[str]:
        """List the files read by a full table scan."""
        lost_files = at.version.notes.get(LOST_FILES, [])
        archived_dirs = self._absorbed_dates(at)
        split_paths = (file.rsplit("/", 2) for file in self.streamed(at).inputFiles())
        active_paths = (
            p
            for p in split_paths
            if p[1] not in archived_dirs and p[2] not in lost_files
        )
        return [*self.archived(at=at).inputFiles(), *map("/".join, active_paths)]

    def stamps(self, at: Snapshot | None = None) -> dict[str, str] | None:
        """Return a fingerprint per date, oldest first, that changes whenever its rows may have changed.

        Reads only metadata. Returns None if the table has files not tracked by a stream or batch job.
        """
        at = at or self.snapshot()
        prefix = f"{WINDOW_DATE}="
        names = [name for name in self._folder.names() if name[0] not in "._"]
        if names and at.watermark == _DUSK:
            return None
        archive_dirs = at.version.folders_by_partition()
        streamed_dates = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        fingerprints = {}
        for day in sorted(streamed_dates | archive_dirs.keys(), key=_day_start_epoch):
            min_end, max_end = at.ends_of(day)
            overlap = max(at.handover, min_end), min(at.watermark, max_end)
            fingerprints[day] = repr(
                (archive_dirs.get(day), overlap[0] < overlap[1] and overlap)
            )
        return fingerprints

    def newest(
        self, has_enough_rows: Callable[[DataFrame], bool], at: Snapshot | None = None
    ) -> DataFrame:
        """Read the latest date partitions, doubling their number until ``has_enough_rows`` is true.

        This keeps the cost of querying the latest windows constant as the history grows.
        """
        at = at or self.snapshot()
        rows = self.read(at)
        dates = list(self.stamps(at) or ())
        num_dates = 1
        while num_dates < len(dates):
            recent_df = rows.filter(
                col(WINDOW_DATE) >= lit(dates[-num_dates]).cast("date")
            )
            if has_enough_rows(recent_df):
                return recent_df
            num_dates *= 2
        return rows

    def replace(
        self,
        rows: DataFrame,
        max_event_time: int | None = None,
        grouped_by_date: bool = False,
    ) -> None:
        """Overwrite the table with rows rebuilt from historical data.

        ``max_event_time`` is the end of that history in epoch seconds and defaults to the latest
        window start. Windows still open at that time are left to the stream, whether it is already
        running or starts later. Rows are first repartitioned by hour, unless ``grouped_by_date``
        indicates that each task already covers only a few dates.
        """
        at, rows = self.snapshot(), with_window_date(rows)
        if not grouped_by_date:
            rows = rebalance_for_write(rows, epoch_hour("window.start"))

        def compute_handover(rebuilt_df: DataFrame) -> int:
            max_ts = (
                max_event_time
                or rebuilt_df.agg(F.max(unix_seconds("window.start"))).first()[0]
            )
            delay = at.stream.delay_minutes * SECONDS_PER_MINUTE
            # Cap the handover so a future-dated event cannot hide windows the stream has yet to write.
            max_handover = max(
                int(time.time()) - delay,
                at.watermark if at.stream.checkpoint else _DAWN,
            )
            return _DAWN if max_ts is None else min(max_ts - delay, max_handover)

        if at.stream.checkpoint is None:
            self.rewrite(
                rows, check=lambda df: {HANDOVER: compute_handover(df), "rebuilt": True}
            )
        else:
            cutoff = compute_handover(rows)
            retained_df = self.archive.read(version=at.version).filter(
                _window_ends_between(cutoff, _DUSK)
            )
            rows = rows.filter(_window_ends_between(_DAWN, cutoff)).unionByName(
                retained_df
            )
            self.rewrite(rows, notes={HANDOVER: max(cutoff, at.handover)})

    def rewrite(
        self, rows: DataFrame, dates: Iterable | None = None, **kwargs: Any
    ) -> None:
        """Call ``VersionedTable.replace`` on the archive, then sync the plain mirror if it exists."""
        with preferring(self.spark, CONCURRENT_WRITERS_CONFIG):
            self.archive.replace(rows, dates, **kwargs)
        if self.plain.exists():
            self.publish_plain()

    def publish_plain(self) -> None:
        """Sync the plain Parquet mirror with the table, writing only changed date partitions."""
        at = self.snapshot()
        rows = self.read(at)
        fingerprints = self.stamps(at)
        dated_df = with_window_date(rows) if fingerprints is None else rows
        with preferring(self.spark, CONCURRENT_WRITERS_CONFIG):
            self.plain.update(dated_df, WINDOW_DATE, fingerprints)

    def attach_stream(self, metadata: StreamMetadata) -> None:
        """Register the stream that appends to the table. Call this before it first starts."""
        if not self._folder.exists(_STREAM_METADATA_FILE):
            self._folder.write_text(
                _STREAM_METADATA_FILE, json.dumps(metadata._asdict())
            )

    def unused_folders(self) -> list[str]:
        """List directories that readers no longer need, including fully archived stream partitions."""
        archived_paths = [
            f"{self.path}/{name}" for name in self._absorbed_dates(self.snapshot())
        ]
        return (
            self.archive.unused_folders() + archived_paths + self.plain.unused_folders()
        )

    def _absorbed_dates(self, at: Snapshot) -> list[str]:
        names = (
            name for name in self._folder.names() if name.startswith(f"{WINDOW_DATE}=")
        )
        return [
            name
            for name in names
            if at.ends_of(name.partition("=")[2])[1] <= at.handover
        ]

    def _appended(self) -> DataFrame | None:
        schema = GOLD_SCHEMAS[self.name] if self._folder.exists(COMMIT_LOG) else None
        try:
            return self.spark.read.load(self.path, "parquet", schema, **self._options)
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return None


def salvage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all readable Parquet files under a corrupted directory, matching columns by name.

    Unreadable files are skipped and missing columns are null. The stream's commit log is bypassed
    because it may also be corrupt, so rows that were written twice are returned as duplicates.
    """
    if not any(name[0] not in "._" for name in Folder(spark, path).names()):
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet", **SKIP_UNREADABLE_OPTIONS
    )
    return reader.parquet(f"{path}/[^._]*")


def _window_ends_between(lower_exclusive: int, upper_inclusive: int) -> Column:
    return unix_seconds("window.end").between(lower_exclusive + 1, upper_inclusive)


def _day_start_epoch(day: str) -> int:
    """Return the start of ``day`` in epoch seconds, or a sentinel for years outside Python's range."""
    if day.startswith(("-", "0000", "+", "%2B")):
        return _DAWN if day[0] in "-0" else _DUSK
    return (date.fromisoformat(day) - date(1970, 1, 1)).days * SECONDS_PER_DAY
