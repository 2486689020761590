"""Sliding-window edit counts per page, with state only for windows that span micro-batches.

A batch covering several hours opens and closes nearly all of its windows, yet the state store would
write, read and delete a row for every window and page. To avoid this, the first query pre-aggregates
each batch into runs of consecutive windows with equal counts, and records which windows are
*complete*: not reached by any earlier batch, and closed by this one. The second query emits those
directly and keeps state only for the few windows at the batch boundaries.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.clock import epoch_minute, minute_start, make_window
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.windows import aggregate_per_minute, sliding_runs
from editpulse.schemas import LONG, STRING, struct_of
from editpulse.settings import StreamSettings
from editpulse.sources.folders import Folder, OwnedFolder
from editpulse.streaming.runner import start_query

# A window in a run is complete if ``reached`` < its start minute <= ``closed``.
_RUNS_SCHEMA = struct_of(
    project=STRING,
    page_title=STRING,
    first_start=LONG,
    last_start=LONG,
    edits=LONG,
    reached=LONG,
    closed=LONG,
)

_PROGRESS_FILE = "_progress.json"


class _Progress(NamedTuple):
    """Start minutes of the latest window containing an edit and of the latest closed window."""

    reached: int
    closed: int


class PageRuns:
    """Counts edits per page and window. The first query's checkpoint and output are under ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_minutes: int,
        settings: StreamSettings,
    ) -> None:
        self._spark = spark
        self._path = path
        self._length = window_minutes
        self._settings = settings
        self._open_minutes = window_minutes + settings.delay_minutes
        self._passed = Folder(spark, f"{path}/passed").create()

    def start(self, edits: DataFrame) -> StreamingQuery:
        """Start the query that pre-aggregates each micro-batch."""
        writer = (
            filter_not_null(edits, "ts")
            .select(*PAGE_KEYS, "ts")
            .writeStream.foreachBatch(self._pass_on)
        )
        return start_query(
            self._spark, writer, f"{self._path}/checkpoint", self._settings
        )

    def closed_windows(self) -> DataFrame:
        """Stream ``window``, ``project``, ``page_title`` and ``edits``, emitting each window once."""
        reader = self._spark.readStream.schema(_RUNS_SCHEMA)
        runs = reader.parquet(self._passed.path, recursiveFileLookup=True)
        window_starts = explode(sequence("first_start", "last_start"))
        is_complete = col("start_minute").between(col("reached") + 1, col("closed"))
        complete_counts = runs.withColumn("start_minute", window_starts).filter(
            is_complete
        )
        stateful_counts = (
            runs.filter("first_start <= reached OR last_start > closed")
            .withColumn("start_minute", window_starts)
            .filter(~is_complete)
            .withColumn("window_end", minute_start(col("start_minute") + self._length))
            # The latest window ends a full window length after the start of the latest edit's minute.
            .withWatermark("window_end", f"{self._open_minutes} minutes")
            .groupBy("window_end", "start_minute", *PAGE_KEYS)
            .agg(F.sum("edits").alias("edits"))
        )
        columns = make_window("start_minute", self._length), *PAGE_KEYS, "edits"
        return stateful_counts.select(*columns).union(complete_counts.select(*columns))

    def _pass_on(self, edits: DataFrame, batch_id: int) -> None:
        """Atomically commit a batch's runs and progress, skipping batches that are already committed."""
        if self._passed.exists(str(batch_id)):
            return
        before = after = self._progress_before(batch_id)
        max_minute = edits.agg(F.max(epoch_minute("ts"))).first()[0]
        if max_minute is not None:
            after = _Progress(
                *map(max, before, (max_minute, max_minute - self._open_minutes))
            )
        runs = sliding_runs(
            aggregate_per_minute(edits, PAGE_KEYS), PAGE_KEYS, self._length
        )
        on_time_runs = runs.filter(col("last_start") > before.closed).withColumns(
            {
                "first_start": greatest("first_start", lit(before.closed + 1)),
                "reached": lit(before.reached).cast(LONG),
                "closed": lit(after.closed).cast(LONG),
            }
        )
        with OwnedFolder(self._spark, self._path, "staged") as staging_dir:
            on_time_runs.write.parquet(staging_dir.path)
            staging_dir.write_text(_PROGRESS_FILE, json.dumps(after._asdict()))
            staging_dir.move("", f"{self._passed.path}/{batch_id}")

    def _progress_before(self, batch_id: int) -> _Progress:
        """Load the previous batch's progress. As in Spark, the initial watermark is the Unix epoch."""
        if batch_id == 0:
            return _Progress(-self._length, -self._length)
        return _Progress(
            **json.loads(self._passed.read_text(f"{batch_id - 1}/{_PROGRESS_FILE}"))
        )
