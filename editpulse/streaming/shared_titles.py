"""Cross-language windows that keep state only for shared titles in windows spanning micro-batches.

A window is ``settled`` if it has no data from earlier batches and the current batch closes it. Such
windows are aggregated within the batch and emitted as final rows. Only edits near the start or end
of a batch's time range fall into other windows.

Most titles are edited in one project at a time. Their edits are buffered as one Parquet row per
title, project and minute, whereas the state store would need a row per sliding window. Once the
title is edited in a second project within a window length, each buffered row is emitted once.
Buffering does not affect results: a window that closed earlier had at most one project, so no row.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.clock import MICROS_PER_MINUTE, epoch_minute
from editpulse.lineage import cached
from editpulse.operators.crosslang import find_cross_language_pages
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.windows import aggregate_per_minute, with_multiple_values_flag
from editpulse.schemas import BOOLEAN, GOLD_SCHEMAS, LONG, STRING, TIMESTAMP, struct_of
from editpulse.settings import GoldRules, StreamSettings
from editpulse.sources.folders import Folder, OwnedFolder
from editpulse.sources.published import BatchId, VersionedTable
from editpulse.streaming import analytics
from editpulse.streaming.runner import start_foreach_batch_sink
from editpulse.streaming.watermark import with_watermark

# Edit count and latest event time per page and minute.
_COUNTS_SCHEMA = struct_of(project=STRING, page_title=STRING, ts=TIMESTAMP, edits=LONG)
_RECENT_COUNTS_SCHEMA = struct_of(_COUNTS_SCHEMA, minute=LONG, passed=BOOLEAN)

# Each row is either a ``settled`` window or a count. A count is late for windows starting at or
# before ``missed``, and already included in settled windows starting in (``reached``, ``closed``].
_OUTPUT_SCHEMA = struct_of(
    _COUNTS_SCHEMA,
    missed=LONG,
    reached=LONG,
    closed=LONG,
    settled=GOLD_SCHEMAS["crosslang"],
)

# Metadata key on the recent counts table: the start minute of the latest closed window.
_CLOSED = "closed"


class SharedTitleFilter:
    """Filters edits to shared titles. Stores its checkpoint, buffer and output under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, rules: GoldRules, settings: StreamSettings
    ) -> None:
        self._spark = spark
        self._path = path
        self._rules = rules
        self._settings = settings
        self._passed = Folder(spark, f"{path}/passed").create()

    def start(self, edits: DataFrame) -> StreamingQuery:
        """Start the filter query. A buffered count is evicted once its last window has closed."""
        table = VersionedTable(
            self._spark, f"{self._path}/recent", schema=_RECENT_COUNTS_SCHEMA
        )
        timestamped = filter_not_null(edits, "ts").select(*PAGE_KEYS, "ts")
        checkpoint = f"{self._path}/checkpoint"
        return start_foreach_batch_sink(
            timestamped, table, self._sift, checkpoint, self._settings
        )

    def closed_windows(self) -> DataFrame:
        """Return a stream of rows for the ``crosslang`` gold table, emitting each window once."""
        reader = self._spark.readStream.schema(_OUTPUT_SCHEMA)
        emitted = reader.parquet(self._passed.path, recursiveFileLookup=True)
        start = epoch_minute("window.start")
        is_finalized = (start <= col("missed")) | start.between(
            col("reached") + 1, col("closed")
        )
        counts = with_watermark(
            filter_not_null(emitted, "ts").drop("settled"), self._settings
        )
        stateful_windows = analytics.cross_language_pages(
            counts, self._rules, ~is_finalized.eqNullSafe(True)
        )
        return stateful_windows.unionByName(
            filter_not_null(emitted, "settled").select("settled.*")
        )

    def _sift(
        self, buffer_table: VersionedTable, batch_df: DataFrame, batch_id: BatchId
    ) -> None:
        window_minutes = self._rules.window_minutes
        buffered = buffer_table.read()
        event_times = batch_df.select("ts").unionByName(
            buffered, allowMissingColumns=True
        )
        max_ts_micros, last_seen = event_times.agg(
            F.max(unix_micros("ts")), F.max("minute")
        ).first()
        # As with Spark's initial watermark, windows ending by the Unix epoch start out closed.
        prev_closed = last_closed = buffer_table.current().notes.get(
            _CLOSED, -window_minutes
        )
        last_seen = prev_closed if last_seen is None else max(last_seen, prev_closed)
        if max_ts_micros is not None:
            open_minutes = window_minutes + self._settings.delay_minutes
            last_closed = max(
                prev_closed, max_ts_micros // MICROS_PER_MINUTE - open_minutes
            )

        minute = epoch_minute("ts")
        boundary_edits = batch_df.filter(
            minute.between(prev_closed + 1, last_seen + window_minutes - 1)
            | (minute > last_closed)
        )
        counts = aggregate_per_minute(
            boundary_edits, PAGE_KEYS, ts=F.max("ts"), passed=lit(False)
        ).unionByName(buffered)
        with cached(
            with_multiple_values_flag(
                counts, ["page_title"], "project", window_minutes - 1
            )
        ) as flagged:
            if not self._passed.exists(str(batch_id.number)):
                bounds = {
                    "missed": prev_closed,
                    "reached": last_seen,
                    "closed": last_closed,
                }
                to_emit = flagged.filter("varied AND NOT passed").select(
                    _COUNTS_SCHEMA.names
                )
                to_emit = to_emit.withColumns(
                    {name: lit(n).cast(LONG) for name, n in bounds.items()}
                )
                settled = (
                    [self._settled(batch_df, last_seen, last_closed)]
                    if last_seen < last_closed
                    else []
                )
                self._pass_on([to_emit, *settled], max_ts_micros, batch_id)
            updated = flagged.withColumn("passed", col("passed") | col("varied"))
            unexpired = updated.filter(col("minute") > last_closed)
            buffer_table.replace(
                unexpired.select(_RECENT_COUNTS_SCHEMA.names),
                batch=batch_id,
                notes={_CLOSED: last_closed},
            )

    def _settled(self, edits: DataFrame, last_seen: int, last_closed: int) -> DataFrame:
        windows = find_cross_language_pages(
            aggregate_per_minute(edits, PAGE_KEYS), self._rules
        )
        settled = windows.filter(
            epoch_minute("window.start").between(last_seen + 1, last_closed)
        )
        return settled.select(struct(*GOLD_SCHEMAS["crosslang"].names).alias("settled"))

    def _pass_on(
        self, dfs: list[DataFrame], max_ts_micros: int | None, batch_id: BatchId
    ) -> None:
        """Write a batch atomically, with a zero-count row to advance the downstream watermark."""
        max_ts = timestamp_micros(lit(max_ts_micros).cast(LONG)).alias("ts")
        heartbeat = self._spark.range(1, numPartitions=1).select(
            max_ts, lit(0).alias("edits")
        )
        output_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            [*dfs, heartbeat],
        )
        with OwnedFolder(self._spark, self._path, "staged") as staging_dir:
            output_df.write.parquet(staging_dir.path)
            staging_dir.move("", f"{self._passed.path}/{batch_id.number}")
