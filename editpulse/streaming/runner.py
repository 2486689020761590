"""Helpers to start streaming queries with consistent settings and run them as a single job."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from editpulse.session import (
    TIMESTAMP_MICROS_CONFIG,
    configured,
    get_shuffle_partitions,
)
from editpulse.settings import StreamSettings
from editpulse.sources.folders import Folder
from editpulse.sources.published import BatchId, VersionedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Applied unless already set on the session. State grows with the number of active pages, so it is
# stored in RocksDB rather than on the heap, and changelog checkpointing uploads only the changes.
STATE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}

# An idle stream would otherwise list its source directory 100 times per second.
_POLLING_DEFAULTS = {"spark.sql.streaming.pollingDelay": "250ms"}

# On local disk, the default checkpoint file manager spawns a subprocess for every rename.
_LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    )
}

# State keyed by project rather than by page uses a fraction of the partitions, with a lower bound.
_SMALL_STATE_PARTITION_FRACTION = 0.25
_MIN_SMALL_STATE_PARTITIONS = 4

_POLL_SECONDS = 0.2


def tune_for_small_state(
    spark: SparkSession, settings: StreamSettings
) -> StreamSettings:
    """Return settings with fewer partitions for bounded state, as each costs a commit per batch."""
    partitions = settings.state_partitions or get_shuffle_partitions(spark)
    target = max(
        int(partitions * _SMALL_STATE_PARTITION_FRACTION), _MIN_SMALL_STATE_PARTITIONS
    )
    return replace(settings, state_partitions=min(partitions, target))


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    settings: StreamSettings,
    config: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query, then restore the session config. The query keeps its own copy."""
    defaults = {
        **STATE_DEFAULTS,
        **_POLLING_DEFAULTS,
        **TIMESTAMP_MICROS_CONFIG,
        **(config or {}),
    }
    if Folder(spark, checkpoint).is_on_local_disk():
        defaults |= _LOCAL_DISK_DEFAULTS
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    partitions = settings.state_partitions or get_shuffle_partitions(spark)
    overrides["spark.sql.shuffle.partitions"] = str(partitions)
    if settings.trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.trigger_seconds} seconds")
    with configured(spark, overrides):
        return (
            writer.outputMode("append").option("checkpointLocation", checkpoint).start()
        )


def start_parquet_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    settings: StreamSettings,
    partition_by: str | None = None,
    config: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append each row exactly once to a Parquet directory."""
    writer = df.writeStream.format("parquet").option("path", path)
    if partition_by is not None:
        writer = writer.partitionBy(partition_by)
    return start_query(df.sparkSession, writer, checkpoint, settings, config)


def start_foreach_batch_sink(
    df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[VersionedTable, DataFrame, BatchId], None],
    checkpoint: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Write each micro-batch exactly once. ``write_batch`` must commit with its ``BatchId``.

    Spark replays a batch if it stops between writing and checkpointing it. The table already
    contains that batch, so the rows go to a no-op sink just to advance the query's state.
    """

    def write_batch_idempotently(batch_df: DataFrame, batch_number: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_id = BatchId(query_id, batch_number)
        if table.holds(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(table, batch_df, batch_id)

    writer = df.writeStream.foreachBatch(write_batch_idempotently)
    return start_query(df.sparkSession, writer, checkpoint, settings)


def start_query_chains(
    chains: Iterable[Iterator[StreamingQuery]], settings: StreamSettings
) -> Iterator[StreamingQuery]:
    """Start query chains concurrently. The first query in each chain is upstream of the rest.

    In backlog mode, downstream queries wait for it to finish, or they would miss its later output.
    """
    pending = []
    for chain in chains:
        upstream = next(chain)
        pending.append((upstream, chain))
        yield upstream
    while pending:
        upstream, chain = pending.pop(0)
        if settings.trigger_seconds is not None or upstream.awaitTermination(
            _POLL_SECONDS
        ):
            yield from chain
        else:
            pending.append((upstream, chain))


@contextmanager
def running(queries: Iterable[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Run queries for the duration of a ``with`` block. If one fails to start, stop the rest."""
    started: list[StreamingQuery] = []
    try:
        for query in queries:
            started.append(query)
        yield started
    finally:
        for query in started:
            query.stop()


def run_streams(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails to start or run, stop the rest and raise."""
    with running(queries) as active:
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
