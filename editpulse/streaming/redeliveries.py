"""Deduplicate events that the feed delivered more than once.

Deduplicating in the state store either evicts keys and drops late events, or needs unbounded state.
This job deduplicates against the output table instead. Duplicates share an event time, so each
micro-batch only checks the fingerprints stored for its own event minutes. Files are sorted by
minute, so Parquet statistics let the scan skip the rest of those hourly partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, StructType

from editpulse.functions.clock import MINUTES_PER_HOUR, epoch_hour, epoch_minute
from editpulse.operators.ranking import top_per_group
from editpulse.schemas import EVENT_SCHEMA, LONG, leaf_paths, struct_of
from editpulse.settings import BACKLOG_SETTINGS, StreamSettings
from editpulse.sources.published import (
    BatchId,
    VersionedTable,
    rebalance_for_write,
    collect_partition_values,
)
from editpulse.streaming.runner import start_foreach_batch_sink

_EVENT_HOUR = "event_hour"
_EVENT_MINUTE = "event_minute"


def open_deduplicated_table(
    spark: SparkSession, path: str, edit_schema: StructType
) -> VersionedTable:
    """Open the deduplicated table: one full row per event, partitioned by the event's epoch hour."""
    schema = struct_of(
        edit_schema, fingerprint=BinaryType(), event_minute=LONG, event_hour=LONG
    )
    return VersionedTable(spark, path, _EVENT_HOUR, schema)


def start_deduplication(
    edits: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> StreamingQuery:
    """Append the first occurrence of each event, dropping duplicates however late they arrive.

    Rows are duplicates if all ``EVENT_SCHEMA`` fields match; a null struct equals a struct of nulls.
    """
    return start_foreach_batch_sink(
        edits, table, _append_new_events, checkpoint, settings
    )


def _append_new_events(table: VersionedTable, edits: DataFrame, batch: BatchId) -> None:
    event_json = to_json(struct(*leaf_paths(EVENT_SCHEMA)))
    time_columns = {_EVENT_MINUTE: epoch_minute("ts"), _EVENT_HOUR: epoch_hour("ts")}
    hashed_edits = edits.withColumns(
        {"fingerprint": unhex(sha2(event_json, 256)), **time_columns}
    )
    order_column = "received_at" if "received_at" in edits.columns else "ts"
    new_events = top_per_group(
        hashed_edits, ["fingerprint"], [asc(order_column)], limit=1
    ).drop("pos")
    if table.partitions() and (
        minutes := collect_partition_values(hashed_edits, _EVENT_MINUTE)
    ):
        existing = table.read({minute // MINUTES_PER_HOUR for minute in minutes})
        candidates = existing.filter(
            f"{_EVENT_MINUTE} IN ({', '.join(map(str, minutes))})"
        )
        duplicate_keys = candidates.select("fingerprint").join(
            hashed_edits, "fingerprint", "semi"
        )
        new_events = new_events.join(duplicate_keys, "fingerprint", "anti").select(
            *hashed_edits.columns
        )
    table.append(
        rebalance_for_write(new_events, _EVENT_HOUR).sortWithinPartitions(
            *reversed(time_columns)
        ),
        batch,
    )
