"""Report each new page after its follow-up window closes, to identify pages with no other editors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.clock import MICROS_PER_MINUTE, MICROS_PER_SECOND, utc_date
from editpulse.lineage import cached
from editpulse.operators.new_pages import (
    select_creation_frames,
    select_creations_and_edits,
    followups,
    aggregate_by_slot,
)
from editpulse.schemas import DATE, LONG, STRING, TIMESTAMP, struct_of
from editpulse.settings import BACKLOG_SETTINGS, WINDOW_MINUTES, StreamSettings
from editpulse.sources.progress import read_batch_watermark
from editpulse.sources.published import BatchId, VersionedTable
from editpulse.streaming.runner import start_foreach_batch_sink
from editpulse.streaming.watermark import EndOfInput, with_watermark


def open_followup_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the follow-up table: one row per page creation, partitioned by creation date."""
    schema = struct_of(
        project=STRING,
        page_title=STRING,
        created_ts=TIMESTAMP,
        creator=STRING,
        followups=LONG,
        other_editors=LONG,
        created_date=DATE,
    )
    return VersionedTable(spark, path, "created_date", schema)


def start_new_page_followups(
    edits: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    window_minutes: int = WINDOW_MINUTES,
    settings: StreamSettings = BACKLOG_SETTINGS,
    end: EndOfInput | None = None,
) -> StreamingQuery:
    """Append each page creation with its follow-up counts, regardless of event arrival order.

    The state store holds each edit once, until the watermark closes its time slot. Only rows for
    pages created in that slot are buffered longer, in a small table, until the next slot closes.
    """
    slots = aggregate_by_slot(
        with_watermark(select_creations_and_edits(edits), settings, end), window_minutes
    )

    def process_batch(
        pending: VersionedTable, closed_slots: DataFrame, batch: BatchId
    ) -> None:
        watermark = (
            read_batch_watermark(table.spark, checkpoint, batch.number)
            * MICROS_PER_SECOND
        )
        is_closed = (
            col("frame_start") + 2 * window_minutes * MICROS_PER_MINUTE <= watermark
        )
        with (
            cached(closed_slots.unionByName(pending.read())) as rows,
            cached(select_creation_frames(rows, window_minutes)) as frames,
        ):
            counts_by_status = dict(frames.groupBy(is_closed).count().collect())
            if True in counts_by_status and not table.holds(batch):
                followup_counts = followups(frames.filter(is_closed), window_minutes)
                table.append(
                    followup_counts.withColumn("created_date", utc_date("created_ts")),
                    batch,
                )
            if counts_by_status:
                pending.replace(
                    frames.filter(~is_closed).select(slots.columns), batch=batch
                )

    pending_table = VersionedTable(
        table.spark, f"{checkpoint}/waiting", schema=slots.schema
    )
    return start_foreach_batch_sink(
        slots, pending_table, process_batch, checkpoint, settings
    )
