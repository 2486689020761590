"""Quarantine late events, which the gold streams drop because their one-minute window has closed."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    greatest,
    least,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from editpulse.functions.clock import MICROS_PER_MINUTE, epoch_minute, utc_date
from editpulse.schemas import DATE, INT, LONG, TIMESTAMP, struct_of
from editpulse.settings import (
    BACKLOG_SETTINGS,
    DEFAULT_RULES,
    GoldRules,
    StreamSettings,
)
from editpulse.sources.published import BatchId, VersionedTable
from editpulse.streaming.runner import start_foreach_batch_sink

_log = logging.getLogger(__name__)

_REPORT_SCHEMA = struct_of(
    delivery=LONG, cutoff=TIMESTAMP, timed_rows=LONG, late_rows=LONG
)


def open_quarantine_table(
    spark: SparkSession, path: str, edit_schema: StructType
) -> VersionedTable:
    """Open the table of late edits: full rows plus their batch ID (``delivery``) and missed ``cutoff``."""
    metadata_schema = struct_of(
        delivery=LONG, cutoff=TIMESTAMP, windows_missed=INT, cutoff_date=DATE
    )
    return VersionedTable(
        spark, path, "cutoff_date", struct_of(edit_schema, metadata_schema)
    )


def start_late_row_quarantine(
    edits: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    rules: GoldRules = DEFAULT_RULES,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> StreamingQuery:
    """Quarantine rows whose one-minute window ended at or before the cutoff.

    The cutoff is the maximum ``ts`` of earlier batches minus the watermark delay. That maximum is
    committed atomically with the rows, so the cutoff survives restarts. It matches the gold streams'
    watermark as long as both read the same input in each micro-batch.
    """
    process_batch = partial(
        _quarantine_late_rows, rules=rules, delay_minutes=settings.delay_minutes
    )
    return start_foreach_batch_sink(edits, table, process_batch, checkpoint, settings)


def read_late_row_reports(table: VersionedTable) -> DataFrame:
    """Return the cutoff, row count and late row count of each processed micro-batch."""
    return _open_reports_table(table).read()


def _open_reports_table(table: VersionedTable) -> VersionedTable:
    return VersionedTable(
        table.spark, f"{table.path}/deliveries", schema=_REPORT_SCHEMA
    )


def _quarantine_late_rows(
    table: VersionedTable,
    edits: DataFrame,
    batch: BatchId,
    rules: GoldRules,
    delay_minutes: int,
) -> None:
    max_ts_micros = table.current().notes.get("front")
    cutoff_micros = (
        None
        if max_ts_micros is None
        else max_ts_micros - delay_minutes * MICROS_PER_MINUTE
    )
    cutoff = timestamp_micros(lit(cutoff_micros).cast("long"))
    minutes_late = epoch_minute(cutoff) - epoch_minute("ts")

    new_max_ts_micros, row_count, late_count = edits.agg(
        greatest(F.max(unix_micros("ts")), lit(max_ts_micros)),
        count("*"),
        count_if(minutes_late > 0),
    ).first()
    late_edits = edits.filter(minutes_late > 0).withColumns(
        {
            "delivery": lit(batch.number).cast("long"),
            "cutoff": cutoff,
            "windows_missed": least(minutes_late, lit(rules.window_minutes)).cast(
                "int"
            ),
            "cutoff_date": utc_date(cutoff),
        }
    )
    if not _open_reports_table(table).holds(batch):
        values = zip(_REPORT_SCHEMA, [batch.number, cutoff, row_count, late_count])
        columns = (
            lit(value).cast(field.dataType).alias(field.name) for field, value in values
        )
        _open_reports_table(table).append(
            table.spark.range(1, numPartitions=1).select(*columns), batch
        )
    table.append(late_edits, batch, notes={"front": new_max_ts_micros})
    _log.info(
        "delivery %d: %d of %d rows were late", batch.number, late_count, row_count
    )
