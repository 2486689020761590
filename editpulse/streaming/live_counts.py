"""Provisional per-minute counts, updated after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from editpulse.functions.clock import epoch_hour, minute_start
from editpulse.lineage import cached
from editpulse.operators.windows import aggregate_per_minute
from editpulse.schemas import DOUBLE, LONG, STRING, TIMESTAMP, struct_of
from editpulse.settings import BACKLOG_SETTINGS, StreamSettings
from editpulse.sources.published import (
    BatchId,
    VersionedTable,
    collect_partition_values,
)
from editpulse.streaming.runner import start_foreach_batch_sink

_SUM_COLUMNS = ("edits", "bot_edits", "n_deliveries")
_WINDOW_HOUR = "window_hour"
_PARTITIONS_PER_HOUR = 4


def open_live_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the serving table: one row per minute and project, partitioned by epoch hour."""
    schema = struct_of(
        window_start=TIMESTAMP,
        project=STRING,
        edits=LONG,
        bot_edits=LONG,
        n_deliveries=LONG,
        bots_share=DOUBLE,
        window_hour=LONG,
    )
    return VersionedTable(spark, path, _WINDOW_HOUR, schema)


def start_live_counts(
    edits: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> StreamingQuery:
    """Upsert each micro-batch into the serving table, rewriting only the affected hourly partitions.

    The table is the only state, so late rows are never dropped.
    """
    return start_foreach_batch_sink(edits, table, _upsert, checkpoint, settings)


def _upsert(table: VersionedTable, edits: DataFrame, batch: BatchId) -> None:
    """Merge new and stored counts (at most two rows per minute and project), using several tasks per hour."""
    counts = aggregate_per_minute(
        edits, ["project"], bot_edits=count_if("bot"), n_deliveries=lit(1)
    )
    windowed = counts.withColumn("window_start", minute_start("minute"))
    with cached(
        windowed.withColumn(_WINDOW_HOUR, epoch_hour("window_start"))
    ) as updates:
        affected_hours = collect_partition_values(updates, _WINDOW_HOUR)
        merged = (
            updates.unionByName(table.read(affected_hours), allowMissingColumns=True)
            .withColumn("part", pmod(F.hash("project"), _PARTITIONS_PER_HOUR))
            .repartition(_WINDOW_HOUR, "part")
            .groupBy(_WINDOW_HOUR, "part", "window_start", "project")
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
            .withColumn("bots_share", col("bot_edits") / col("edits"))
        )
        table.replace(merged.drop("part"), affected_hours, batch)
