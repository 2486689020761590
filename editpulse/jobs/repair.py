"""Merge late-arriving events into the ``by_project`` gold table."""

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from editpulse.functions.clock import (
    SECONDS_PER_MINUTE,
    epoch_minute,
    minute_start,
    seconds_between,
    utc_date,
)
from editpulse.jobs.compaction import compact_gold
from editpulse.lineage import materialize
from editpulse.operators.activity import compute_project_activity
from editpulse.operators.pages import count_page_minutes
from editpulse.operators.skew import broadcast_if_small
from editpulse.settings import DELAY_MINUTES
from editpulse.sources.gold import WINDOW_DATE, GoldTable, with_window_date
from editpulse.sources.published import (
    VersionedTable,
    rebalance_for_write,
    collect_partition_values,
)
from editpulse.sources.silver import EVENT_DATE

_MERGED_THROUGH = "late_deliveries_merged_through"


def is_late(delay_minutes: int = DELAY_MINUTES) -> Column:
    """Return a predicate for edits received more than ``delay_minutes`` after their event time."""
    return seconds_between("ts", "received_at") > delay_minutes * SECONDS_PER_MINUTE


def merge_late_edits(
    table: GoldTable,
    late_df: DataFrame,
    history_df: DataFrame,
    notes: dict[str, Any] | None = None,
) -> DataFrame:
    """Upsert the (minute, project) keys affected by ``late_df`` and return the repaired table.

    Distinct page counts are not additive, so affected keys are recomputed from ``history_df``,
    which must include the late edits. This also makes the merge idempotent. Only the affected date
    partitions are rewritten and, if ``history_df`` is the silver table, only those dates are read.
    ``merge_action`` in the result is ``kept``, ``updated`` or ``inserted``.
    """
    compact_gold(table)
    late_counts_df = materialize(
        late_df.groupBy(_join_key("ts")).agg(count("*").alias("late_edits"))
    )
    dates_df = late_counts_df.select(
        utc_date(minute_start("key.minute")).alias(WINDOW_DATE)
    )
    dates = collect_partition_values(dates_df, WINDOW_DATE)
    if dates:
        keys_df = broadcast_if_small(late_counts_df.select("key"))
        edits_df = _filter_by_dates(history_df, dates).withColumn(
            "key", _join_key("ts")
        )
        updates_df = with_window_date(
            compute_project_activity(
                count_page_minutes(edits_df.join(keys_df, "key", "semi"))
            )
        )
        unchanged_df = (
            _with_join_key(table.archived(dates))
            .join(keys_df, "key", "anti")
            .drop("key")
        )
        table.rewrite(
            rebalance_for_write(unchanged_df.unionByName(updates_df), WINDOW_DATE),
            dates,
            notes=notes,
        )

    merge_action = (
        when(col("late_edits").isNull(), "kept")
        .when(col("late_edits") == col("edits"), "inserted")
        .otherwise("updated")
    )
    repaired_df = _with_join_key(table.read()).join(late_counts_df, "key", "left")
    return repaired_df.withColumn("merge_action", merge_action).drop(
        "key", "late_edits"
    )


def merge_new_late_edits(
    table: GoldTable, quarantine: VersionedTable, history_df: DataFrame
) -> int:
    """Merge unprocessed deliveries from the late-event quarantine and return their row count.

    If ``history_df`` has ``received_at``, deliveries it does not cover yet are left for a later run.
    """
    high_water_mark = table.archive.current().notes.get(_MERGED_THROUGH, -1)
    late_df = quarantine.read().filter(col("delivery") > high_water_mark)
    if "received_at" in history_df.columns:
        dates = collect_partition_values(
            late_df.select(utc_date("ts").alias(EVENT_DATE)), EVENT_DATE
        )
        max_received_at = (
            _filter_by_dates(history_df, dates).agg(F.max("received_at")).scalar()
        )
        deferred_df = late_df.filter(
            ~(col("received_at") <= max_received_at).eqNullSafe(True)
        )
        if (
            first_deferred := deferred_df.agg(F.min("delivery")).first()[0]
        ) is not None:
            late_df = late_df.filter(col("delivery") < first_deferred)
    n_edits, last_delivery = late_df.agg(count("*"), F.max("delivery")).first()
    if n_edits:
        merge_late_edits(
            table, late_df, history_df, notes={_MERGED_THROUGH: last_delivery}
        )
    return n_edits


def _filter_by_dates(history_df: DataFrame, dates: list[date]) -> DataFrame:
    event_date = col(EVENT_DATE) if EVENT_DATE in history_df.columns else utc_date("ts")
    return history_df.filter(event_date.isin(dates))


def _join_key(ts_col: str) -> Column:
    """Build a null-safe (minute, project) join key; null struct fields compare as equal."""
    return struct(epoch_minute(ts_col).alias("minute"), "project").alias("key")


def _with_join_key(activity_df: DataFrame) -> DataFrame:
    return activity_df.select(_join_key("window.start"), "*")
