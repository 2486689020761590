"""Data quality checks for invalid events, feed outages, late data and missing edits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from editpulse.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    SECONDS_PER_DAY,
    epoch_minute,
    epoch_period,
    floor_div,
    hour_start,
    seconds_between,
)
from editpulse.lineage import materialize
from editpulse.operators.enrich import PAGE_KEYS, enrich, filter_not_null
from editpulse.operators.windows import (
    split_into_range_blocks,
    aggregate_per_minute,
    with_running_extreme,
)
from editpulse.settings import ADMITTED_TYPES, ARTICLE_NAMESPACE, FEED_TIMEOUT_SECONDS

DELAY_CHOICES = (1, 5, 10, 20, 60, 240)


def count_event_faults(events: DataFrame) -> DataFrame:
    """Count typed events per project for each data quality issue that affects the gold tables."""
    old_length = col("length.old")
    new_length = col("length.new")
    event_type = col("type")
    is_non_article = col("namespace") != ARTICLE_NAMESPACE
    fault_conditions = {
        "no_time": col("ts").isNull(),
        "future_time": col("ts") > col("received_at"),
        "no_host": coalesce("server_name", lit("")) == "",
        "no_title": coalesce("title", lit("")) == "",
        "no_bot_flag": col("bot").isNull(),
        "no_length": new_length.isNull()
        | ((event_type == "edit") & old_length.isNull()),
        "not_article_edit": event_type.isNull()
        | ~event_type.isin(*ADMITTED_TYPES)
        | is_non_article,
    }
    counts = [
        count_if(condition).alias(name) for name, condition in fault_conditions.items()
    ]
    return enrich(events).groupBy("project").agg(count("*").alias("n_rows"), *counts)


def find_outage_gaps(
    feed: DataFrame, timeout_seconds: int = FEED_TIMEOUT_SECONDS
) -> DataFrame:
    """Find gaps between feed messages that exceed the timeout.

    Such a gap cannot fit inside a timeout-sized bucket, so each bucket is aggregated to its first
    and last arrival before sorting.
    """
    buckets = feed.groupBy(
        epoch_period("received_at", timeout_seconds).alias("slot")
    ).agg(
        F.min("received_at").alias("gap_end"),
        F.max("received_at").alias("last_arrival"),
    )
    with_gap_start = with_running_extreme(
        materialize(buckets),
        "gap_start",
        F.max,
        col("last_arrival"),
        keys=[],
        order=col("slot") * timeout_seconds,
        block_size=SECONDS_PER_DAY,
    )
    gaps = with_gap_start.select(
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
    )
    return gaps.filter(col("gap_seconds") > timeout_seconds)


def count_watermark_drops(
    edits: DataFrame, delays: Sequence[int] = DELAY_CHOICES
) -> DataFrame:
    """Count the edits each watermark delay would drop, assuming a one-minute trigger interval."""
    arrivals = edits.groupBy(
        epoch_minute("received_at").alias("arrival"), epoch_minute("ts").alias("minute")
    ).agg(count("*").alias("edits"))
    with_max_event_time = with_running_extreme(
        materialize(arrivals),
        "front",
        F.max,
        col("minute"),
        keys=[],
        order=col("arrival"),
        block_size=MINUTES_PER_DAY,
    )
    minutes_late = col("front") - (col("minute") + 1)
    delay_metrics = (
        struct(
            lit(delay).alias("delay_minutes"),
            F.sum("edits").alias("timed_rows"),
            F.sum(when(minutes_late >= delay, col("edits"))).alias("lost_rows"),
        )
        for delay in delays
    )
    totals = with_max_event_time.agg(array(*delay_metrics).alias("outcomes")).select(
        inline("outcomes")
    )
    return totals.fillna(0).withColumn(
        "lost_share", try_divide("lost_rows", "timed_rows")
    )


def reconcile_gold_counts(activity: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the hours and projects where ``by_project`` counts differ from the recorded edits.

    Minutes after the gold table's latest window are still open and are excluded. A negative
    ``missing_edits`` means the table has more edits than were recorded.
    """
    gold_counts = activity.select(
        "project",
        epoch_minute("window.start").alias("minute"),
        col("edits").alias("gold_edits"),
    )
    recorded_counts = aggregate_per_minute(edits, ["project"]).withColumnRenamed(
        "edits", "recorded_edits"
    )
    closed_counts = recorded_counts.filter(
        col("minute") <= gold_counts.agg(F.max("minute")).scalar()
    )
    totals = (
        closed_counts.unionByName(gold_counts, allowMissingColumns=True)
        .groupBy(
            hour_start(floor_div("minute", MINUTES_PER_HOUR)).alias("hour_start"),
            "project",
        )
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("recorded_edits", "gold_edits")
            )
        )
        .withColumn("missing_edits", col("recorded_edits") - col("gold_edits"))
    )
    return totals.filter(col("missing_edits") != 0)


def compute_length_chain_breaks(edits: DataFrame) -> DataFrame:
    """Compute each project's share of edits whose old length matches no predecessor's new length.

    A break indicates a missing intermediate edit. Edits with equal timestamps are unordered, so
    any edit at the same timestamp or at the page's previous timestamp can be the predecessor.
    """
    keys = ["page_title", "project"]
    ts_micros = unix_micros("ts")
    distinct_changes = (
        filter_not_null(edits, *PAGE_KEYS)
        .groupBy(
            *PAGE_KEYS,
            "ts",
            col("length.old").alias("old"),
            col("length.new").alias("new")
        )
        .agg(count("*").alias("edits"))
    )
    changes = split_into_range_blocks(distinct_changes, keys, ts_micros)
    with_previous = with_running_extreme(
        changes, "previous", F.max, struct("ts", "new"), keys=keys, order=ts_micros
    )

    # Most edits match ``previous.new``, so only the mismatches go through the anti joins.
    lookup_key = struct(
        "page_title", "old", "ts", col("previous.ts").alias("previous_ts")
    )
    mismatch_key = when(~col("old").eqNullSafe(col("previous.new")), lookup_key).alias(
        "doubt"
    )
    checked_counts = materialize(
        filter_not_null(with_previous, "old", "previous")
        .groupBy("project", mismatch_key)
        .agg(F.sum("edits").alias("edits"))
    )
    breaks = filter_not_null(checked_counts, "doubt").select(
        "project", "doubt.*", "edits"
    )
    for ts_col in ("ts", "previous_ts"):
        join_keys = [*PAGE_KEYS, ts_col, "old"]
        breaks = breaks.join(
            changes.select(*PAGE_KEYS, "ts", "new").toDF(*join_keys), join_keys, "anti"
        )
    totals = (
        checked_counts.select("project", "edits", lit(0).alias("breaks"))
        .union(breaks.select("project", lit(0), "edits"))
        .groupBy("project")
        .agg(F.sum("edits").alias("checked"), F.sum("breaks").alias("breaks"))
    )
    return totals.withColumn("break_share", col("breaks") / col("checked"))
