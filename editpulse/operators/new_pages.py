"""Measure follow-up edits in the first minutes after a page is created.

Joining creations to edits would cause a join explosion on busy pages. Instead, rows are assigned to
slots: tumbling windows as long as the follow-up period. All follow-ups to a creation fall within a
frame made of its slot and the next, so one sweep-line pass counts them for all of its creations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
    zeroifnull,
)

from editpulse.functions.clock import MICROS_PER_MINUTE, floor_div
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.settings import WINDOW_MINUTES

_FRAME_KEYS = ["page_title", "project", "frame_start"]
_RUNNING_TOTAL_COLUMNS = ("followups", "editors")

# Running totals are partitioned into this many buckets per slot to limit skew from a hot page.
_BUCKETS_PER_SLOT = 600


def select_creations_and_edits(edits: DataFrame) -> DataFrame:
    """Select page creations and edits, with the columns needed to count follow-ups."""
    page_events = filter_not_null(edits, *PAGE_KEYS).filter(
        col("type").isin("new", "edit")
    )
    return page_events.select(
        "ts", *PAGE_KEYS, "user", (col("type") == "new").alias("creates")
    )


def aggregate_by_slot(
    page_events: DataFrame, followup_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Count ``select_creations_and_edits`` rows per page, user, event type and time (``clock``).

    Grouping by slot lets a streaming query emit all of a slot's rows together.
    """
    slot = window("ts", f"{followup_minutes} minutes")
    event_micros = unix_micros("ts").alias("clock")
    counts = page_events.groupBy(slot, *PAGE_KEYS, "user", "creates", event_micros).agg(
        count("*").alias("edits")
    )
    return counts.withColumn("slot_start", unix_micros("window.start")).drop("window")


def select_creation_frames(
    slots: DataFrame, followup_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Select ``aggregate_by_slot`` rows in the few frames whose first slot contains a creation.

    Adds each row's ``offset`` from the frame start, in microseconds.
    """
    slot_start = col("slot_start")
    frames = (
        slots.filter("creates")
        .select(*PAGE_KEYS, slot_start.alias("frame_start"))
        .distinct()
    )
    frame_slots = array(
        col("frame_start"), col("frame_start") + followup_minutes * MICROS_PER_MINUTE
    )
    frame_rows = slots.join(
        frames.withColumn("slot_start", explode(frame_slots)),
        [*PAGE_KEYS, "slot_start"],
    )
    return frame_rows.withColumn("offset", col("clock") - col("frame_start"))


def followups(frames: DataFrame, followup_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Count each creation's follow-up edits and distinct editors other than the creator.

    Expects complete frames from ``select_creation_frames``.
    """
    period_micros = followup_minutes * MICROS_PER_MINUTE
    offset = col("offset")
    creations = frames.filter(col("creates") & (offset < period_micros))
    edits = frames.filter(~col("creates"))

    # An editor counts toward creations with an offset <= `until` or >= `since`.
    editor_bounds = (
        filter_not_null(edits, "user")
        .groupBy(*_FRAME_KEYS, "user")
        .agg(
            coalesce(F.max(when(offset < period_micros, offset)), lit(-1)).alias(
                "until"
            ),
            F.min(
                when(offset >= period_micros, offset - period_micros).otherwise(
                    period_micros
                )
            ).alias("since"),
        )
    )
    until, since = col("until"), col("since")
    edit_deltas = _interval_deltas(
        offset - period_micros, offset, col("edits"), "followups"
    )
    editor_deltas = _interval_deltas(
        lit(0), until, lit(1), "editors"
    ) + _interval_deltas(
        greatest(since, until + 1), lit(period_micros), lit(1), "editors"
    )
    sweep_points = creations.select(*_FRAME_KEYS, "offset", "creates", "user")
    for df, deltas in ((edits, edit_deltas), (editor_bounds, editor_deltas)):
        delta_rows = df.select(*_FRAME_KEYS, inline(array(*deltas)))
        sweep_points = sweep_points.unionByName(delta_rows, allowMissingColumns=True)

    offset_deltas = sweep_points.groupBy(*_FRAME_KEYS, "offset").agg(
        F.max("creates").alias("creates"),
        F.min("user").alias("user"),
        *(zeroifnull(F.sum(name)).alias(name) for name in _RUNNING_TOTAL_COLUMNS),
    )
    running_totals = _compute_running_totals(
        offset_deltas, period_micros // _BUCKETS_PER_SLOT
    )
    creator_followed_up = when((offset <= until) | (offset >= since), 1).otherwise(0)
    return (
        running_totals.filter("creates")
        .join(editor_bounds, [*_FRAME_KEYS, "user"], "left")
        .select(
            *PAGE_KEYS,
            timestamp_micros(col("frame_start") + offset).alias("created_ts"),
            col("user").alias("creator"),
            "followups",
            (col("editors") - creator_followed_up).alias("other_editors"),
        )
    )


def _compute_running_totals(deltas: DataFrame, bucket_micros: int) -> DataFrame:
    """Compute cumulative sums within each bucket, seeded with the totals of preceding buckets."""
    bucketed = deltas.withColumn("part", floor_div("offset", bucket_micros))
    preceding_window = (
        Window.partitionBy(*_FRAME_KEYS)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    initial_totals = bucketed.groupBy(*_FRAME_KEYS, "part").agg(
        *(
            F.sum(F.sum(name)).over(preceding_window).alias(name)
            for name in _RUNNING_TOTAL_COLUMNS
        )
    )
    cumulative_window = Window.partitionBy(*_FRAME_KEYS, "part").orderBy(
        asc_nulls_first("offset")
    )
    seeded = bucketed.unionByName(initial_totals, allowMissingColumns=True)
    return seeded.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in _RUNNING_TOTAL_COLUMNS}
    )


def _interval_deltas(
    start: Column, end: Column, amount: Column, output_col: str
) -> list[Column]:
    """Return the two deltas that add ``amount`` to offsets from ``start`` to ``end`` inclusive."""
    return [
        struct(start.cast("long").alias("offset"), amount.alias(output_col)),
        struct((end + 1).cast("long").alias("offset"), (-amount).alias(output_col)),
    ]
