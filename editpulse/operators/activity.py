"""Project activity metrics: per-minute counts, rollups and comparisons with earlier periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    grouping,
    inline,
    lit,
    try_divide,
)

from editpulse.functions.clock import (
    HOURS_PER_DAY,
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    floor_div,
    hour_start,
    minute_start,
    rollup_periods,
    make_window,
)
from editpulse.lineage import materialize
from editpulse.operators.enrich import filter_not_null
from editpulse.operators.windows import (
    aggregate_per_hour,
    aggregate_per_minute,
    count_sliding_edits,
    with_running_extreme,
    with_trailing_sums,
)
from editpulse.settings import DEFAULT_RULES, GoldRules


def compute_project_activity(counts: DataFrame) -> DataFrame:
    """Build the ``by_project`` gold table from the output of ``count_page_minutes``.

    The input has one row per page and minute, so a plain count gives the exact distinct page count.
    """
    minute_totals = counts.groupBy("minute", "project").agg(
        F.sum("edits").alias("edits"),
        count("page_title").alias("unique_pages"),
        (F.sum("bot_edits") / F.sum("edits")).alias("bots_share"),
    )
    return minute_totals.select(
        make_window("minute", 1), "project", "edits", "unique_pages", "bots_share"
    )


def compute_project_baseline(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each project's edit count and per-minute mean for every non-empty sliding window."""
    window_minutes = rules.window_minutes
    return count_sliding_edits(
        aggregate_per_minute(edits, ["project"]), ["project"], window_minutes
    ).select(
        minute_start("start_minute").alias("window_start"),
        minute_start(col("start_minute") + window_minutes).alias("window_end"),
        "project",
        col("edits").alias("edits_10m"),
        (col("edits") / window_minutes).alias("mean_per_minute"),
    )


def roll_up_activity(edits: DataFrame) -> DataFrame:
    """Roll up activity by hour, day and all time, both per project and across all projects."""
    counts = aggregate_per_minute(edits, ["project"], bot_edits=count_if("bot"))
    minute_totals = counts.groupingSets(
        [["minute", "project"], ["minute"]], "minute", "project"
    ).agg(
        (grouping("project") == 1).alias("all_projects"),
        F.sum("edits").alias("edits"),
        F.sum("bot_edits").alias("bot_edits"),
    )
    periods = minute_totals.select(
        "*", inline(rollup_periods(floor_div("minute", MINUTES_PER_HOUR)))
    )
    return periods.groupBy("grain", "period_start", "all_projects", "project").agg(
        F.sum("edits").alias("edits"),
        (F.sum("bot_edits") / F.sum("edits")).alias("bots_share"),
        count("*").alias("active_minutes"),
        F.max("edits").alias("peak_minute_edits"),
    )


def compute_byte_churn(edits: DataFrame) -> DataFrame:
    """Aggregate bytes added and removed, page creations and minor edits per hour and project."""
    delta = col("delta_bytes")
    counts = aggregate_per_hour(
        edits,
        ["project"],
        sized_edits=count(delta),
        new_pages=count_if(col("type") == "new"),
        minor_edits=count_if("minor"),
        bytes_added=F.sum(greatest(delta, lit(0))),
        bytes_removed=F.sum(greatest(-delta, lit(0))),
    )
    net_bytes = col("bytes_added") - col("bytes_removed")
    return counts.select(
        hour_start("hour").alias("hour_start"), "*", net_bytes.alias("net_bytes")
    ).drop("hour")


def compare_day_over_day(edits: DataFrame) -> DataFrame:
    """Compare each project's hourly edit count with the same hour of the previous day.

    An hour is included only if the feed has data for it on both days, so that the first day and
    outages are not reported as growth or decline.
    """
    counts = materialize(aggregate_per_hour(edits, ["project"]))
    prev_counts = counts.select(
        "project",
        (col("hour") + HOURS_PER_DAY).alias("hour"),
        col("edits").alias("prev_edits"),
    )
    common_hours = counts.select("hour").intersect(prev_counts.select("hour"))
    joined = filter_not_null(counts, "project").join(
        filter_not_null(prev_counts, "project"), ["project", "hour"], "full"
    )
    growth = try_divide(col("edits") - col("prev_edits"), col("prev_edits"))
    return (
        joined.fillna(0, ["edits", "prev_edits"])
        .join(common_hours, "hour", "semi")
        .select(
            hour_start("hour").alias("hour_start"),
            "project",
            "edits",
            "prev_edits",
            growth.alias("growth"),
        )
    )


def find_inactive_periods(
    edits: DataFrame, min_inactive_minutes: int = 10, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Find gaps in each project's edits that follow a high-activity window.

    A gap that extends to the latest edit across all projects is flagged as ``ongoing``.
    """
    counts = materialize(aggregate_per_minute(edits, ["project"]))
    end_of_data = counts.agg(F.max("minute") + 1).scalar()
    active_minutes = with_running_extreme(
        filter_not_null(counts, "project"),
        "next_minute",
        F.min,
        col("minute"),
        keys=["project"],
        order=-col("minute"),
        block_size=MINUTES_PER_DAY,
    )
    active_minutes = with_trailing_sums(
        active_minutes, ["project"], edits_before=("edits", rules.window_minutes)
    )
    gap_start = col("minute") + 1
    gap_end = coalesce("next_minute", end_of_data)
    return active_minutes.select(
        "project",
        minute_start(gap_start).alias("silence_start"),
        minute_start(gap_end).alias("silence_end"),
        (gap_end - gap_start).alias("silent_minutes"),
        "edits_before",
        col("next_minute").isNull().alias("ongoing"),
    ).filter(
        (col("edits_before") >= rules.spike_min_edits)
        & (col("silent_minutes") >= min_inactive_minutes)
    )
