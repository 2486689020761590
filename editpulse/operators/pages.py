"""Rank pages by edit activity per sliding window, per lookback period and hour over hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc, col, count_if, desc, inline, lit, struct

from editpulse.functions.clock import (
    epoch_minute,
    hour_start,
    minute_start,
    make_window,
)
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.ranking import top_pages_order, top_per_group
from editpulse.operators.windows import (
    explode_windows,
    aggregate_per_hour,
    aggregate_per_minute,
    count_sliding_edits,
    sliding_runs,
    with_trailing_sums,
)
from editpulse.settings import DEFAULT_RULES, PANEL_ROWS, GoldRules

LOOKBACK_MINUTES = (10, 60, 360, 1440)


def count_page_minutes(edits: DataFrame) -> DataFrame:
    """Count ``edits`` and ``bot_edits`` per page and minute, the basis for all gold tables."""
    return aggregate_per_minute(edits, PAGE_KEYS, bot_edits=count_if("bot"))


def compute_page_activity(
    counts: DataFrame, rules: GoldRules = DEFAULT_RULES, tasks: int | None = None
) -> DataFrame:
    """Build the ``top_pages`` gold table, grouped by date, from ``count_page_minutes`` output."""
    window_minutes = rules.window_minutes
    windows = count_sliding_edits(
        counts, PAGE_KEYS, window_minutes, grouped_by_date=True, tasks=tasks
    )
    return windows.select(
        make_window("start_minute", window_minutes), *PAGE_KEYS, "edits"
    )


def top_pages_per_window(
    edits: DataFrame, limit: int = PANEL_ROWS, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return the most edited pages in each sliding window, with their share of its edits.

    A page outside the top N for a run of windows cannot be in the top N for any window in that run.
    Pruning before exploding the runs bounds the row count by time range rather than edit volume.
    """
    counts = aggregate_per_minute(edits, PAGE_KEYS)
    runs = sliding_runs(counts, PAGE_KEYS, rules.window_minutes)
    candidate_runs = top_per_group(
        runs, ["first_start", "last_start"], top_pages_order(), limit
    )
    windows = explode_windows(candidate_runs, PAGE_KEYS)
    top_pages = top_per_group(windows, ["start_minute"], top_pages_order(), limit)
    minute_totals = counts.groupBy("minute").agg(F.sum("edits").alias("edits"))
    window_totals = count_sliding_edits(minute_totals, [], rules.window_minutes)
    return top_pages.join(
        window_totals.withColumnRenamed("edits", "total"), "start_minute"
    ).select(
        minute_start("start_minute").alias("window_start"),
        "pos",
        *PAGE_KEYS,
        "edits",
        (col("edits") / col("total")).alias("window_share"),
    )


def top_pages_by_lookback(
    edits: DataFrame,
    lookbacks: Sequence[int] = LOOKBACK_MINUTES,
    limit: int = PANEL_ROWS,
) -> DataFrame:
    """Return the most edited pages for each lookback period ending at the latest edit's minute."""
    latest_minute = edits.agg(F.max(epoch_minute("ts"))).first()[0]
    age_minutes = lit(latest_minute).cast("long") - epoch_minute("ts")
    page_stats = (
        edits.filter(age_minutes < max(lookbacks))
        .groupBy(*PAGE_KEYS)
        .agg(
            F.max("ts").alias("last_ts"),
            array(
                *(
                    struct(
                        lit(n).alias("lookback_minutes"),
                        count_if(age_minutes < n).alias("edits"),
                    )
                    for n in lookbacks
                )
            ).alias("periods"),
        )
    )
    lookback_counts = page_stats.select(
        *PAGE_KEYS, "last_ts", inline("periods")
    ).filter(col("edits") > 0)
    top_pages = top_per_group(
        lookback_counts, ["lookback_minutes"], top_pages_order(), limit
    )
    return top_pages.select("lookback_minutes", "pos", *PAGE_KEYS, "edits", "last_ts")


def trending_pages(edits: DataFrame, limit: int = 10) -> DataFrame:
    """Return the pages with the largest hour-over-hour increase in edits, per hour and project."""
    counts = aggregate_per_hour(filter_not_null(edits, *PAGE_KEYS), PAGE_KEYS)
    hourly_gains = (
        with_trailing_sums(counts, PAGE_KEYS, step="hour", both_hours=("edits", 2))
        .withColumn("prev_edits", col("both_hours") - col("edits"))
        .withColumn("gain", col("edits") - col("prev_edits"))
        .filter(col("gain") > 0)
    )
    sort_order = [desc("gain"), desc("edits"), asc("page_title")]
    return top_per_group(hourly_gains, ["hour", "project"], sort_order, limit).select(
        hour_start("hour").alias("hour_start"),
        "project",
        "pos",
        "page_title",
        "edits",
        "prev_edits",
        "gain",
    )
