"""Gold table aggregations over a watermarked stream of edits.

Each is a single stateful aggregation with map-side combining, so a hot key reaches the state store
as one row per input partition and window, and state is evicted when a window closes. None is built
on finalized per-minute aggregates, because a row that is too late for its one-minute window still
counts toward the sliding windows that remain open.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    count,
    count_if,
    size,
    sort_array,
    window,
)

from editpulse.functions.clock import epoch_minute, make_window
from editpulse.functions.spike_rule import is_spike, spike_ratio, spike_score
from editpulse.operators.sites import with_site
from editpulse.settings import GoldRules


def compute_project_activity(edits: DataFrame) -> DataFrame:
    """Compute edit count, approximate distinct pages and bot share per minute and project."""
    return edits.groupBy(window("ts", "1 minute"), "project").agg(
        count("*").alias("edits"),
        approx_count_distinct("page_title").alias("unique_pages"),
        _bots_share(),
    )


def spike_alerts(edits: DataFrame, rules: GoldRules) -> DataFrame:
    """Detect spikes in each project's per-minute edit count.

    A single aggregation counts both the sliding window and its last minute, which avoids joining
    two aggregations. Rows with a null project advance the watermark but never trigger an alert.
    """
    last_minute = epoch_minute("window.end") - 1
    is_recent = col("project").isNotNull() & (col("minute") == last_minute)
    counts = (
        edits.select(
            _sliding_window(rules), "project", epoch_minute("ts").alias("minute")
        )
        .groupBy("window", "project")
        .agg(count_if(is_recent).alias("edits_1m"), count("*").alias("edits_10m"))
    )
    return counts.filter(is_spike("edits_1m", "edits_10m", rules)).select(
        make_window(last_minute, 1),
        "project",
        "edits_1m",
        "edits_10m",
        spike_ratio("edits_1m", "edits_10m", rules).alias("ratio"),
        spike_score("edits_1m", "edits_10m", rules).alias("score"),
    )


def cross_language_pages(
    counts: DataFrame, rules: GoldRules, window_filter: Column
) -> DataFrame:
    """Find titles edited in multiple projects per sliding window, from ``SharedTitleFilter`` output.

    ``window_filter`` determines whether a row counts toward a ``window`` that contains it.
    """
    windowed = counts.select("*", _sliding_window(rules)).filter(window_filter)
    titles = windowed.groupBy("page_title", "window").agg(
        sort_array(collect_set("project")).alias("projects"),
        F.sum("edits").alias("total_edits"),
    )
    title_stats = titles.withColumn("n_projects", size("projects"))
    return title_stats.filter(col("n_projects") >= rules.min_projects)


def compute_language_activity(edits: DataFrame, site_directory: DataFrame) -> DataFrame:
    """Count edits per minute, language and site family. Unmatched sites are grouped under nulls."""
    enriched = with_site(edits, site_directory)
    return enriched.groupBy(window("ts", "1 minute"), "lang", "family").agg(
        count("*").alias("edits"),
        _bots_share(),
        count_if(col("server_name").isNull()).alias("fallback_edits"),
    )


def _bots_share() -> Column:
    return (count_if("bot") / count("*")).alias("bots_share")


def _sliding_window(rules: GoldRules) -> Column:
    return window("ts", f"{rules.window_minutes} minutes", "1 minute")
