"""Detect titles edited concurrently in multiple projects and track how they spread."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    lead,
    row_number,
    sequence,
    size,
)

from editpulse.functions.clock import (
    epoch_minute,
    minute_start,
    seconds_between,
    make_window,
)
from editpulse.functions.evaluation import with_column_once
from editpulse.functions.titles import normalize_title
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.sites import with_site
from editpulse.operators.windows import aggregate_per_minute, shared_windows
from editpulse.settings import DEFAULT_RULES, GoldRules


def find_cross_language_pages(
    counts: DataFrame, rules: GoldRules = DEFAULT_RULES, tasks: int | None = None
) -> DataFrame:
    """Build the ``crosslang`` gold table from the output of ``count_page_minutes``.

    Titles must match exactly. Edits with a null project count only toward ``total_edits``.
    """
    return _find_cross_project_windows(counts, rules, tasks).select(
        make_window("start_minute", rules.window_minutes),
        "page_title",
        col("members").alias("projects"),
        "total_edits",
        "n_projects",
    )


def find_multilingual_pages(
    edits: DataFrame, site_directory: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Find titles edited in multiple languages within a window, using the site directory."""
    enriched = filter_not_null(
        with_site(filter_not_null(edits, "page_title"), site_directory), "lang"
    )
    windows = shared_windows(
        aggregate_per_minute(enriched, ["page_title", "lang", "site"]),
        ["page_title"],
        "lang",
        rules.window_minutes,
        n_sites=size(collect_set("site")),
        total_edits=F.sum("edits"),
    )
    return windows.select(
        minute_start("start_minute").alias("window_start"),
        "page_title",
        array_join("members", ",").alias("langs"),
        size("members").alias("n_langs"),
        "n_sites",
        "total_edits",
    ).filter(col("n_langs") >= rules.min_projects)


def find_normalized_title_matches(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Find cross-project windows, matching titles regardless of case, spacing or Unicode form."""
    counts = aggregate_per_minute(filter_not_null(edits, *PAGE_KEYS), PAGE_KEYS)
    normalized = with_column_once(counts, "subject", normalize_title(col("page_title")))
    windows = shared_windows(
        normalized.filter(col("subject") != ""),
        ["subject"],
        "project",
        rules.window_minutes,
        spellings=collect_set("page_title"),
        total_edits=F.sum("edits"),
    )
    return windows.select(
        minute_start("start_minute").alias("window_start"),
        array_min("spellings").alias("page_title"),
        size("spellings").alias("n_spellings"),
        size("members").alias("n_projects"),
        "total_edits",
    ).filter(col("n_projects") >= rules.min_projects)


def find_cross_language_episodes(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Merge each title's overlapping or adjacent cross-project windows into episodes.

    Totals come from per-minute counts to avoid double counting across overlapping windows.
    Episodes are exploded into minutes so that an equi-join can be used instead of a range join.
    """
    counts = aggregate_per_minute(filter_not_null(edits, "page_title"), PAGE_KEYS)
    windows = _find_cross_project_windows(counts, rules)
    session_window = F.session_window(
        minute_start("start_minute"), f"{rules.window_minutes} minutes"
    )
    episodes = windows.groupBy("page_title", session_window.alias("span")).agg(
        F.max("n_projects").alias("peak_projects")
    )
    minute_range = sequence(epoch_minute("span.start"), epoch_minute("span.end") - 1)
    episode_minutes = episodes.select(
        "page_title",
        col("span.start").alias("episode_start"),
        col("span.end").alias("episode_end"),
        "peak_projects",
        explode(minute_range).alias("minute"),
    )
    return (
        counts.join(episode_minutes, ["page_title", "minute"])
        .groupBy("page_title", "episode_start", "episode_end")
        .agg(
            F.sum("edits").alias("total_edits"),
            count_distinct("project").cast("int").alias("n_projects"),
            F.max("peak_projects").alias("peak_projects"),
        )
    )


def compute_title_spread(edits: DataFrame) -> DataFrame:
    """Rank the projects sharing each title by first edit time, with their lag behind the first.

    Edits are aggregated to one row per title and project before ranking.
    """
    first_edits = (
        filter_not_null(edits, *PAGE_KEYS)
        .groupBy("page_title", "project")
        .agg(count("*").alias("edits"), F.min("ts").alias("first_ts"))
    )
    title_window = Window.partitionBy("page_title").orderBy("first_ts", "project")
    ranked = first_edits.withColumns(
        {
            "pos": row_number().over(title_window),
            "origin_project": first("project").over(title_window),
            "lag_seconds": seconds_between(
                first("first_ts").over(title_window), "first_ts"
            ),
            "followed": lead("project").over(title_window).isNotNull(),
        }
    )
    return ranked.filter((col("pos") > 1) | col("followed")).drop("followed")


def _find_cross_project_windows(
    counts: DataFrame, rules: GoldRules, tasks: int | None = None
) -> DataFrame:
    windows = shared_windows(
        counts,
        ["page_title"],
        "project",
        rules.window_minutes,
        tasks,
        total_edits=F.sum("edits"),
    )
    project_counts = windows.withColumn("n_projects", size("members"))
    return project_counts.filter(col("n_projects") >= rules.min_projects)
