"""Editor metrics: leaderboards, cross-project activity and suspected bot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    min_by,
    size,
    struct,
)

from editpulse.functions.clock import epoch_minute, minute_start, utc_date
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null, is_human
from editpulse.operators.ranking import get_global_top_n, top_per_group
from editpulse.operators.windows import (
    aggregate_per_minute,
    shared_windows,
    with_trailing_sums,
)
from editpulse.settings import DEFAULT_RULES, PANEL_ROWS, GoldRules


def editor_leaderboard(edits: DataFrame, limit: int = PANEL_ROWS) -> DataFrame:
    """Return the most active editors per UTC date and project, with their share of total edits."""
    group_keys = ["edit_date", "project"]
    dated_edits = filter_not_null(edits, "project").withColumn(
        "edit_date", utc_date("ts")
    )
    totals = dated_edits.groupBy(*group_keys).agg(count("*").alias("total"))
    editor_stats = (
        filter_not_null(dated_edits, "user")
        .groupBy(*group_keys, col("user").alias("editor"))
        .agg(
            count("*").alias("edits"),
            count_if("bot").alias("bot_edits"),
            count_distinct("page_title").alias("n_pages"),
        )
    )
    top_editors = top_per_group(
        editor_stats, group_keys, [desc("edits"), asc("editor")], limit
    )
    return top_editors.join(totals, group_keys).select(
        *group_keys,
        "pos",
        "editor",
        "edits",
        "bot_edits",
        "n_pages",
        (col("edits") / col("total")).alias("edit_share"),
    )


def find_cross_project_editors(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Find human editors who edit the same title in multiple projects within a window.

    Returns the earliest window with the most projects for each editor and title.
    """
    human_edits = filter_not_null(edits.filter(is_human()), "user", *PAGE_KEYS)
    windows = shared_windows(
        aggregate_per_minute(human_edits, ["user", *PAGE_KEYS]),
        ["user", "page_title"],
        "project",
        rules.window_minutes,
        edits=F.sum("edits"),
    ).withColumn("n_projects", size("members"))
    peak_windows = top_per_group(
        windows.filter(col("n_projects") >= rules.min_projects),
        ["user", "page_title"],
        [desc("n_projects"), asc("start_minute")],
        limit=1,
    )
    return peak_windows.select(
        col("user").alias("editor"),
        "page_title",
        minute_start("start_minute").alias("window_start"),
        array_join("members", ",").alias("projects"),
        "n_projects",
        "edits",
    )


def find_suspected_bots(
    edits: DataFrame, limit: int = PANEL_ROWS, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Rank editors never flagged as bots by their peak edit count in a sliding window.

    The earliest peak window always ends on an active minute, so trailing sums find it without
    generating every window. Distinct titles are counted only for the top ``limit`` editors.
    """
    window_minutes = rules.window_minutes
    user_edits = filter_not_null(edits, "user")
    counts = aggregate_per_minute(user_edits, ["user"], bot_edits=count_if("bot"))
    trailing_counts = with_trailing_sums(
        counts, ["user"], pace=("edits", window_minutes)
    )
    editor_stats = trailing_counts.groupBy("user").agg(
        F.max("pace").alias("peak_edits"),
        min_by("minute", struct(-col("pace"), "minute")).alias("peak_end"),
        F.sum("edits").alias("edits"),
        F.sum("bot_edits").alias("bot_edits"),
    )
    suspected_bots = get_global_top_n(
        editor_stats.filter(col("bot_edits") == 0),
        [desc("peak_edits"), asc("user")],
        limit,
    )
    peak_start = col("peak_end") - (window_minutes - 1)
    return (
        user_edits.join(broadcast(suspected_bots), "user")
        .filter(epoch_minute("ts").between(peak_start, col("peak_end")))
        .groupBy("pos", "user", "peak_edits", "peak_end", "edits")
        .agg(count_distinct("page_title").alias("peak_titles"))
        .select(
            "pos",
            col("user").alias("editor"),
            "peak_edits",
            minute_start(peak_start).alias("peak_window"),
            "peak_titles",
            "edits",
        )
    )
