"""Dashboard panel queries over the gold tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    unix_seconds,
)

from editpulse.functions.clock import SECONDS_PER_MINUTE, utc_wall_clock
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.ranking import top_pages_order, get_global_top_n
from editpulse.settings import PANEL_ROWS, TIMELINE_MINUTES

TIMELINE_COLUMNS = ("window", "project", "edits")


@dataclass(frozen=True)
class TablePanel:
    """A panel's columns and sort order: window and ``measure`` descending, ``keys`` ascending."""

    columns: tuple[str, ...]
    measure: str
    keys: tuple[str, ...]


# Panel definitions, keyed by source gold table.
TABLE_PANELS = {
    "top_pages": TablePanel(
        columns=("window_start", "project", "page_title", "edits"),
        measure="edits",
        keys=("project", "page_title"),
    ),
    "spikes": TablePanel(
        columns=("window_start", "project", "edits_1m", "edits_10m", "ratio"),
        measure="ratio",
        keys=("project",),
    ),
    "crosslang": TablePanel(
        columns=("window_start", "page_title", "projects", "total_edits", "n_projects"),
        measure="total_edits",
        keys=("page_title",),
    ),
}


def with_window_start(df: DataFrame) -> DataFrame:
    """Add ``window_start`` as a timezone-naive UTC timestamp if a ``window`` column exists."""
    if "window" not in df.columns:
        return df
    return df.withColumn("window_start", utc_wall_clock("window.start"))


def get_latest_rows(
    df: DataFrame, panel: TablePanel, limit: int = PANEL_ROWS
) -> DataFrame:
    """Return a table panel's top rows, ranked in ``pos``, skipping any missing columns."""
    flat_df = with_window_start(df)
    columns = [name for name in panel.columns if name in flat_df.columns]
    order = [desc(name) for name in ("window_start", panel.measure) if name in columns]
    order += [asc_nulls_last(name) for name in panel.keys if name in columns]
    return get_global_top_n(
        flat_df.select(*columns), order or [lit(True)], limit if columns else 0
    )


def get_top_pages_over_lookback(
    pages: DataFrame, minutes: int, limit: int = PANEL_ROWS
) -> DataFrame:
    """Return the most edited pages over a lookback ending with the latest ``top_pages`` window.

    Only contiguous, non-overlapping windows are summed to avoid double counting. The lookback is
    therefore rounded up to whole windows.
    """
    start = unix_seconds("window.start")
    end = unix_seconds("window.end")
    age = pages.agg(F.max(end)).scalar() - end
    disjoint_windows = pages.filter(
        (age < minutes * SECONDS_PER_MINUTE) & (age % (end - start) == 0)
    )
    totals = disjoint_windows.groupBy(*PAGE_KEYS).agg(F.sum("edits").alias("edits"))
    return get_global_top_n(totals, top_pages_order(), limit)


def get_latest_minutes(activity: DataFrame, limit: int = TIMELINE_MINUTES) -> DataFrame:
    """Return the latest distinct ``window_start`` values among rows with a non-null project."""
    minutes = (
        with_window_start(filter_not_null(activity, "project"))
        .select("window_start")
        .distinct()
    )
    return minutes.orderBy(desc("window_start")).limit(limit)


def build_timeline_cells(
    activity: DataFrame,
    recent_activity: DataFrame | None = None,
    minutes: int = TIMELINE_MINUTES,
) -> DataFrame:
    """Return zero-filled edit counts for every known project in each of the latest minutes.

    Args:
        activity: The ``by_project`` gold table, or only its projects if ``recent_activity`` is set.
        recent_activity: A subset of that table containing the latest minutes, to reduce the scan.
    """
    recent_activity = activity if recent_activity is None else recent_activity
    latest_minutes = get_latest_minutes(recent_activity, minutes)
    time_axis = latest_minutes.agg(sort_array(collect_list("window_start"))).scalar()
    grid = (
        filter_not_null(activity, "project")
        .select("project")
        .distinct()
        .withColumn("axis", time_axis)
        .select("project", posexplode("axis").alias("index", "window_start"))
    )
    counts = (
        with_window_start(recent_activity)
        .join(latest_minutes, "window_start", "semi")
        .groupBy("window_start", "project")
        .agg(F.sum("edits").alias("edits"))
    )
    return grid.join(counts, ["window_start", "project"], "left").select(
        "window_start",
        "project",
        coalesce("edits", lit(0)).alias("edits"),
        (col("index") + 1).alias("pos"),
    )


def compute_timeline_totals(cells: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Return edit totals and time ranges per lookback and project from ``build_timeline_cells``."""
    cells_with_age = cells.withColumn(
        "age", cells.agg(F.max("pos")).scalar() - col("pos")
    )
    exploded = cells_with_age.withColumn(
        "lookback_minutes", explode(lit(list(lookbacks)))
    )
    return (
        exploded.filter(col("age") < col("lookback_minutes"))
        .groupBy("lookback_minutes", "project")
        .agg(
            F.sum("edits").alias("edits"),
            F.min("window_start").alias("oldest_shown"),
            F.max("window_start").alias("newest_shown"),
        )
    )


def timeline_matrix(cells: DataFrame) -> DataFrame:
    """Pivot timeline cells for charting: one row per minute, oldest first, one column per project.

    The pivot fails if the project count exceeds ``spark.sql.pivotMaxValues``. The long-format
    output of ``build_timeline_cells`` has no such limit.
    """
    labelled = cells.withColumn("series", concat(lit("_"), F.hex("project")))
    pivoted = labelled.groupBy("window_start").pivot("series").sum("edits")
    projects = [bytes.fromhex(label[1:]).decode() for label in pivoted.columns[1:]]
    sorted_df = pivoted.coalesce(1).sortWithinPartitions("window_start")
    return sorted_df.toDF(*_disambiguate_column_names(["window_start", *projects]))


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Add numeric suffixes to case-insensitive duplicates, which cannot be written to files."""
    seen, result = set(), []
    for name in names:
        label, suffix = name, 1
        while label.lower() in seen:
            suffix += 1
            label = f"{name} ({suffix})"
        seen.add(label.lower())
        result.append(label)
    return result
