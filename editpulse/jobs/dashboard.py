"""Publish dashboard panels from the gold tables as small tables that any front end can display."""

import logging
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, count, lit, zeroifnull

from editpulse.functions.clock import epoch_minute
from editpulse.jobs.mending import find_unreadable_files
from editpulse.operators import panels
from editpulse.session import run_concurrently
from editpulse.settings import (
    DASHBOARD_TABLES,
    MAX_PANEL_ROWS,
    MIN_PANEL_ROWS,
    PANEL_ROWS,
    TIMELINE_MINUTES,
    require_at_least,
)
from editpulse.sources.gold import WINDOW_DATE, GoldTable, Snapshot
from editpulse.sources.published import VersionedTable, empty_table

_log = logging.getLogger(__name__)


def build_table_panel(
    table: GoldTable, rows: int = PANEL_ROWS, snapshot: Snapshot | None = None
) -> DataFrame:
    """Return the latest rows of ``top_pages``, ``spikes`` or ``crosslang``."""
    recent_df = table.newest(lambda df: df.limit(rows).count() == rows, snapshot)
    return panels.get_latest_rows(recent_df, panels.TABLE_PANELS[table.name], rows)


def timeline(
    table: GoldTable,
    minutes: int = TIMELINE_MINUTES,
    snapshot: Snapshot | None = None,
    projects_df: DataFrame | None = None,
) -> DataFrame:
    """Return the timeline cells for ``by_project``, or no rows if a required column is missing.

    If ``projects_df`` is omitted, the projects are found with a full table scan.
    """
    activity_df = table.read(snapshot)
    if not set(panels.TIMELINE_COLUMNS) <= set(activity_df.columns):
        return panels.build_timeline_cells(empty_table(table.spark, table.schema))
    recent_df = table.newest(
        lambda df: panels.get_latest_minutes(df, minutes).count() == minutes, snapshot
    )
    return panels.build_timeline_cells(
        activity_df if projects_df is None else projects_df, recent_df, minutes
    )


def lookback_pages(table: GoldTable, minutes: int, rows: int = PANEL_ROWS) -> DataFrame:
    """Return the most edited pages in ``top_pages`` over a lookback from its latest window end."""
    span_minutes = zeroifnull(
        F.max(epoch_minute("window.end")) - F.min(epoch_minute("window.start"))
    )
    recent_df = table.newest(lambda df: df.agg(span_minutes).first()[0] >= minutes)
    return panels.get_top_pages_over_lookback(recent_df, minutes, rows)


class _DateSummary(NamedTuple):
    stamp: str | None
    n_rows: int = 0
    projects: Sequence[str] = ()


class Dashboard:
    """Publishes panels built from the gold tables as tables under ``panel_dir``.

    Reuse one instance across refreshes. It caches each date partition's row count and projects, so
    it reads only changed or displayed partitions, and it cleans up the panel versions it replaces.

    Args:
        lookback_minutes: Number of most recent minutes shown in the timeline.
        pages_lookback_minutes: If set, also publish ``lookback_pages``, the most edited pages over
            this many minutes.
        skip_unreadable: Skip unreadable files and list them by table in ``skipped``. Since any
            partition can become corrupt, each refresh then requires full table scans.
    """

    def __init__(
        self,
        spark: SparkSession,
        gold_dir: str,
        panel_dir: str,
        rows: int = PANEL_ROWS,
        lookback_minutes: int = TIMELINE_MINUTES,
        pages_lookback_minutes: int | None = None,
        skip_unreadable: bool = False,
    ) -> None:
        if not MIN_PANEL_ROWS <= rows <= MAX_PANEL_ROWS:
            raise ValueError(
                f"a panel has {MIN_PANEL_ROWS} to {MAX_PANEL_ROWS} rows, not {rows}"
            )
        require_at_least(
            1, lookback=lookback_minutes, pages_lookback=pages_lookback_minutes
        )
        self.skipped: dict[str, list[str]] = {}
        self._spark = spark
        self._rows = rows
        self._lookback = lookback_minutes
        self._pages_lookback = pages_lookback_minutes
        self._skip_unreadable = skip_unreadable
        self._gold = {
            name: GoldTable(spark, gold_dir, name, skip_unreadable)
            for name in DASHBOARD_TABLES
        }
        self._dates: dict[str, dict[str | None, _DateSummary]] = {
            name: {} for name in self._gold
        }
        self._panels = {
            name: VersionedTable(spark, f"{panel_dir}/{name}")
            for name in (
                "timeline",
                "timeline_matrix",
                "lookback_pages",
                *panels.TABLE_PANELS,
            )
        }

    def refresh(self) -> DataFrame:
        """Publish all panels and return each gold table's row count and displayed window range."""
        status_dfs = run_concurrently(
            self._spark, self._refresh_with_status, DASHBOARD_TABLES
        )
        return reduce(DataFrame.unionByName, status_dfs)

    def refresh_panel(self, table_name: str) -> DataFrame:
        """Publish and return one gold table's panel. The timeline is also published as a matrix."""
        table = self._gold[table_name]
        if self._skip_unreadable:
            self.skipped[table_name] = find_unreadable_files(table)
            for file in self.skipped[table_name]:
                _log.warning("skipping an unreadable file of %s: %s", table_name, file)
        snapshot = table.snapshot()
        self._summarize_changed_dates(table, snapshot)
        if table_name == "by_project":
            return self._refresh_timeline(table, snapshot)
        if table_name == "top_pages" and self._pages_lookback:
            self._publish(
                "lookback_pages",
                lookback_pages(table, self._pages_lookback, self._rows),
            )
        return self._publish(table_name, build_table_panel(table, self._rows, snapshot))

    def panel(self, name: str) -> DataFrame:
        """Read a panel as of the last refresh."""
        return self._panels[name].read()

    def table_rows(self, table_name: str) -> int:
        """Return a gold table's row count as of the last refresh."""
        return sum(summary.n_rows for summary in self._dates[table_name].values())

    def _refresh_with_status(self, table_name: str) -> DataFrame:
        panel_df = self.refresh_panel(table_name)
        window_start = (
            col("window_start") if "window_start" in panel_df.columns else lit(None)
        )
        return panel_df.agg(
            lit(table_name).alias("gold_table"),
            lit(self.table_rows(table_name)).cast("long").alias("table_rows"),
            F.max(window_start.cast("timestamp_ntz")).alias("newest_shown"),
            F.min(window_start.cast("timestamp_ntz")).alias("oldest_shown"),
        )

    def _refresh_timeline(self, table: GoldTable, snapshot: Snapshot) -> DataFrame:
        projects = {
            name
            for summary in self._dates[table.name].values()
            for name in summary.projects
        }
        projects_df = self._spark.createDataFrame(
            pa.table({"project": pa.array(projects, pa.string())})
        )
        cells_df = self._publish(
            "timeline", timeline(table, self._lookback, snapshot, projects_df)
        )
        can_pivot = len(projects) <= int(
            self._spark.conf.get("spark.sql.pivotMaxValues")
        )
        if not can_pivot:
            _log.warning(
                "%d projects are too many for a matrix; use the timeline", len(projects)
            )
        self._publish(
            "timeline_matrix",
            panels.timeline_matrix(cells_df if can_pivot else cells_df.limit(0)),
        )
        return cells_df

    def _summarize_changed_dates(self, table: GoldTable, snapshot: Snapshot) -> None:
        df = table.read(snapshot)
        stamps = None if self._skip_unreadable else table.stamps(snapshot)
        if stamps is None:
            summaries, changed_dates, date_col = (
                {None: _DateSummary(None)},
                [None],
                lit(None),
            )
        else:
            cache = self._dates[table.name]
            date_col = col(WINDOW_DATE).cast("string")
            changed_dates = [
                key
                for key in stamps
                if key not in cache or cache[key].stamp != stamps[key]
            ]
            summaries = {key: cache.get(key) for key in stamps}
            summaries |= {key: _DateSummary(stamps[key]) for key in changed_dates}
            df = df.filter(date_col.isin(changed_dates))
        if changed_dates:
            needs_projects = table.name == "by_project" and "project" in df.columns
            projects_agg = collect_set("project") if needs_projects else array()
            for key, n_rows, projects in (
                df.groupBy(date_col).agg(count("*"), projects_agg).collect()
            ):
                summaries[key] = summaries[key]._replace(
                    n_rows=n_rows, projects=projects
                )
        self._dates[table.name] = summaries

    def _publish(self, name: str, rows: DataFrame) -> DataFrame:
        self._panels[name].replace(rows)
        return self._panels[name].read()
