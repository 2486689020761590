"""Run the pipeline end to end: feed to bronze, bronze to gold, gold to dashboard panels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from editpulse.jobs.dashboard import Dashboard
from editpulse.settings import DASHBOARD_TABLES, DEFAULT_RULES, PANEL_ROWS, GoldRules
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.ingest import start_ingest
from editpulse.streaming.runner import run_streams

# Latency does not matter when processing a backlog, so write large files of about 100 MB.
BACKLOG_EVENTS_PER_FILE = 200_000


def catch_up(
    feed: DataFrame,
    root: str,
    tables: Sequence[str] = DASHBOARD_TABLES,
    rules: GoldRules = DEFAULT_RULES,
    panel_rows: int = PANEL_ROWS,
) -> dict[str, DataFrame]:
    """Process new feed messages through every stage and return each table's panel.

    The stages share only the ``bronze``, ``gold`` and ``panels`` directories under ``root``. Each
    stream resumes from its own checkpoint under ``root``, so this can be run on a schedule.
    """
    spark = feed.sparkSession
    bronze, gold, checkpoints = (
        f"{root}/{name}" for name in ("bronze", "gold", "checkpoints")
    )
    dashboard = Dashboard(spark, gold, f"{root}/panels", panel_rows)
    run_streams(
        [start_ingest(feed, bronze, f"{checkpoints}/ingest", BACKLOG_EVENTS_PER_FILE)]
    )
    GoldStreams(gold, checkpoints, rules).run_from_bronze(spark, bronze, tables)
    return {name: dashboard.refresh_panel(name) for name in tables}
