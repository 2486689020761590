"""Plans that populate gold tables and build the dashboard panels from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from editpulse.functions.clock import hour_start
from editpulse.jobs.backfill import backfill_gold, backfill_table
from editpulse.jobs.dashboard import Dashboard, build_table_panel
from editpulse.operators.enrich import enrich, filter_not_null
from editpulse.operators.pages import LOOKBACK_MINUTES
from editpulse.operators.panels import compute_timeline_totals
from editpulse.plans.backfills import backfill_gold_table
from editpulse.plans.definitions import TOP_PAGES_ORDER, EDIT_CTES
from editpulse.plans.side_streams import DELIVERY_HOURS
from editpulse.settings import StreamSettings
from editpulse.sources.captures import read_edits, read_table
from editpulse.sources.folders import Folder
from editpulse.sources.gold import flatten_gold_rows
from editpulse.sources.workspace import scratch_path
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.replay import inbox

_REFRESH_LOG_SCHEMA = """
    block_start timestamp, lookback_minutes int, project string, edits long,
    oldest_shown timestamp_ntz, newest_shown timestamp_ntz, table_rows long
"""


def view_project_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline of edit counts per project for the latest 60 minutes that have data."""
    base_dir = scratch_path(spark, "timeline")
    backfill_table(
        read_edits(spark, data_dir), f"{base_dir}/gold", "by_project", plain=False
    )
    return Dashboard(spark, f"{base_dir}/gold", f"{base_dir}/panels").refresh_panel(
        "by_project"
    )


TIMELINE_SQL = f"""
WITH {EDIT_CTES},
known AS (FROM by_project WHERE project IS NOT NULL),
newest AS (SELECT DISTINCT window_start FROM known ORDER BY window_start DESC LIMIT 60),
grid AS (
    SELECT unnest((SELECT list(window_start) FROM newest)) AS window_start, project
    FROM (SELECT DISTINCT project FROM known)
)
SELECT window_start, project, coalesce(known.edits, 0) AS edits,
    dense_rank() OVER (ORDER BY window_start)::INT AS pos
FROM grid LEFT JOIN known USING (window_start, project)
"""


def view_latest_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel of most edited pages, latest window first."""
    return build_table_panel(backfill_gold_table(spark, data_dir, "top_pages"))


LATEST_TOP_PAGES_SQL = f"""
WITH {EDIT_CTES}
SELECT row_number() OVER (ORDER BY window_start DESC, {TOP_PAGES_ORDER})::INT AS pos,
    window_start, project, page_title, edits
FROM top_pages QUALIFY pos <= 30
"""


def view_latest_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel of spike alerts, latest minute first."""
    return build_table_panel(backfill_gold_table(spark, data_dir, "spikes"))


LATEST_SPIKES_SQL = f"""
WITH {EDIT_CTES}
SELECT row_number() OVER (ORDER BY window_start DESC, ratio DESC, project)::INT AS pos,
    window_start, project, edits_1m, edits_10m, ratio
FROM spikes QUALIFY pos <= 30
"""


def view_latest_cross_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel of titles edited in multiple projects, latest window first."""
    return flatten_gold_rows(
        build_table_panel(backfill_gold_table(spark, data_dir, "crosslang"))
    )


LATEST_CROSS_LANGUAGE_SQL = f"""
WITH {EDIT_CTES}
SELECT row_number() OVER (
        ORDER BY window_start DESC, total_edits DESC, page_title NULLS LAST
    )::INT AS pos,
    * EXCLUDE (window_end)
FROM crosslang QUALIFY pos <= 30
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four panels and return each gold table's row count and freshness."""
    base_dir = scratch_path(spark, "dashboard")
    backfill_gold(read_edits(spark, data_dir), f"{base_dir}/gold", plain=False)
    return Dashboard(spark, f"{base_dir}/gold", f"{base_dir}/panels").refresh()


def _table_status_sql(table: str, window_starts_sql: str, limit: int) -> str:
    return f"""
    SELECT '{table}' AS gold_table, (SELECT count(*) FROM {table}) AS table_rows,
        max(window_start) AS newest_shown, min(window_start) AS oldest_shown
    FROM ({window_starts_sql} ORDER BY window_start DESC LIMIT {limit})"""


DASHBOARD_STATUS_SQL = f"""
WITH {EDIT_CTES}
{_table_status_sql("by_project", "SELECT DISTINCT window_start FROM by_project WHERE project NOTNULL", 60)}
UNION ALL {_table_status_sql("top_pages", "FROM top_pages", 30)}
UNION ALL {_table_status_sql("spikes", "FROM spikes", 30)}
UNION ALL {_table_status_sql("crosslang", "FROM crosslang", 30)}
"""


def dashboard_auto_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a dashboard after each six-hour batch of events and log its timeline totals."""
    base_dir = scratch_path(spark, "live-dashboard")
    live_settings = StreamSettings(trigger_seconds=0)
    streams = GoldStreams(
        f"{base_dir}/gold", f"{base_dir}/checkpoints", settings=live_settings
    )
    max_lookback = max(LOOKBACK_MINUTES)
    log_dir = Folder(spark, f"{base_dir}/log").create()
    dashboard = Dashboard(
        spark, streams.gold_dir, f"{base_dir}/panels", lookback_minutes=max_lookback
    )
    events = enrich(read_table(spark, data_dir, "edit_events"))
    events = events.select("received_at", "ts", "project", "page_title", "bot")
    with (
        inbox(events, DELIVERY_HOURS) as (stream, pending_batches),
        streams.started(filter_not_null(stream, "ts")) as queries,
    ):
        for block_index, deliver_batch in pending_batches.items():
            deliver_batch()
            for query in queries:
                query.processAllAvailable()
            dashboard.refresh()
            compute_timeline_totals(
                dashboard.panel("timeline"), LOOKBACK_MINUTES
            ).withColumns(
                {
                    "block_start": hour_start(lit(block_index * DELIVERY_HOURS)),
                    "table_rows": lit(dashboard.table_rows("by_project")).cast("long"),
                }
            ).write.parquet(
                log_dir.path, mode="append"
            )
    return spark.read.schema(_REFRESH_LOG_SCHEMA).parquet(log_dir.path)


REFRESHED_TIMELINES_SQL = f"""
WITH {EDIT_CTES},
blocks AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS block_start,
        max(max(ts)) OVER (ORDER BY block_start) - INTERVAL 20 MINUTE AS closed_by
    FROM events GROUP BY block_start
),
cutoffs AS (SELECT block_start, lag(closed_by) OVER (ORDER BY block_start) AS cutoff FROM blocks),
counts AS (
    SELECT minute_start, project, count(*) AS edits
    FROM edits JOIN cutoffs ON block_start = time_bucket(INTERVAL 6 HOUR, received_at)
    WHERE cutoff IS NULL OR minute_start + INTERVAL 1 MINUTE > cutoff GROUP BY ALL
),
stored AS (
    SELECT *, count(*) OVER (PARTITION BY block_start) AS table_rows
    FROM blocks JOIN counts ON minute_start + INTERVAL 1 MINUTE <= closed_by
),
aged AS (
    SELECT *, dense_rank() OVER (PARTITION BY block_start ORDER BY minute_start DESC) AS age
    FROM stored WHERE project IS NOT NULL
),
charts AS (SELECT *, unnest([10, 60, 360, 1440]) AS lookback_minutes FROM aged)
SELECT block_start, lookback_minutes, project,
    coalesce(sum(edits) FILTER (age <= lookback_minutes), 0)::BIGINT AS edits,
    min(min(minute_start) FILTER (age <= lookback_minutes)) OVER chart AS oldest_shown,
    max(max(minute_start)) OVER chart AS newest_shown, table_rows
FROM charts GROUP BY block_start, lookback_minutes, project, table_rows
WINDOW chart AS (PARTITION BY block_start, lookback_minutes)
"""
