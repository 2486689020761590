"""Plans that stream a capture into gold tables and return the closed windows."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from editpulse.functions.clock import HOURS_PER_DAY, epoch_day
from editpulse.jobs.backfill import backfill_gold
from editpulse.jobs.compaction import compact_gold
from editpulse.operators.enrich import enrich, filter_not_null, to_timestamped_edits
from editpulse.operators.quality import reconcile_gold_counts
from editpulse.plans.definitions import (
    EDIT_CTES,
    JSON_EVENT_CTES,
    SITE_CTES,
    closed,
    event_time_sql,
    json_object_sql,
)
from editpulse.session import run_concurrently
from editpulse.settings import DASHBOARD_TABLES, MAX_LEAD_MINUTES
from editpulse.sources.captures import (
    read_edits,
    read_table,
    restore_bronze,
    stream_edits,
)
from editpulse.sources.gold import GoldTable, flatten_gold_rows
from editpulse.sources.workspace import scratch_path
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.replay import inbox, replay
from editpulse.streaming.runner import run_streams


def stream_project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream edit counts, approximate distinct pages and bot share per minute and project."""
    return _stream_gold_table(spark, data_dir, "by_project")


def stream_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every page's edit count per sliding window."""
    return _stream_gold_table(spark, data_dir, "top_pages")


CLOSED_PAGE_ACTIVITY_SQL = (
    f"WITH {EDIT_CTES} FROM top_pages WHERE {closed('window_end')}"
)


def stream_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for projects whose latest one-minute count far exceeds their rolling mean."""
    return _stream_gold_table(spark, data_dir, "spikes")


CLOSED_SPIKES_SQL = f"WITH {EDIT_CTES} FROM spikes WHERE {closed('window_end')}"


def stream_cross_language_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the titles edited in multiple projects within one sliding window."""
    return _stream_gold_table(spark, data_dir, "crosslang")


CLOSED_CROSS_LANGUAGE_SQL = (
    f"WITH {EDIT_CTES} FROM crosslang WHERE {closed('window_end')}"
)


def stream_language_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-minute edit counts by language and family, looked up in the site directory."""
    streams = _create_gold_streams(spark)
    directory = read_table(spark, data_dir, "site_directory")
    run_streams(
        [streams.start_language_activity(stream_edits(spark, data_dir), directory)]
    )
    return flatten_gold_rows(
        GoldTable(spark, streams.gold_dir, "by_language").read()
    ).drop("window_end")


CLOSED_LANGUAGE_ACTIVITY_SQL = f"""
WITH {EDIT_CTES}, {SITE_CTES}
SELECT minute_start AS window_start, lang, family, count(*) AS edits,
    count(*) FILTER (bot) / count(*) AS bots_share,
    count(*) FILTER (server_name IS NULL) AS fallback_edits
FROM located WHERE {closed("minute_start + INTERVAL 1 MINUTE")} GROUP BY ALL
"""


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main streaming job over bronze files and return the rows of its four tables."""
    streams = _create_gold_streams(spark)
    bronze_dir = restore_bronze(spark, data_dir)
    streams.run_from_bronze(spark, bronze_dir, silver_dir=scratch_path(spark, "silver"))
    return _read_gold_overview(spark, streams.gold_dir)


def bronze_gold_rows_sql(window_filter: str) -> str:
    """Return SQL matching ``build_gold_overview`` for bronze lines, with ``window_filter`` applied."""
    return f"""
WITH objects AS (SELECT {json_object_sql("line")} AS doc FROM bronze_lines), {JSON_EVENT_CTES}
SELECT * EXCLUDE (window_end) FROM (
    SELECT 'top_pages' AS gold_table, * FROM top_pages
    UNION ALL SELECT 'by_project', window_start, window_end, project, NULL, edits FROM by_project
    UNION ALL SELECT 'spikes', window_start, window_end, project, NULL, edits_1m FROM spikes
    UNION ALL
    SELECT 'crosslang', window_start, window_end, NULL, page_title, total_edits FROM crosslang
) WHERE {window_filter}
"""


BRONZE_GOLD_ROWS_SQL = bronze_gold_rows_sql(closed("window_end"))

# The watermark in effect when each daily batch arrives.
_DAILY_CUTOFF_CTES = """
deliveries AS (
    SELECT received_at::DATE AS delivery, coalesce(max(max(ts)) OVER (
        ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 20 MINUTE, '-infinity') AS cutoff
    FROM edits GROUP BY delivery
)"""


def stream_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four gold streams once per daily batch, resuming from their checkpoints."""
    streams = _create_gold_streams(spark)
    edits = read_edits(spark, data_dir).select(
        "received_at", "ts", "project", "page_title", "bot"
    )
    replay(edits, HOURS_PER_DAY, streams.run)
    return _read_gold_overview(spark, streams.gold_dir)


def _daily_gold_rows_sql(ctes: str, counts: str = "window_end > cutoff") -> str:
    """Return SQL for all tables' closed windows, aggregating rows that match predicate ``counts``."""
    return f"""
WITH {ctes}, {_DAILY_CUTOFF_CTES},
delivered AS (
    SELECT *, window_start + INTERVAL 10 MINUTE AS window_end,
        window_start + INTERVAL 9 MINUTE AS last_minute
    FROM windowed JOIN deliveries ON delivery = received_at::DATE
),
counted AS (FROM delivered WHERE ({counts}) AND {closed("window_end")})
SELECT 'top_pages' AS gold_table, window_start, project, page_title, count(*) AS edits
FROM counted GROUP BY ALL
UNION ALL
SELECT 'by_project', last_minute, project, NULL, count(*)
FROM counted WHERE minute_start = last_minute GROUP BY ALL
UNION ALL
SELECT 'spikes', last_minute, project, NULL, count(*) FILTER (minute_start = last_minute) AS recent
FROM counted WHERE project IS NOT NULL GROUP BY ALL HAVING count(*) >= 5 AND 5 * recent >= count(*)
UNION ALL
SELECT 'crosslang', window_start, NULL, page_title, count(*)
FROM counted GROUP BY ALL HAVING count(DISTINCT project) >= 2
"""


DAILY_GOLD_ROWS_SQL = _daily_gold_rows_sql(EDIT_CTES)


def gold_backfill_beside_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily batches, backfilling and compacting earlier days while the last batch runs."""
    streams = _create_gold_streams(spark)
    events = enrich(read_table(spark, data_dir, "edit_events"))
    events = events.select("received_at", "ts", "project", "page_title", "bot")
    with inbox(events, HOURS_PER_DAY) as (stream, pending_batches):
        for day, deliver_batch in pending_batches.items():
            deliver_batch()
            prior_edits = filter_not_null(events, "ts").filter(
                epoch_day("received_at") < day
            )
            with streams.started(filter_not_null(stream, "ts")) as queries:
                if day == max(pending_batches) and not prior_edits.isEmpty():
                    tables = backfill_gold(prior_edits, streams.gold_dir, plain=False)
                    run_concurrently(spark, compact_gold, tables)
                run_streams(queries)
    return _read_gold_overview(spark, streams.gold_dir)


RECOUNTED_GOLD_ROWS_SQL = _daily_gold_rows_sql(
    EDIT_CTES,
    counts="window_end > cutoff OR delivery < (SELECT max(received_at)::DATE FROM events)",
)


def stream_future_time_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a capture with clock skew in daily batches, excluding far-future events."""
    streams = replace(_create_gold_streams(spark), max_lead_minutes=MAX_LEAD_MINUTES)
    events = read_table(spark, data_dir, "clock_fault_events")
    replay(
        events, HOURS_PER_DAY, lambda stream: streams.run(to_timestamped_edits(stream))
    )
    return _read_gold_overview(spark, streams.gold_dir)


GUARDED_GOLD_ROWS_SQL = _daily_gold_rows_sql(f"""edit_events AS (
        FROM clock_fault_events
        WHERE {event_time_sql("meta.dt")} <= make_timestamp(epoch_us(received_at)) + INTERVAL 20 MINUTE
    ), {EDIT_CTES}""")


def gold_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream project activity in daily batches, then count edits missing from closed windows."""
    streams = _create_gold_streams(spark)
    edits = read_edits(spark, data_dir).select(
        "received_at", "ts", "project", "page_title", "bot"
    )
    job = partial(streams.run, tables=["by_project"])
    replay(edits, HOURS_PER_DAY, job)
    return reconcile_gold_counts(
        GoldTable(spark, streams.gold_dir, "by_project").read(), edits
    )


MISSING_FROM_GOLD_SQL = f"""
WITH {EDIT_CTES}, {_DAILY_CUTOFF_CTES},
judged AS (
    SELECT *, minute_start + INTERVAL 1 MINUTE AS window_end,
        window_end > cutoff AND {closed("window_end")} AS counted
    FROM edits JOIN deliveries ON delivery = received_at::DATE
)
SELECT hour_start, project, count(*) AS recorded_edits, count(*) FILTER (counted) AS gold_edits,
    recorded_edits - gold_edits AS missing_edits
FROM judged WHERE minute_start <= (SELECT max(minute_start) FROM judged WHERE counted)
GROUP BY hour_start, project HAVING missing_edits <> 0
"""


def _create_gold_streams(spark: SparkSession) -> GoldStreams:
    root = scratch_path(spark, "gold-streams")
    return GoldStreams(f"{root}/gold", f"{root}/checkpoints")


def _stream_gold_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    streams = _create_gold_streams(spark)
    streams.run(stream_edits(spark, data_dir), [name])
    return flatten_gold_rows(GoldTable(spark, streams.gold_dir, name).read())


def build_gold_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the dashboard tables, returning each row's table name, keys and edit count."""
    normalized_dfs = (
        flatten_gold_rows(df)
        .withColumnsRenamed({"edits_1m": "edits", "total_edits": "edits"})
        .withColumn("gold_table", lit(name))
        for name, df in tables.items()
    )
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), normalized_dfs
    )
    return combined_df.select(
        "gold_table", "window_start", "project", "page_title", "edits"
    )


def _read_gold_overview(spark: SparkSession, gold_dir: str) -> DataFrame:
    tables = (GoldTable(spark, gold_dir, name) for name in DASHBOARD_TABLES)
    return build_gold_overview({table.name: table.read() for table in tables})
