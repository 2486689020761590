"""Plans for the auxiliary streams that run alongside the gold streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits, stream_edits
from editpulse.sources.gold import GoldTable
from editpulse.sources.published import VersionedTable
from editpulse.sources.workspace import scratch_path
from editpulse.streaming.gold import GoldStreams
from editpulse.streaming.late_rows import (
    read_late_row_reports,
    open_quarantine_table,
    start_late_row_quarantine,
)
from editpulse.streaming.live_counts import open_live_table, start_live_counts
from editpulse.streaming.new_pages import open_followup_table, start_new_page_followups
from editpulse.streaming.notifications import OUTBOX_SCHEMA, start_spike_notifications
from editpulse.streaming.redeliveries import (
    open_deduplicated_table,
    start_deduplication,
)
from editpulse.streaming.replay import replay
from editpulse.streaming.runner import run_streams
from editpulse.streaming.sessions import SESSIONS, start_editor_sessions
from editpulse.streaming.watermark import EndOfInput

DELIVERY_HOURS = 6

_DELIVERY_CTES = """
delivered AS (SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) AS block FROM edits),
cutoffs AS (
    SELECT block, max(max(ts)) OVER (
        ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 20 MINUTE AS cutoff
    FROM delivered GROUP BY block
)"""


def stream_late_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay six-hour batches and quarantine rows that arrive after their minute window closes."""
    late_df = _replay_into_quarantine(spark, data_dir).read()
    return late_df.select(
        "received_at", "ts", "project", "page_title", "cutoff", "windows_missed"
    )


LATE_ROWS_SQL = f"""
WITH {EDIT_CTES}, {_DELIVERY_CTES}
SELECT received_at, ts, project, page_title, cutoff,
    len([n FOR n IN range(1, 11) IF minute_start + to_minutes(n) <= cutoff])::INT AS windows_missed
FROM delivered JOIN cutoffs USING (block) WHERE minute_start + INTERVAL 1 MINUTE <= cutoff
"""


def stream_late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay six-hour batches and report the number of late rows in each."""
    return read_late_row_reports(_replay_into_quarantine(spark, data_dir))


LATE_ROWS_PER_DELIVERY_SQL = f"""
WITH {EDIT_CTES}, {_DELIVERY_CTES}
SELECT row_number() OVER (ORDER BY block) - 1 AS delivery, cutoff, count(*) AS timed_rows,
    count(*) FILTER (minute_start + INTERVAL 1 MINUTE <= cutoff) AS late_rows
FROM delivered JOIN cutoffs USING (block) GROUP BY block, cutoff
"""


def stream_live_project_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay six-hour batches, upserting project counts into a serving table for each batch."""
    root = scratch_path(spark, "live-counts")
    edits = read_edits(spark, data_dir).select("received_at", "ts", "project", "bot")
    table = open_live_table(spark, f"{root}/counts")

    def upsert(stream: DataFrame) -> None:
        run_streams([start_live_counts(stream, table, f"{root}/checkpoint")])

    replay(edits, DELIVERY_HOURS, upsert)
    return table.read().select(
        "window_start", "project", "edits", "bots_share", "n_deliveries"
    )


LIVE_COUNTS_SQL = f"""
WITH {EDIT_CTES}
SELECT minute_start AS window_start, project, count(*) AS edits,
    count(*) FILTER (bot) / count(*) AS bots_share,
    count(DISTINCT time_bucket(INTERVAL 6 HOUR, received_at)) AS n_deliveries
FROM edits GROUP BY ALL
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a deduplicated table."""
    root = scratch_path(spark, "redeliveries")
    edits = stream_edits(spark, data_dir)
    table = open_deduplicated_table(spark, f"{root}/cleaned", edits.schema)
    run_streams([start_deduplication(edits, table, f"{root}/checkpoint")])
    return table.read().select(
        "ts",
        "project",
        "page_title",
        col("user").alias("editor"),
        col("length.old").alias("length_old"),
        col("length.new").alias("length_new"),
        col("comment").alias("edit_comment"),
    )


DISTINCT_EVENTS_SQL = f"""
WITH {EDIT_CTES}
SELECT ts, project, page_title, editor, length_old, length_new, comment AS edit_comment
FROM edits
GROUP BY ts, project, page_title, editor, length_old, length_new, comment,
    meta.dt, meta.uri, server_name, wiki, bot, minor, type, namespace
"""


def stream_editor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the edit stream by editor with a 30-minute inactivity gap."""
    root = scratch_path(spark, "sessions")
    query = start_editor_sessions(
        stream_edits(spark, data_dir),
        f"{root}/sessions",
        f"{root}/checkpoint",
        end=_mark_end_of_input(spark, root),
    )
    run_streams([query])
    return spark.read.schema(SESSIONS).parquet(f"{root}/sessions")


EDITOR_SESSIONS_SQL = f"""
WITH {EDIT_CTES},
marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY editor ORDER BY ts) + INTERVAL 30 MINUTE AS resumes
    FROM edits WHERE editor IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY editor ORDER BY ts) AS sitting
    FROM marked
)
SELECT editor, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS edits,
    count(*) FILTER (bot) AS bot_edits, count(DISTINCT project)::INT AS n_projects
FROM numbered GROUP BY editor, sitting
"""


def stream_new_page_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream counts of follow-up edits and other editors in each new page's first ten minutes."""
    root = scratch_path(spark, "new-pages")
    table = open_followup_table(spark, f"{root}/followups")
    query = start_new_page_followups(
        stream_edits(spark, data_dir),
        table,
        f"{root}/checkpoint",
        end=_mark_end_of_input(spark, root),
    )
    run_streams([query])
    return table.read().drop("created_date")


NEW_PAGE_FOLLOWUPS_SQL = f"""
WITH {EDIT_CTES},
creations AS (
    SELECT project, page_title, ts AS created_ts, min(editor) AS creator
    FROM edits WHERE type = 'new' AND project IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
)
SELECT c.*, count(e.ts) AS followups,
    count(DISTINCT e.editor) FILTER (e.editor IS DISTINCT FROM creator) AS other_editors
FROM creations c
LEFT JOIN (FROM edits WHERE type = 'edit') e
    ON e.project = c.project AND e.page_title = c.page_title
    AND e.ts BETWEEN created_ts AND created_ts + INTERVAL 10 MINUTE
GROUP BY ALL
"""


def stream_spike_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream spikes into an outbox, throttled to one per project every ten minutes."""
    root = scratch_path(spark, "notifications")
    streams = GoldStreams(
        f"{root}/gold", f"{root}/checkpoints", end=_mark_end_of_input(spark, root)
    )
    streams.run(stream_edits(spark, data_dir), ["spikes"])
    spikes = GoldTable(spark, streams.gold_dir, "spikes").read_stream()
    run_streams(
        [
            start_spike_notifications(
                spikes, f"{root}/outbox", f"{root}/checkpoints/outbox"
            )
        ]
    )
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{root}/outbox")


SPIKE_NOTIFICATIONS_SQL = f"""
WITH RECURSIVE {EDIT_CTES},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY project ORDER BY window_start) AS n,
        count(*) OVER (
            PARTITION BY project ORDER BY window_start
            RANGE BETWEEN CURRENT ROW AND INTERVAL 9 MINUTE FOLLOWING
        ) AS in_wait
    FROM spikes
),
notified AS (
    SELECT project, n, 0::BIGINT AS suppressed_before FROM numbered WHERE n = 1
    UNION ALL
    SELECT project, n + in_wait, in_wait - 1 FROM notified JOIN numbered USING (project, n)
)
SELECT project, window_start, edits_1m, suppressed_before
FROM notified JOIN numbered USING (project, n)
"""


def _replay_into_quarantine(spark: SparkSession, data_dir: str) -> VersionedTable:
    root = scratch_path(spark, "late-rows")
    edits = read_edits(spark, data_dir)
    table = open_quarantine_table(spark, f"{root}/quarantine", edits.schema)

    def quarantine(stream: DataFrame) -> None:
        run_streams([start_late_row_quarantine(stream, table, f"{root}/checkpoint")])

    replay(edits, DELIVERY_HOURS, quarantine)
    return table


def _mark_end_of_input(spark: SparkSession, root: str) -> EndOfInput:
    """Signal that the capture is complete, so its stream can flush after reading the backlog."""
    end_marker = EndOfInput(spark, f"{root}/end")
    end_marker.send()
    return end_marker
