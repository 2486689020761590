"""Plans that read from the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, json_object_keys, size

from editpulse.functions.strict_json import with_json_object
from editpulse.jobs.admission_audit import audit_admission
from editpulse.jobs.chain import catch_up
from editpulse.operators.quality import find_outage_gaps
from editpulse.operators.renames import extract_page_moves, resolve_rename_chains
from editpulse.plans.definitions import (
    ADMISSION_CTES,
    TOP_PAGES_ORDER,
    JSON_EVENT_CTES,
    closed,
    event_time_sql,
)
from editpulse.schemas import EVENT_SCHEMA
from editpulse.sources.bronze import read_lines
from editpulse.sources.captures import read_table, stream_table
from editpulse.sources.workspace import scratch_path
from editpulse.streaming.ingest import start_ingest
from editpulse.streaming.runner import run_streams


def ingest_feed_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's article edits into bronze files and return the ingested events."""
    root = scratch_path(spark, "ingest")
    feed = stream_table(spark, data_dir, "feed_messages")
    run_streams([start_ingest(feed, f"{root}/bronze", f"{root}/checkpoint")])
    return with_json_object(
        read_lines(spark, f"{root}/bronze"), "line", EVENT_SCHEMA, "event"
    ).select(
        "event.meta.dt",
        "event.server_name",
        "event.wiki",
        "event.title",
        col("event.type").alias("change_type"),
        col("event.comment").alias("edit_comment"),
        size(array_distinct(json_object_keys("line"))).alias("n_members"),
    )


ADMITTED_EVENTS_SQL = f"""
WITH {ADMISSION_CTES}
SELECT doc ->> '$.meta.dt' AS dt, doc ->> 'server_name' AS server_name, doc ->> 'wiki' AS wiki,
    doc ->> 'title' AS title, doc ->> 'type' AS change_type, doc ->> 'comment' AS edit_comment,
    list_unique(json_keys(doc))::INT AS n_members
FROM objects
"""


def feed_admission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's admission outcome and quarantine the rejected messages."""
    feed = read_table(spark, data_dir, "feed_messages")
    return audit_admission(feed, scratch_path(spark, "admission")).select(
        "msg_id", "outcome"
    )


ADMISSION_OUTCOMES_SQL = f"WITH {ADMISSION_CTES} SELECT msg_id, outcome FROM outcomes"


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed through bronze and gold, and return the top-pages panel."""
    feed = stream_table(spark, data_dir, "feed_messages")
    return catch_up(feed, scratch_path(spark, "chain"), tables=["top_pages"])[
        "top_pages"
    ]


FEED_TOP_PAGES_PANEL_SQL = f"""
WITH {ADMISSION_CTES}, {JSON_EVENT_CTES}
SELECT row_number() OVER (ORDER BY window_start DESC, {TOP_PAGES_ORDER})::INT AS pos,
    window_start, project, page_title, edits
FROM top_pages WHERE {closed("window_end")} QUALIFY pos <= 30
"""


def feed_outage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between message arrivals that exceed the feed's timeout."""
    return find_outage_gaps(read_table(spark, data_dir, "feed_messages"))


OUTAGE_GAPS_SQL = """
WITH arrivals AS (SELECT DISTINCT epoch_us(received_at) AS later FROM feed_messages),
gaps AS (SELECT lag(later) OVER (ORDER BY later) AS earlier, later FROM arrivals)
SELECT make_timestamp(earlier) AS gap_start, make_timestamp(later) AS gap_end,
    (later - earlier) / 1e6 AS gap_seconds
FROM gaps WHERE gap_seconds > 30
"""


def page_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rename in the feed to the page's final title."""
    return resolve_rename_chains(
        extract_page_moves(read_table(spark, data_dir, "feed_messages"))
    )


RENAME_CHAINS_SQL = f"""
WITH RECURSIVE {ADMISSION_CTES},
entries AS (
    SELECT DISTINCT coalesce(doc ->> 'server_name', doc ->> 'wiki') AS project,
        {event_time_sql("(doc ->> '$.meta.dt')")} AS ts,
        doc ->> 'title' AS from_title, doc ->> '$.log_params.target' AS to_title
    FROM messages
    WHERE event = 'message' AND (doc ->> 'type') = 'log' AND (doc ->> 'log_type') = 'move'
),
moves AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM entries WHERE COLUMNS(*) IS NOT NULL
),
successors AS MATERIALIZED (
    SELECT a.id, first(b.id ORDER BY b.ts, b.to_title) AS successor
    FROM moves a
    JOIN moves b ON b.project = a.project AND b.from_title = a.to_title AND b.ts > a.ts
    GROUP BY a.id
),
walks AS (
    SELECT id AS origin, id, 1 AS hops FROM moves
    UNION ALL
    SELECT origin, successor, hops + 1 FROM walks JOIN successors USING (id)
)
SELECT m.project, m.ts, m.from_title, m.to_title,
    arg_max(reached.to_title, hops) AS final_title, max(hops) AS hops
FROM walks JOIN moves m ON m.id = walks.origin JOIN moves reached ON reached.id = walks.id
GROUP BY ALL
"""
