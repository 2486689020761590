"""Sessionize each editor's edits across all projects using an inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    session_window,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators.enrich import filter_not_null
from editpulse.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from editpulse.settings import BACKLOG_SETTINGS, StreamSettings
from editpulse.streaming.runner import start_parquet_sink
from editpulse.streaming.watermark import EndOfInput, with_watermark

SESSION_GAP_MINUTES = 30

SESSIONS = struct_of(
    editor=STRING,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    edits=LONG,
    bot_edits=LONG,
    n_projects=INT,
)

# Merge sessions before the shuffle, so an always-active bot shuffles one row per input partition.
_LOCAL_SESSION_MERGE_CONFIG = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_editor_sessions(
    edits: DataFrame,
    path: str,
    checkpoint: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    settings: StreamSettings = BACKLOG_SETTINGS,
    end: EndOfInput | None = None,
) -> StreamingQuery:
    """Append closed sessions to a table. A gap of exactly ``gap_minutes`` does not close one."""
    user_edits = filter_not_null(edits, "user").select(
        "ts", col("user").alias("editor"), "project", "bot"
    )
    sessions = (
        with_watermark(user_edits, settings, end)
        .groupBy("editor", session_window("ts", f"{gap_minutes} minutes"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("edits"),
            count_if("bot").alias("bot_edits"),
            size(collect_set("project")).alias("n_projects"),
        )
        .select(*SESSIONS.names)
    )
    return start_parquet_sink(
        sessions, path, checkpoint, settings, config=_LOCAL_SESSION_MERGE_CONFIG
    )
