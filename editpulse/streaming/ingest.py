"""Ingest the raw change feed into bronze JSON Lines files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from editpulse.operators.admission import select_admitted_lines
from editpulse.settings import (
    BACKLOG_SETTINGS,
    EVENTS_PER_FILE,
    StreamSettings,
    require_at_least,
)
from editpulse.sources.folders import LINE_END
from editpulse.streaming.runner import start_query


def start_ingest(
    feed: DataFrame,
    bronze_dir: str,
    checkpoint: str,
    events_per_file: int = EVENTS_PER_FILE,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> StreamingQuery:
    """Write each accepted message from an ``(event, data)`` stream as one line of a bronze file.

    Files have unique names and become visible only once listed in the sink's commit log. No file is
    overwritten, readers never see partial files, and lines are written exactly once across restarts.
    """
    require_at_least(1, events_per_file=events_per_file)
    writer = (
        select_admitted_lines(feed)
        .writeStream.format("text")
        .options(path=bronze_dir, lineSep=LINE_END, maxRecordsPerFile=events_per_file)
    )
    return start_query(feed.sparkSession, writer, checkpoint, settings)
