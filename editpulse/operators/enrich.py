"""Enrich typed events for the silver layer. Supports batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from editpulse.functions.clock import parse_event_time
from editpulse.functions.evaluation import with_column_once

PAGE_KEYS = ["project", "page_title"]


def project_key() -> Column:
    """Return the site's hostname, falling back to its short code if the hostname is null."""
    return coalesce("server_name", "wiki")


def is_human() -> Column:
    """Return true unless the edit is flagged as a bot edit. A null flag counts as human."""
    return ~col("bot").eqNullSafe(True)


def with_event_time(events: DataFrame) -> DataFrame:
    """Add the event time ``ts``, which is null if ``meta.dt`` is missing or cannot be parsed."""
    return with_column_once(events, "ts", parse_event_time("meta.dt"))


def enrich(events: DataFrame) -> DataFrame:
    """Add ``ts``, ``delta_bytes``, ``project`` and ``page_title`` without dropping any rows."""
    return with_event_time(events).withColumns(
        {
            "delta_bytes": col("length.new").cast("long") - col("length.old"),
            "project": project_key(),
            "page_title": col("title"),
        }
    )


def to_timestamped_edits(events: DataFrame) -> DataFrame:
    """Enrich events and keep those with an event time, which windowing requires."""
    return filter_not_null(enrich(events), "ts")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df
