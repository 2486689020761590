"""Readers for captured traffic, stored as one Parquet table (a file or directory) per stage."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from editpulse.operators.enrich import to_timestamped_edits
from editpulse.schemas import CAPTURE_SCHEMAS
from editpulse.sources.bronze import write_lines
from editpulse.sources.workspace import scratch_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a capture table with its declared schema."""
    return spark.read.schema(CAPTURE_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a capture table. The glob braces let the file source accept a single file."""
    return spark.readStream.schema(CAPTURE_SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )


def read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and enrich a capture's events, keeping only those with an event time."""
    return to_timestamped_edits(read_table(spark, data_dir, "edit_events"))


def stream_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``read_edits`` as a streaming DataFrame."""
    return to_timestamped_edits(stream_table(spark, data_dir, "edit_events"))


def get_capture_end_time(spark: SparkSession, data_dir: str) -> datetime:
    """Return the latest ``received_at`` of a capture's events, or the epoch if there are none."""
    events = read_table(spark, data_dir, "edit_events")
    end_micros = events.agg(F.max(unix_micros("received_at"))).first()[0]
    return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=end_micros or 0)


def restore_bronze(spark: SparkSession, data_dir: str) -> str:
    """Write a capture's bronze lines unchanged to a new directory and return its path."""
    path = scratch_path(spark, "bronze")
    write_lines(read_table(spark, data_dir, "bronze_lines"), path)
    return path
