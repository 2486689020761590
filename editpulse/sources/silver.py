"""The silver layer: enriched events stored as Parquet, partitioned by event date."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.clock import utc_date
from editpulse.operators.enrich import enrich
from editpulse.sources.published import VersionedTable

EVENT_DATE = "event_date"


def build_silver_rows(events: DataFrame) -> DataFrame:
    """Add the derived columns and the partition column to every event."""
    return enrich(events).withColumn(EVENT_DATE, utc_date("ts"))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table written by either a backfill or a streaming query."""
    table = VersionedTable(spark, path)
    return table.read() if table.current().number else spark.read.parquet(path)
