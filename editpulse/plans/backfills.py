"""Plans that backfill the silver and gold layers over the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from editpulse.functions.clock import SECONDS_PER_MINUTE, minute_start
from editpulse.jobs.backfill import backfill_silver, backfill_table
from editpulse.lineage import materialize
from editpulse.operators.spikes import score_project_minutes, build_spike_alerts
from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits, read_table
from editpulse.sources.gold import GoldTable, flatten_gold_rows
from editpulse.sources.workspace import scratch_path


def backfill_gold_table(
    spark: SparkSession, data_dir: str, table_name: str, plain: bool = False
) -> GoldTable:
    """Backfill one gold table from a capture into a new directory."""
    edits = read_edits(spark, data_dir)
    return backfill_table(edits, scratch_path(spark, "gold"), table_name, plain=plain)


def silver_enriched_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every event to silver, enriched with its event time, project, page and size change."""
    events = read_table(spark, data_dir, "edit_events")
    silver = backfill_silver(events, scratch_path(spark, "silver")).read()
    return silver.select(
        "received_at",
        "ts",
        "project",
        "page_title",
        col("user").alias("editor"),
        "delta_bytes",
    )


ENRICHED_EDITS_SQL = f"""
WITH {EDIT_CTES}
SELECT received_at, ts, project, page_title, editor, length_new::BIGINT - length_old AS delta_bytes
FROM events
"""


def backfill_project_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill edit counts, exact distinct page counts and bot share per minute and project."""
    return flatten_gold_rows(
        backfill_gold_table(spark, data_dir, "by_project", plain=True).read()
    )


PROJECT_ACTIVITY_SQL = f"WITH {EDIT_CTES} SELECT * FROM by_project"


def backfill_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill edit counts per page and sliding window."""
    return flatten_gold_rows(
        backfill_gold_table(spark, data_dir, "top_pages", plain=True).read()
    )


PAGE_ACTIVITY_SQL = f"WITH {EDIT_CTES} SELECT * FROM top_pages"


def backfill_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every project minute against its baseline and write the spikes to gold."""
    scores = materialize(score_project_minutes(read_edits(spark, data_dir)))
    max_event_time = scores.agg(F.max("minute") * SECONDS_PER_MINUTE).first()[0]
    table = GoldTable(spark, scratch_path(spark, "gold"), "spikes")
    table.replace(build_spike_alerts(scores), max_event_time)
    table.publish_plain()
    return scores.select(minute_start("minute").alias("window_start"), "*").drop(
        "minute"
    )


SPIKE_SCORES_SQL = f"WITH {EDIT_CTES} SELECT * EXCLUDE (window_end) FROM scores"


def backfill_cross_language_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the titles edited in multiple projects within one sliding window."""
    return flatten_gold_rows(
        backfill_gold_table(spark, data_dir, "crosslang", plain=True).read()
    )


CROSS_LANGUAGE_PAGES_SQL = f"WITH {EDIT_CTES} SELECT * FROM crosslang"
