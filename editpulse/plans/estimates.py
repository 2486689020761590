"""Plans that compute approximate results from bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import sketches
from editpulse.sources.captures import read_edits, read_table
from editpulse.sources.published import publish
from editpulse.sources.workspace import scratch_path


def approx_unique_pages_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a title sketch per minute and project, then roll them up by hour, day and overall."""
    page_sketches = sketches.build_page_sketches(read_edits(spark, data_dir))
    return sketches.roll_up_unique_pages(
        publish(page_sketches, scratch_path(spark, "summaries"))
    )


def approx_active_editors_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct editors in the trailing hour for each minute."""
    return sketches.active_editors(read_edits(spark, data_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag quantiles per project to validate the watermark delay."""
    return sketches.estimate_arrival_lag_quantiles(read_edits(spark, data_dir))


def approx_heavy_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter titles with at least 0.1% of all edits, using bounded memory."""
    return sketches.find_heavy_hitter_titles(read_table(spark, data_dir, "edit_events"))


HEAVY_HITTER_TITLES_SQL = """
SELECT title AS page_title, count(*) AS edits_estimate,
    (sum(count(*)) OVER ())::BIGINT AS total_edits
FROM edit_events WHERE title IS NOT NULL GROUP BY title QUALIFY 1000 * edits_estimate >= total_edits
"""
