"""Plans that measure event completeness and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import quality
from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits, read_table


def event_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per project for each data quality issue that affects the gold tables."""
    return quality.count_event_faults(read_table(spark, data_dir, "edit_events"))


EVENT_FAULTS_SQL = f"""
WITH {EDIT_CTES}
SELECT project, count(*) AS n_rows,
    count(*) FILTER (ts IS NULL) AS no_time,
    count(*) FILTER (ts > received_at) AS future_time,
    count(*) FILTER (server_name IS NULL OR server_name = '') AS no_host,
    count(*) FILTER (title IS NULL OR title = '') AS no_title,
    count(*) FILTER (bot IS NULL) AS no_bot_flag,
    count(*) FILTER (length_new IS NULL OR type = 'edit' AND length_old IS NULL) AS no_length,
    count(*) FILTER (type IS NULL OR type NOT IN ('edit', 'new') OR namespace <> 0)
        AS not_article_edit
FROM events GROUP BY ALL
"""


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each candidate watermark delay would drop."""
    return quality.count_watermark_drops(read_edits(spark, data_dir))


WATERMARK_DROPS_SQL = f"""
WITH {EDIT_CTES},
fronted AS (
    SELECT minute_start, max(ts) OVER (
        ORDER BY date_trunc('minute', received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) AS front
    FROM edits
),
sweep AS (
    SELECT delay_minutes, (SELECT count(*) FROM edits) AS timed_rows, (
        SELECT count(*) FROM fronted
        WHERE minute_start + INTERVAL 1 MINUTE <= front - to_minutes(delay_minutes)
    ) AS lost_rows
    FROM (SELECT unnest([1, 5, 10, 20, 60, 240]) AS delay_minutes)
)
SELECT *, lost_rows / nullif(timed_rows, 0) AS lost_share FROM sweep
"""


def page_length_chain_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing edits per project from page length mismatches between consecutive edits."""
    return quality.compute_length_chain_breaks(read_edits(spark, data_dir))


LENGTH_CHAIN_BREAKS_SQL = f"""
WITH {EDIT_CTES},
instants AS (SELECT project, page_title, ts, list(length_new) AS here FROM edits GROUP BY ALL),
chained AS (
    SELECT *, lag(here) OVER (PARTITION BY project, page_title ORDER BY ts) AS earlier
    FROM instants
)
SELECT project, count(*) AS checked,
    count(*) FILTER (NOT list_contains(earlier || here, length_old)) AS breaks,
    breaks / checked AS break_share
FROM edits JOIN chained USING (project, page_title, ts)
WHERE length_old IS NOT NULL AND earlier IS NOT NULL GROUP BY project
"""
