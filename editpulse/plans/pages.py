"""Plans that rank pages."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import pages
from editpulse.plans.definitions import TOP_PAGES_ORDER, EDIT_CTES
from editpulse.sources.captures import read_edits


def top_pages_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 most edited pages of every sliding window for point-in-time lookups."""
    return pages.top_pages_per_window(read_edits(spark, data_dir))


WINDOW_TOP_PAGES_SQL = f"""
WITH {EDIT_CTES}
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY {TOP_PAGES_ORDER})::INT AS pos,
    project, page_title, edits, edits / sum(edits) OVER (PARTITION BY window_start) AS window_share
FROM top_pages QUALIFY pos <= 30
"""


def view_top_pages_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most edited pages of the last ten minutes, hour, six hours and day."""
    return pages.top_pages_by_lookback(read_edits(spark, data_dir))


LOOKBACK_TOP_PAGES_SQL = f"""
WITH {EDIT_CTES},
counts AS (
    SELECT lookback_minutes, project, page_title, count(*) AS edits, max(ts) AS last_ts
    FROM (SELECT *, unnest([10, 60, 360, 1440]) AS lookback_minutes FROM edits)
    WHERE minute_start > (SELECT max(minute_start) FROM edits) - to_minutes(lookback_minutes)
    GROUP BY ALL
)
SELECT lookback_minutes,
    row_number() OVER (PARTITION BY lookback_minutes ORDER BY {TOP_PAGES_ORDER})::INT AS pos,
    project, page_title, edits, last_ts
FROM counts QUALIFY pos <= 30
"""


def trending_pages_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top pages per project and hour by hour-over-hour increase in edits."""
    return pages.trending_pages(read_edits(spark, data_dir))


TRENDING_PAGES_SQL = f"""
WITH {EDIT_CTES},
counts AS (
    SELECT hour_start, project, page_title, count(*) AS edits
    FROM edits WHERE project IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT c.*, coalesce(p.edits, 0) AS prev_edits, c.edits - prev_edits AS gain
    FROM counts c LEFT JOIN counts p ON p.project = c.project AND p.page_title = c.page_title
        AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start, project, row_number() OVER (
        PARTITION BY hour_start, project ORDER BY gain DESC, edits DESC, page_title
    )::INT AS pos,
    page_title, edits, prev_edits, gain
FROM compared WHERE gain > 0 QUALIFY pos <= 10
"""
