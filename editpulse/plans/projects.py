"""Plans that analyze project activity over time and relationships between projects."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import activity, project_ties
from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits
from editpulse.sources.published import publish
from editpulse.sources.workspace import scratch_path


def project_baseline_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's rolling ten-minute edit count, the baseline for spike detection."""
    return activity.compute_project_baseline(read_edits(spark, data_dir))


BASELINES_SQL = (
    f"WITH {EDIT_CTES} SELECT *, edits_10m / 10 AS mean_per_minute FROM baselines"
)


def gold_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish hourly, daily and all-time activity rollups, per project and overall."""
    rollup = activity.roll_up_activity(read_edits(spark, data_dir))
    return publish(rollup, scratch_path(spark, "rollup"))


ACTIVITY_ROLLUP_SQL = f"""
WITH {EDIT_CTES},
minutes AS (
    SELECT minute_start, grouping(project) = 1 AS all_projects, project,
        count(*) AS n, count(*) FILTER (bot) AS bots
    FROM edits GROUP BY GROUPING SETS ((minute_start, project), (minute_start))
),
periods AS (
    SELECT 'hour' AS grain, date_trunc('hour', minute_start) AS period_start, * FROM minutes
    UNION ALL SELECT 'day', date_trunc('day', minute_start), * FROM minutes
    UNION ALL SELECT 'all', NULL, * FROM minutes
)
SELECT grain, period_start, all_projects, project, sum(n)::BIGINT AS edits,
    sum(bots) / sum(n) AS bots_share, count(*) AS active_minutes, max(n) AS peak_minute_edits
FROM periods GROUP BY ALL
"""


def byte_churn_by_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes added and removed, new pages and minor edits per project and hour."""
    return activity.compute_byte_churn(read_edits(spark, data_dir))


BYTE_CHURN_SQL = f"""
WITH {EDIT_CTES}, sized AS (SELECT *, length_new::BIGINT - length_old AS delta FROM edits)
SELECT hour_start, project, count(*) AS edits, count(delta) AS sized_edits,
    count(*) FILTER (type = 'new') AS new_pages, count(*) FILTER (minor) AS minor_edits,
    coalesce(sum(delta) FILTER (delta > 0), 0)::BIGINT AS bytes_added,
    coalesce(sum(-delta) FILTER (delta < 0), 0)::BIGINT AS bytes_removed,
    coalesce(sum(delta), 0)::BIGINT AS net_bytes
FROM sized GROUP BY ALL
"""


def project_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each project's hourly edits with the same hour a day earlier."""
    return activity.compare_day_over_day(read_edits(spark, data_dir))


DAY_OVER_DAY_SQL = f"""
WITH {EDIT_CTES},
aligned AS (
    SELECT hour_start, project, true AS today FROM edits
    UNION ALL SELECT hour_start + INTERVAL 24 HOUR, project, false FROM edits
),
comparable AS (
    FROM aligned QUALIFY count(DISTINCT today) OVER (PARTITION BY hour_start) = 2
),
counts AS (
    SELECT hour_start, project, count(*) FILTER (today) AS edits,
        count(*) FILTER (NOT today) AS prev_edits
    FROM comparable WHERE project IS NOT NULL GROUP BY ALL
)
SELECT *, (edits - prev_edits) / nullif(prev_edits, 0) AS growth FROM counts
"""


def project_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity gaps in busy projects, since a sparse per-minute table has no rows for them."""
    return activity.find_inactive_periods(read_edits(spark, data_dir))


INACTIVE_PERIODS_SQL = f"""
WITH {EDIT_CTES},
followed AS (
    SELECT *, lead(window_start) OVER (PARTITION BY project ORDER BY window_start) AS resumed,
        (SELECT max(window_end) FROM by_project) AS end_of_data
    FROM scores
)
SELECT project, window_end AS silence_start, coalesce(resumed, end_of_data) AS silence_end,
    date_diff('minute', silence_start, silence_end) AS silent_minutes,
    edits_10m AS edits_before, resumed IS NULL AS ongoing
FROM followed WHERE edits_10m >= 5 AND silent_minutes >= 10
"""


def project_pair_coactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of projects edits the same title in the same window."""
    return project_ties.compute_pair_coactivity(read_edits(spark, data_dir))


PAIR_COACTIVITY_SQL = f"""
WITH {EDIT_CTES}
SELECT a.project AS project_a, b.project AS project_b, count(*) AS n_meetings,
    count(DISTINCT page_title) AS n_titles, max(window_start) AS last_window
FROM top_pages a JOIN top_pages b USING (window_start, page_title)
WHERE a.project < b.project GROUP BY ALL
"""


def project_activity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of per-minute edit counts for each pair of projects."""
    return project_ties.compute_activity_correlation(read_edits(spark, data_dir))


ACTIVITY_CORRELATION_SQL = f"""
WITH {EDIT_CTES},
cells AS (SELECT window_start, project, edits AS x FROM by_project WHERE project IS NOT NULL),
series AS (
    SELECT project, (SELECT count(DISTINCT window_start) FROM cells) AS n,
        sum(x) AS total, sum(x * x) AS squares
    FROM cells GROUP BY project
),
products AS (
    SELECT a.project AS project_a, b.project AS project_b,
        count(*) AS shared, sum(a.x * b.x) AS product
    FROM cells a JOIN cells b USING (window_start) WHERE a.project < b.project GROUP BY ALL
)
SELECT a.project AS project_a, b.project AS project_b, coalesce(shared, 0) AS shared_minutes,
    (a.n * coalesce(product, 0) - a.total * b.total) / nullif(
        sqrt(a.n * a.squares - a.total * a.total) * sqrt(b.n * b.squares - b.total * b.total), 0
    ) AS correlation
FROM series a JOIN series b ON a.project < b.project
LEFT JOIN products p ON p.project_a = a.project AND p.project_b = b.project
"""


def project_lead_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank projects by PageRank, linking each to the first to edit a shared title that day."""
    return project_ties.lead_rank(read_edits(spark, data_dir))


LEAD_RANK_SQL = f"""
WITH RECURSIVE {EDIT_CTES},
follows AS MATERIALIZED (
    SELECT DISTINCT page_title, ts::DATE, project,
        first(project) OVER (PARTITION BY page_title, ts::DATE ORDER BY ts, project) AS leader
    FROM edits WHERE project IS NOT NULL AND page_title IS NOT NULL
),
links AS MATERIALIZED (
    SELECT project, leader, count(*) AS weight,
        count(*) / sum(count(*)) OVER (PARTITION BY project) AS portion
    FROM follows WHERE project <> leader GROUP BY project, leader
),
nodes AS MATERIALIZED (
    SELECT project, count(*) OVER () AS n, project NOT IN (SELECT project FROM links) AS dangling
    FROM (SELECT DISTINCT project FROM follows)
),
ranks AS (
    SELECT 0 AS step, project, n, dangling, 1 / n AS lead_rank FROM nodes
    UNION ALL
    SELECT step + 1, r.project, n, dangling,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(if(dangling, lead_rank, 0)) OVER () / n)
    FROM ranks r LEFT JOIN (
        SELECT leader, sum(portion * lead_rank) AS inflow
        FROM ranks JOIN links USING (project) GROUP BY leader
    ) ON leader = r.project
    WHERE step < 20
)
SELECT project,
    (SELECT coalesce(sum(weight), 0)::BIGINT FROM links WHERE leader = r.project) AS followers,
    lead_rank
FROM ranks r WHERE step = 20
"""
