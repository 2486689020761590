"""Plans that analyze edit spikes."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import spikes
from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits

_SPIKE_TITLES_CTE = """
spike_titles AS (
    SELECT s.window_start, s.project, page_title, count(*) AS page_edits, edits_1m
    FROM spikes s JOIN edits e ON e.project = s.project AND e.minute_start = s.window_start
    GROUP BY ALL
)"""


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive spike minutes into episodes with their duration, edit count and peak."""
    return spikes.find_spike_episodes(read_edits(spark, data_dir))


SPIKE_EPISODES_SQL = f"""
WITH {EDIT_CTES},
runs AS (
    SELECT *, window_start
        - to_minutes(row_number() OVER (PARTITION BY project ORDER BY window_start)) AS run
    FROM spikes
)
SELECT project, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS n_minutes, sum(edits_1m)::BIGINT AS edits, max(edits_1m) AS peak_edits,
    first(window_start ORDER BY edits_1m DESC, window_start) AS peak_minute
FROM runs GROUP BY project, run
"""


def spike_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most edited pages in each spike."""
    return spikes.spike_top_pages(read_edits(spark, data_dir))


SPIKE_TOP_PAGES_SQL = f"""
WITH {EDIT_CTES}, {_SPIKE_TITLES_CTE}
SELECT window_start, project, row_number() OVER (
        PARTITION BY window_start, project ORDER BY page_edits DESC, page_title NULLS LAST
    )::INT AS pos,
    page_title, page_edits, edits_1m, page_edits / edits_1m AS page_share
FROM spike_titles QUALIFY pos <= 3
"""


def cross_project_breaking_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are the top page of spikes in multiple projects within ten minutes."""
    return spikes.find_breaking_stories(read_edits(spark, data_dir))


BREAKING_STORIES_SQL = f"""
WITH {EDIT_CTES}, {_SPIKE_TITLES_CTE},
leads AS (
    FROM spike_titles WHERE page_title IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY window_start, project ORDER BY page_edits DESC, page_title
    ) = 1
)
SELECT window_start, page_title, count(*) AS n_spikes,
    count(DISTINCT project)::INT AS n_projects, sum(page_edits)::BIGINT AS lead_edits
FROM (SELECT * REPLACE (window_start - to_minutes(unnest(range(10))) AS window_start) FROM leads)
GROUP BY ALL HAVING n_projects >= 2
"""


def page_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect page-level spikes, which a large project's total can mask."""
    return spikes.find_page_spikes(read_edits(spark, data_dir))


PAGE_SPIKES_SQL = f"""
WITH {EDIT_CTES}
SELECT last_minute AS window_start, project, page_title,
    count(*) FILTER (minute_start = last_minute) AS edits_1m, count(*) AS edits_10m,
    10 * edits_1m / edits_10m AS ratio, count(DISTINCT editor) AS editors_10m
FROM (SELECT *, window_start + INTERVAL 9 MINUTE AS last_minute FROM windowed)
WHERE project IS NOT NULL AND page_title IS NOT NULL
GROUP BY last_minute, project, page_title HAVING edits_10m >= 5 AND ratio >= 2
"""


def spike_bot_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify spikes as bot-driven, human or masked by bot traffic."""
    return spikes.compute_bot_attribution(read_edits(spark, data_dir))


BOT_ATTRIBUTION_SQL = f"""
WITH {EDIT_CTES},
counts AS (
    SELECT last_minute AS window_start, project,
        count(*) FILTER (minute_start = last_minute) AS edits_1m, count(*) AS edits_10m,
        count(*) FILTER (minute_start = last_minute AND bot IS NOT TRUE) AS human_1m,
        count(*) FILTER (bot IS NOT TRUE) AS human_10m,
        edits_10m >= 5 AND 5 * edits_1m >= edits_10m AS overall,
        human_10m >= 5 AND 5 * human_1m >= human_10m AS human
    FROM (SELECT *, window_start + INTERVAL 9 MINUTE AS last_minute FROM windowed)
    WHERE project IS NOT NULL GROUP BY last_minute, project
)
SELECT * EXCLUDE (overall, human),
    CASE WHEN NOT human THEN 'bot_driven' WHEN NOT overall THEN 'masked' ELSE 'human' END AS verdict
FROM counts WHERE overall OR human
"""


def spike_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that other baselines and thresholds would have raised."""
    return spikes.sweep_thresholds(read_edits(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {EDIT_CTES},
settings AS (
    SELECT *, unnest([2, 3, 5]) AS min_ratio FROM (
        SELECT *, unnest([5, 20]) AS min_edits
        FROM (SELECT unnest([10, 30, 60]) AS baseline_minutes)
    )
),
summed AS (
    SELECT span, project, edits, sum(edits) OVER (
        PARTITION BY span, project ORDER BY window_start
        RANGE BETWEEN to_minutes(span - 1) PRECEDING AND CURRENT ROW
    ) AS baseline
    FROM (SELECT *, unnest([10, 30, 60]) AS span FROM by_project WHERE project IS NOT NULL)
)
SELECT settings.*, count(project) AS alerts, count(DISTINCT project) AS n_projects
FROM settings LEFT JOIN summed
    ON span = baseline_minutes AND baseline >= min_edits AND edits * span >= min_ratio * baseline
GROUP BY ALL
"""


def spike_prior_hour_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score each project minute against the prior hour, so it cannot inflate its own baseline."""
    return spikes.score_against_prior_baseline(read_edits(spark, data_dir))


PRIOR_HOUR_SCORES_SQL = f"""
WITH {EDIT_CTES},
histories AS (
    SELECT *, list_resize(coalesce(list(edits) OVER (
        PARTITION BY project ORDER BY window_start
        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ), []), 60, 0) AS history
    FROM by_project WHERE project IS NOT NULL
)
SELECT window_start, project, edits, list_avg(history) AS base_mean,
    list_stddev_pop(history) AS base_sd, (edits - base_mean) / greatest(base_sd, 1) AS z_score
FROM histories
"""
