"""Plans that track titles across projects and languages."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import crosslang
from editpulse.plans.definitions import EDIT_CTES, SITE_CTES
from editpulse.sources.captures import read_edits, read_table


def cross_language_by_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles edited in multiple languages, counting sites that share a language once."""
    directory = read_table(spark, data_dir, "site_directory")
    return crosslang.find_multilingual_pages(read_edits(spark, data_dir), directory)


MULTILINGUAL_PAGES_SQL = f"""
WITH {EDIT_CTES}, {SITE_CTES}
SELECT window_start, page_title, string_agg(DISTINCT lang, ',' ORDER BY lang) AS langs,
    count(DISTINCT lang)::INT AS n_langs, count(DISTINCT site)::INT AS n_sites,
    count(*) AS total_edits
FROM (SELECT *, minute_start - to_minutes(unnest(range(10))) AS window_start FROM located)
WHERE lang IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL HAVING n_langs >= 2
"""


def cross_language_loose_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match titles across projects after normalizing case, spacing and Unicode form."""
    return crosslang.find_normalized_title_matches(read_edits(spark, data_dir))


# DuckDB lowercases per character, so Unicode's dotted I and final sigma need explicit handling.
_CASED_LETTERS = r"\p{Lu}\p{Ll}"
NORMALIZED_TITLE_MATCHES_SQL = rf"""
WITH {EDIT_CTES},
matched AS (
    SELECT *, replace(nfc_normalize(page_title), 'İ', 'i' || chr(775)) AS dotted,
        regexp_replace(dotted, '([{_CASED_LETTERS}])Σ($|[^{_CASED_LETTERS}])', '\1ς\2', 'g') AS ended,
        trim(regexp_replace(lower(ended), '[ _]+', ' ', 'g'), ' ') AS subject
    FROM windowed WHERE project IS NOT NULL
)
SELECT window_start, min(page_title) AS page_title, count(DISTINCT page_title)::INT AS n_spellings,
    count(DISTINCT project)::INT AS n_projects, count(*) AS total_edits
FROM matched WHERE subject <> '' GROUP BY window_start, subject HAVING n_projects >= 2
"""


def cross_language_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each title's overlapping cross-project windows into episodes."""
    return crosslang.find_cross_language_episodes(read_edits(spark, data_dir))


CROSS_LANGUAGE_EPISODES_SQL = f"""
WITH {EDIT_CTES},
marked AS (
    SELECT *, window_start > lag(window_end) OVER (PARTITION BY page_title ORDER BY window_start)
        AS resumes
    FROM crosslang WHERE page_title IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY page_title ORDER BY window_start) AS n
    FROM marked
),
episodes AS (
    SELECT page_title, min(window_start) AS episode_start, max(window_end) AS episode_end,
        max(n_projects) AS peak_projects
    FROM numbered GROUP BY page_title, n
)
SELECT page_title, episode_start, episode_end, count(*) AS total_edits,
    count(DISTINCT project)::INT AS n_projects, peak_projects
FROM episodes JOIN edits USING (page_title)
WHERE ts >= episode_start AND ts < episode_end GROUP BY ALL
"""


def title_spread_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each shared title's origin project and the lag to its first edit in each other project."""
    return crosslang.compute_title_spread(read_edits(spark, data_dir))


TITLE_SPREAD_SQL = f"""
WITH {EDIT_CTES},
arrivals AS (
    SELECT page_title, project, count(*) AS edits, min(ts) AS first_ts
    FROM edits WHERE project IS NOT NULL AND page_title IS NOT NULL GROUP BY ALL
)
SELECT *, (row_number() OVER spread)::INT AS pos, first(project) OVER spread AS origin_project,
    (epoch_us(first_ts) - epoch_us(min(first_ts) OVER spread)) / 1e6 AS lag_seconds
FROM arrivals
WINDOW spread AS (PARTITION BY page_title ORDER BY first_ts, project)
QUALIFY count(*) OVER (PARTITION BY page_title) >= 2
"""
