"""Plans for editor analytics: activity rankings, edit wars and co-editing."""

from pyspark.sql import DataFrame, SparkSession

from editpulse.operators import coediting, editors, reverts
from editpulse.plans.definitions import EDIT_CTES
from editpulse.sources.captures import read_edits, read_table

# Deduplicated size changes, self-joined to pair each change with the earlier ones it reverts.
REVERT_CTES = """
changes AS (
    FROM (SELECT DISTINCT project, page_title, ts, editor, length_old, length_new FROM edits)
    WHERE COLUMNS(*) IS NOT NULL AND length_old <> length_new
),
reverts AS (
    SELECT b.*, a.editor AS reverted_editor, a.ts AS reverted_ts
    FROM changes b JOIN changes a USING (project, page_title)
    WHERE a.length_old = b.length_new AND a.length_new = b.length_old AND a.editor <> b.editor
        AND a.ts < b.ts AND b.ts <= a.ts + INTERVAL 10 MINUTE
)"""


def editor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 30 most active editors per project and day."""
    return editors.editor_leaderboard(read_edits(spark, data_dir))


LEADERBOARD_SQL = f"""
WITH {EDIT_CTES},
counts AS (
    SELECT ts::DATE AS edit_date, project, editor, count(*) AS edits,
        count(*) FILTER (bot) AS bot_edits, count(DISTINCT page_title) AS n_pages,
        count(*) / sum(count(*)) OVER (PARTITION BY edit_date, project) AS edit_share
    FROM edits WHERE project IS NOT NULL GROUP BY edit_date, project, editor
)
SELECT edit_date, project,
    row_number() OVER (PARTITION BY edit_date, project ORDER BY edits DESC, editor)::INT AS pos,
    editor, edits, bot_edits, n_pages, edit_share
FROM counts WHERE editor IS NOT NULL QUALIFY pos <= 30
"""


def cross_project_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find human editors who edit the same title in multiple projects within ten minutes."""
    return editors.find_cross_project_editors(read_edits(spark, data_dir))


CROSS_PROJECT_EDITORS_SQL = f"""
WITH {EDIT_CTES},
pushes AS (
    SELECT editor, page_title, window_start,
        string_agg(DISTINCT project, ',' ORDER BY project) AS projects,
        count(DISTINCT project)::INT AS n_projects, count(*) AS edits
    FROM windowed
    WHERE bot IS NOT TRUE AND editor IS NOT NULL AND project IS NOT NULL AND page_title IS NOT NULL
    GROUP BY ALL HAVING n_projects >= 2
)
FROM pushes QUALIFY row_number() OVER (
    PARTITION BY editor, page_title ORDER BY n_projects DESC, window_start
) = 1
"""


def unflagged_bot_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the highest-rate editors without a bot flag, who may cause bot share to be understated."""
    return editors.find_suspected_bots(read_edits(spark, data_dir))


BOT_SUSPECTS_SQL = f"""
WITH {EDIT_CTES},
unflagged AS (
    SELECT editor, count(*) AS edits FROM edits GROUP BY ALL HAVING count(*) FILTER (bot) = 0
),
peaks AS (
    SELECT editor, count(*) AS peak_edits, window_start AS peak_window,
        count(DISTINCT page_title) AS peak_titles
    FROM windowed GROUP BY editor, window_start
    QUALIFY row_number() OVER (PARTITION BY editor ORDER BY peak_edits DESC, window_start) = 1
)
SELECT row_number() OVER (ORDER BY peak_edits DESC, editor)::INT AS pos, *
FROM peaks JOIN unflagged USING (editor) QUALIFY pos <= 30
"""


def size_revert_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that revert another editor's size change within ten minutes."""
    return reverts.find_reverting_edits(read_edits(spark, data_dir))


REVERTING_EDITS_SQL = f"""
WITH {EDIT_CTES}, {REVERT_CTES}
FROM reverts QUALIFY row_number() OVER (
    PARTITION BY project, page_title, ts, editor, length_old, length_new
    ORDER BY reverted_ts DESC, reverted_editor
) = 1
"""


def edit_war_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages on which two editors revert each other."""
    return reverts.find_edit_wars(read_edits(spark, data_dir))


EDIT_WARS_SQL = f"""
WITH {EDIT_CTES}, {REVERT_CTES}
SELECT project, page_title, least(editor, reverted_editor) AS editor_a,
    greatest(editor, reverted_editor) AS editor_b,
    count(*) FILTER (editor < reverted_editor) AS a_reverts,
    count(*) FILTER (editor > reverted_editor) AS b_reverts, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT DISTINCT * EXCLUDE (reverted_ts) FROM reverts)
GROUP BY ALL HAVING a_reverts > 0 AND b_reverts > 0
"""


def coediting_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group human editors who edit the same titles concurrently; small groups may be coordinated."""
    return coediting.find_coediting_groups(read_edits(spark, data_dir))


def coediting_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core of human editors who repeatedly edit the same titles, a sign of editing rings."""
    return coediting.find_coediting_core(read_table(spark, data_dir, "edit_events"))
