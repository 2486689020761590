"""Plans for table maintenance: late-data repair, retention and upserts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from editpulse.functions.clock import HOURS_PER_DAY
from editpulse.jobs.backfill import backfill_table
from editpulse.jobs.page_state import PageTable
from editpulse.jobs.repair import is_late, merge_late_edits
from editpulse.jobs.retention import prune_old_windows
from editpulse.operators.enrich import PAGE_KEYS
from editpulse.plans.backfills import backfill_gold_table
from editpulse.plans.definitions import TOP_PAGES_ORDER, EDIT_CTES
from editpulse.sources.captures import get_capture_end_time, read_edits
from editpulse.sources.gold import flatten_gold_rows
from editpulse.sources.workspace import scratch_path
from editpulse.streaming.replay import deliveries


def gold_late_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill project activity from on-time edits, then merge in the late-arriving edits."""
    edits = read_edits(spark, data_dir)
    on_time_edits = edits.filter(~is_late())
    gold_dir = scratch_path(spark, "gold")
    table = backfill_table(on_time_edits, gold_dir, "by_project", plain=False)
    return flatten_gold_rows(
        merge_late_edits(table, edits.filter(is_late()), edits)
    ).drop("window_end")


REPAIRED_ACTIVITY_SQL = f"""
WITH {EDIT_CTES}
SELECT minute_start AS window_start, project, count(*) AS edits,
    count(DISTINCT page_title) AS unique_pages, count(*) FILTER (bot) / count(*) AS bots_share,
    CASE count(*) FILTER (received_at > ts + INTERVAL 20 MINUTE)
        WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted' ELSE 'updated'
    END AS merge_action
FROM edits GROUP BY ALL
"""


def gold_top_pages_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune windows that start over a day before the capture ends to their top 30 pages."""
    table = backfill_gold_table(spark, data_dir, "top_pages")
    cutoff = get_capture_end_time(spark, data_dir) - timedelta(days=1)
    return prune_old_windows(table, cutoff, grace_seconds=0)


DOWNSAMPLED_WINDOWS_SQL = f"""
WITH {EDIT_CTES},
judged AS (
    SELECT *, window_start >= (SELECT max(received_at) FROM events) - INTERVAL 24 HOUR
        OR row_number() OVER (PARTITION BY window_start ORDER BY {TOP_PAGES_ORDER}) <= 30
        AS kept
    FROM top_pages
)
SELECT window_start, count(*) FILTER (kept) AS rows_kept,
    (sum(edits) FILTER (kept))::BIGINT AS edits_kept, count(*) FILTER (NOT kept) AS rows_removed
FROM judged GROUP BY ALL
"""


def page_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each page's edit count and latest edit with one upsert per daily batch."""
    edits = read_edits(spark, data_dir).select(
        "received_at", "ts", *PAGE_KEYS, "user", "length"
    )
    table = PageTable(spark, scratch_path(spark, "pages"))
    with deliveries(edits, HOURS_PER_DAY) as batch_dirs:
        for day, batch_dir in batch_dirs.items():
            batch_df = spark.read.schema(edits.schema).parquet(batch_dir.path)
            table.upsert(batch_df, f"day {day}")
    return table.read().select(
        *PAGE_KEYS, "edits", "first_ts", "last_ts", "last_editor", "last_length"
    )


PAGE_STATES_SQL = f"""
WITH {EDIT_CTES}
SELECT project, page_title, count(*) OVER page AS edits, min(ts) OVER page AS first_ts,
    ts AS last_ts, editor AS last_editor, length_new AS last_length
FROM edits WHERE project IS NOT NULL AND page_title IS NOT NULL
WINDOW page AS (PARTITION BY project, page_title)
QUALIFY row_number() OVER (
    page ORDER BY ts DESC, received_at DESC, length_new DESC NULLS LAST, editor DESC NULLS LAST
) = 1
"""
