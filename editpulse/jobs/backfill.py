"""Backfill the silver and gold layers. Reruns are idempotent: rows are replaced, not duplicated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from editpulse.functions.clock import SECONDS_PER_MINUTE
from editpulse.lineage import materialize
from editpulse.operators.activity import compute_project_activity
from editpulse.operators.crosslang import find_cross_language_pages
from editpulse.operators.enrich import filter_not_null, to_timestamped_edits
from editpulse.operators.pages import compute_page_activity, count_page_minutes
from editpulse.operators.spikes import score_minutes, build_spike_alerts
from editpulse.operators.windows import aggregate_per_minute, estimate_task_count
from editpulse.schemas import GOLD_INPUT_FIELDS
from editpulse.session import run_concurrently
from editpulse.settings import DASHBOARD_TABLES, DEFAULT_RULES, GoldRules
from editpulse.sources.bronze import read_bronze
from editpulse.sources.gold import GoldTable
from editpulse.sources.published import VersionedTable
from editpulse.sources.silver import EVENT_DATE, build_silver_rows


class EmptyHistoryError(ValueError):
    """Raised when a backfill finds no input events, most likely because of an incorrect path."""


def backfill_silver(events: DataFrame, path: str) -> VersionedTable:
    """Write all events with their derived columns, partitioned by event date.

    Events arrive roughly in time order, so they are written in input order without a shuffle.
    """
    table = VersionedTable(events.sparkSession, path, EVENT_DATE)
    table.replace(build_silver_rows(events))
    return table


def backfill_gold(
    edits: DataFrame,
    gold_dir: str,
    tables: Sequence[str] = DASHBOARD_TABLES,
    rules: GoldRules = DEFAULT_RULES,
    plain: bool = True,
) -> list[GoldTable]:
    """Rebuild gold tables. Unlike streaming, this includes late rows and open windows.

    Events are read and aggregated once, and the tables are built concurrently from those counts.
    With ``plain``, each is also published as plain Parquet under ``<gold_dir>/plain``. A table
    fed by a stream keeps its streamed rows for the windows that ``edits`` leaves open.

    Raises:
        EmptyHistoryError: If ``edits`` is empty but a target table has rows. Nothing is modified.
    """
    spark = edits.sparkSession
    targets = [GoldTable(spark, gold_dir, name) for name in tables]
    if any(table.stamps() != {} for table in targets) and edits.isEmpty():
        raise EmptyHistoryError(
            f"found no event, so the tables in {gold_dir} stay as they are"
        )
    counts = (
        aggregate_per_minute(edits, ["project"])
        if list(tables) == ["spikes"]
        else count_page_minutes(edits)
    )
    max_event_time = num_tasks = None
    # Sparse tables cannot infer the max event time from their rows, and sorts need the row count.
    if list(tables) != ["by_project"]:
        counts = materialize(counts)
        max_event_time, num_rows = counts.agg(
            F.max("minute") * SECONDS_PER_MINUTE, count("*")
        ).first()
        num_tasks = estimate_task_count(spark, num_rows)

    def rebuild_table(table: GoldTable) -> GoldTable:
        gold_df = _build_gold_rows(table.name, counts, rules, num_tasks)
        table.replace(
            gold_df, max_event_time, grouped_by_date=table.name == "top_pages"
        )
        if plain and not table.plain.exists():
            table.publish_plain()
        return table

    return run_concurrently(spark, rebuild_table, targets)


def backfill_table(
    edits: DataFrame,
    gold_dir: str,
    name: str,
    rules: GoldRules = DEFAULT_RULES,
    plain: bool = True,
) -> GoldTable:
    """Rebuild one gold table."""
    return backfill_gold(edits, gold_dir, [name], rules, plain)[0]


def backfill_from_bronze(
    spark: SparkSession,
    bronze_dir: str,
    gold_dir: str,
    tables: Sequence[str] = DASHBOARD_TABLES,
    rules: GoldRules = DEFAULT_RULES,
    silver_dir: str | None = None,
) -> list[GoldTable]:
    """Rebuild gold tables, and optionally silver, from flat, nested or compacted bronze."""
    if silver_dir is None:
        edits = to_timestamped_edits(read_bronze(spark, bronze_dir, GOLD_INPUT_FIELDS))
        return backfill_gold(edits, gold_dir, tables, rules)
    events = read_bronze(spark, bronze_dir)
    if events.isEmpty():
        raise EmptyHistoryError(
            f"found no event in {bronze_dir}, so all tables stay as they are"
        )
    edits = filter_not_null(backfill_silver(events, silver_dir).read(), "ts")
    return backfill_gold(edits, gold_dir, tables, rules)


def _build_gold_rows(
    name: str, counts: DataFrame, rules: GoldRules, num_tasks: int | None
) -> DataFrame:
    match name:
        case "by_project":
            return compute_project_activity(counts)
        case "top_pages":
            return compute_page_activity(counts, rules, num_tasks)
        case "crosslang":
            return find_cross_language_pages(counts, rules, num_tasks)
        case "spikes":
            by_project_minute = filter_not_null(counts, "project").groupBy(
                "project", "minute"
            )
            totals = by_project_minute.agg(F.sum("edits").alias("edits"))
            return build_spike_alerts(score_minutes(totals, ["project"], rules))
    raise ValueError(f"the table {name} cannot be backfilled")
