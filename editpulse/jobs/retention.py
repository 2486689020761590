"""Prune old windows to limit the growth of the ``top_pages`` gold table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from editpulse.jobs.compaction import compact_gold
from editpulse.lineage import materialize
from editpulse.operators.ranking import top_pages_order, top_per_group
from editpulse.operators.skew import broadcast_if_small
from editpulse.settings import PANEL_ROWS
from editpulse.sources.gold import WINDOW_DATE, GoldTable
from editpulse.sources.published import rebalance_for_write, collect_partition_values


def prune_old_windows(
    table: GoldTable,
    cutoff: datetime,
    keep: int = PANEL_ROWS,
    grace_seconds: float | None = None,
) -> DataFrame:
    """Retain only the top ``keep`` pages in windows starting before the timezone-aware ``cutoff``.

    Only date partitions with rows to remove are rewritten, so a rerun writes nothing. Returns the
    retained row and edit counts and the number of rows removed by this run, per window.
    ``grace_seconds`` is how long readers may still need the old files (see ``clean_up``).
    """
    compact_gold(table)
    stats_df = materialize(_compute_window_stats(table.archived(), keep))
    oversized_df = stats_df.filter(
        (col("window_start") < cutoff) & (col("rows_before") > keep)
    )
    dates = collect_partition_values(oversized_df, WINDOW_DATE)
    if dates:
        archived_df = table.archived(dates)
        is_old = col("window.start") < cutoff
        candidates_df = _filter_top_candidates(archived_df.filter(is_old), oversized_df)
        top_pages_df = top_per_group(
            candidates_df, ["window.start"], top_pages_order(), keep
        )
        pruned_df = rebalance_for_write(top_pages_df.drop("pos"), WINDOW_DATE)
        table.rewrite(archived_df.filter(~is_old).unionByName(pruned_df), dates)
    table.archive.clean_up(grace_seconds)

    retained_counts_df = _aggregate_by_window(
        table.archived(),
        count("*").alias("rows_kept"),
        F.sum("edits").alias("edits_kept"),
    )
    return retained_counts_df.join(stats_df, [WINDOW_DATE, "window_start"]).select(
        "window_start",
        "rows_kept",
        "edits_kept",
        (col("rows_before") - col("rows_kept")).alias("rows_removed"),
    )


def _compute_window_stats(df: DataFrame, keep: int) -> DataFrame:
    """Compute each window's row count (``rows_before``) and pruning threshold (``outdone``).

    The threshold is the highest edit count in the window that at least ``keep`` pages exceed.
    """
    window_keys = [WINDOW_DATE, "window_start"]
    keyed_df = df.withColumn("window_start", col("window.start"))
    histogram_df = keyed_df.groupBy(*window_keys, "edits").agg(
        count("*").alias("pages")
    )
    by_edits_desc = Window.partitionBy(*window_keys).orderBy(desc("edits"))
    ranked_df = histogram_df.withColumn(
        "busier", F.sum("pages").over(by_edits_desc) - col("pages")
    )
    return ranked_df.groupBy(*window_keys).agg(
        F.sum("pages").alias("rows_before"),
        F.max(when(col("busier") >= keep, col("edits"))).alias("outdone"),
    )


def _filter_top_candidates(df: DataFrame, stats_df: DataFrame) -> DataFrame:
    """Drop rows at or below the edit threshold, so only the top pages and ties need sorting."""
    thresholds_df = broadcast_if_small(stats_df.select("window_start", "outdone"))
    same_window = col("window.start") == col("window_start")
    return df.join(
        thresholds_df, same_window & (col("edits") <= col("outdone")), "anti"
    )


def _aggregate_by_window(df: DataFrame, *aggregates: Column) -> DataFrame:
    return df.groupBy(WINDOW_DATE, col("window.start").alias("window_start")).agg(
        *aggregates
    )
