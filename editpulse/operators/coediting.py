"""Analyze the graph of users who edit the same titles to help detect coordinated accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from editpulse.functions.clock import SECONDS_PER_MINUTE, epoch_period, seconds_between
from editpulse.lineage import materialize
from editpulse.operators.enrich import filter_not_null, is_human
from editpulse.operators.graphs import bipartite_core, connected_components
from editpulse.operators.skew import salt, with_group_totals
from editpulse.settings import WINDOW_MINUTES


def find_coediting_groups(
    edits: DataFrame, within_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Group human editors connected by edits to the same title at most ``within_minutes`` apart.

    ``group_id`` is the minimum username in the connected component. Isolated editors are excluded.
    """
    human_edits = filter_not_null(edits.filter(is_human()), "user", "page_title")
    components = connected_components(
        _build_spanning_edges(human_edits, within_minutes)
    )
    group_members = with_group_totals(
        components,
        ["label"],
        "node",
        group_id=(F.min, "node"),
        group_size=(F.sum, lit(1)),
    )
    return group_members.select(col("node").alias("editor"), "group_id", "group_size")


def find_coediting_core(events: DataFrame, min_degree: int = 3) -> DataFrame:
    """Return the k-core (k = ``min_degree``) of the bipartite graph of human editors and titles."""
    human_edits = filter_not_null(events.filter(is_human()), "user", "title")
    edges = human_edits.select(
        col("user").alias("a"), col("title").alias("b")
    ).distinct()
    return bipartite_core(edges, min_degree).select(
        col("a").alias("editor"),
        col("b").alias("page_title"),
        col("a_degree").alias("editor_titles"),
        col("b_degree").alias("title_editors"),
    )


def _build_spanning_edges(edits: DataFrame, within_minutes: int) -> DataFrame:
    """Build a linear-size edge list with the same connectivity as the full co-editing graph.

    All editors of a title within one time slot of ``within_minutes`` are connected. Each is linked
    to the representative (minimum username) of their salt bucket in that slot, so only
    representatives are compared across buckets. These are linked to the slot's minimum username,
    and to the next slot's if its first edit is within ``within_minutes`` of the bucket's last edit.
    """
    max_gap_seconds = within_minutes * SECONDS_PER_MINUTE
    user_slots = edits.groupBy(
        "page_title", epoch_period("ts", max_gap_seconds).alias("slot"), "user"
    ).agg(F.min("ts").alias("opens"), F.max("ts").alias("closes"))
    bucket_window = Window.partitionBy("page_title", "slot", salt("user"))
    bucketed = user_slots.withColumns(
        {
            "head": F.min("user").over(bucket_window),
            "opens": F.min("opens").over(bucket_window),
            "closes": F.max("closes").over(bucket_window),
        }
    )
    bucketed = materialize(bucketed)

    is_target_slot = col("slot") == col("meeting")
    target_slot_window = Window.partitionBy("page_title", "meeting")
    representatives = (
        bucketed.filter(col("user") == col("head"))
        .withColumn("meeting", explode(array("slot", col("slot") + 1)))
        .withColumns(
            {
                "host": F.min(when(is_target_slot, col("user"))).over(
                    target_slot_window
                ),
                "opens": F.min(when(is_target_slot, col("opens"))).over(
                    target_slot_window
                ),
            }
        )
        .filter(seconds_between("closes", "opens") <= max_gap_seconds)
    )
    return (
        bucketed.select("user", "head")
        .union(representatives.select("user", "host"))
        .toDF("a", "b")
    )
