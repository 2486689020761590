"""Revert detection based on page length.

An edit reverts another editor's edit to the same page if it swaps the old and new lengths and
occurs strictly later, within the time tolerance.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    last,
    least,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from editpulse.functions.clock import MICROS_PER_MINUTE, floor_div
from editpulse.lineage import materialize
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.ranking import top_per_group
from editpulse.operators.skew import salt
from editpulse.operators.windows import split_into_range_blocks, alias_columns
from editpulse.settings import WINDOW_MINUTES

CHANGE_KEYS = [*PAGE_KEYS, "ts", "editor", "length_old", "length_new"]

# As-of join keys: the length transition, the search direction (backward or forward) and the page.
_TRANSITION_KEYS = ["source", "target", "looks_back", *PAGE_KEYS]


def get_distinct_size_changes(edits: DataFrame, **aggregates: Column) -> DataFrame:
    """Deduplicate edits that changed a known page's length, optionally aggregating duplicates."""
    flat_df = edits.withColumns(
        {
            "editor": col("user"),
            "length_old": col("length.old"),
            "length_new": col("length.new"),
        }
    )
    changes = filter_not_null(flat_df, *CHANGE_KEYS).filter(
        col("length_old") != col("length_new")
    )
    if not aggregates:
        return changes.select(*CHANGE_KEYS).distinct()
    return changes.groupBy(*CHANGE_KEYS).agg(*alias_columns(aggregates))


def filter_revert_candidates(edits: DataFrame) -> DataFrame:
    """Keep edits whose page also has the inverse length change.

    Only these few edits can revert or be reverted, and finding them only requires shuffling
    hashes. False positives from hash collisions are removed later by the exact comparison.
    """
    old = col("length.old")
    new = col("length.new")
    pair_hash = xxhash64(*PAGE_KEYS, least(old, new), greatest(old, new))
    keyed = (
        filter_not_null(edits, *PAGE_KEYS)
        .filter(old != new)
        .withColumn("_pair", pair_hash)
    )
    directions = keyed.groupBy("_pair").agg(
        (bool_or(old < new) & bool_or(old > new)).alias("both")
    )
    bidirectional_pairs = materialize(directions.filter("both").select("_pair"))
    return keyed.join(bidirectional_pairs, "_pair", "semi").drop("_pair")


def find_reverting_edits(
    edits: DataFrame, within_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return each reverting edit with the editor and timestamp of the latest edit it reverts."""
    return _match_reverted_edits(_build_asof_rows(edits), within_minutes).select(
        *CHANGE_KEYS,
        col("opposite.editor").alias("reverted_editor"),
        timestamp_micros("opposite.clock").alias("reverted_ts"),
    )


def assign_revert_roles(
    edits: DataFrame, within_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Return distinct edits involved in a revert, with ``reverting`` and ``reverted`` flags."""
    backward = _build_asof_rows(edits)
    forward = backward.withColumns(
        {"clock": -col("clock"), "block": -col("block"), "looks_back": lit(False)}
    )
    matched = _match_reverted_edits(backward.union(forward), within_minutes)
    return matched.groupBy(*CHANGE_KEYS).agg(
        bool_or("looks_back").alias("reverting"),
        bool_or(~col("looks_back")).alias("reverted"),
    )


def find_edit_wars(edits: DataFrame, within_minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Find pairs of editors who reverted each other on a page, with revert counts and time range.

    To avoid an edit-level self-join, time is bucketed into slots of ``within_minutes``. Two
    timestamps determine whether a revert in a slot matches an editor: their first matching edit in
    that slot and their last in the previous one. Each revert joins once to each reverted editor.

    Editors are prefiltered before pairing. Both must revert and be reverted on the page, and at
    least one must have edited it more than once.
    """
    tolerance = within_minutes * MICROS_PER_MINUTE
    ts_micros = unix_micros("ts")
    edit_slot = floor_div(unix_micros("ts"), tolerance)
    changes = materialize(
        _filter_editors_with_both_roles(
            materialize(assign_revert_roles(edits, within_minutes))
        )
    )
    reverted_editors = (
        changes.filter("reverted")
        .withColumn("slot", explode(array(edit_slot, edit_slot + 1)))
        .groupBy(
            *PAGE_KEYS,
            col("length_new").alias("length_old"),
            col("length_old").alias("length_new"),
            "slot",
            col("editor").alias("victim"),
            col("returns").alias("victim_returns"),
            salt("editor").alias("part"),
        )
        .agg(
            F.min(when(col("slot") == edit_slot, ts_micros)).alias("first_in_slot"),
            F.max(when(col("slot") > edit_slot, ts_micros)).alias("last_before_slot"),
        )
    )
    within_tolerance = (col("first_in_slot") < ts_micros) | (
        col("last_before_slot") >= ts_micros - tolerance
    )
    join_keys = [*PAGE_KEYS, "length_old", "length_new", "slot"]
    bucket_keys = ["victim_returns", "part"]
    reverts = (
        changes.filter("reverting")
        .withColumn("slot", edit_slot)
        .join(reverted_editors.select(*join_keys, *bucket_keys).distinct(), join_keys)
        .filter("returns OR victim_returns")
        .join(reverted_editors, [*join_keys, *bucket_keys])
        .filter(within_tolerance & (col("editor") != col("victim")))
    )
    pairs = reverts.groupBy(
        *PAGE_KEYS,
        least("editor", "victim").alias("editor_a"),
        greatest("editor", "victim").alias("editor_b"),
    ).agg(
        count_if(col("editor") < col("victim")).alias("a_reverts"),
        count_if(col("editor") > col("victim")).alias("b_reverts"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return pairs.filter((col("a_reverts") > 0) & (col("b_reverts") > 0))


def _filter_editors_with_both_roles(roles: DataFrame) -> DataFrame:
    """Keep rows for editors who both revert and are reverted on a page.

    ``returns`` flags those with edits at multiple timestamps. Pages with no such editor are dropped.
    """
    editors = roles.groupBy(*PAGE_KEYS, "editor").agg(
        (bool_or("reverting") & bool_or("reverted")).alias("both"),
        (F.min("ts") < F.max("ts")).alias("returns"),
    )
    candidate_editors = editors.filter("both").drop("both")
    candidate_pages = candidate_editors.filter("returns").select(*PAGE_KEYS).distinct()
    return roles.join(
        candidate_editors.join(candidate_pages, PAGE_KEYS), [*PAGE_KEYS, "editor"]
    )


def _build_asof_rows(edits: DataFrame) -> DataFrame:
    """Build both sides of the as-of join for edits that may be involved in a revert.

    Each edit yields a candidate row (``is_offer``) keyed by its own lengths and a probe row keyed
    by the swapped lengths. Rows are stored in equal-sized range blocks, so even a burst of edits
    on one page is distributed across tasks.
    """

    def build_transition(
        source_col: str, target_col: str, is_candidate: bool
    ) -> Column:
        lengths = col(source_col).alias("source"), col(target_col).alias("target")
        return struct(*lengths, lit(is_candidate).alias("is_offer"))

    sides = build_transition("length_old", "length_new", True), build_transition(
        "length_new", "length_old", False
    )
    exploded = get_distinct_size_changes(filter_revert_candidates(edits)).select(
        "*", inline(array(*sides))
    )
    asof_rows = exploded.withColumns(
        {"clock": unix_micros("ts"), "looks_back": lit(True)}
    )
    return split_into_range_blocks(asof_rows, _TRANSITION_KEYS, col("clock"))


def _match_reverted_edits(asof_rows: DataFrame, within_minutes: int) -> DataFrame:
    """Match probe rows to the latest prior candidate by another editor within the time tolerance.

    This as-of join uses one sort per block. The match, ``opposite``, is the preceding candidate
    or, if that has the same editor, the last one by a different editor. Unmatched rows are dropped.
    """
    with_carryover = asof_rows.unionByName(
        _get_carryover_candidates(asof_rows), allowMissingColumns=True
    )
    probes = _with_prior_candidates(with_carryover, [*_TRANSITION_KEYS, "block"])
    matched = probes.withColumn(
        "opposite", coalesce(_latest_if_other_editor(), "displaced")
    )
    elapsed_micros = col("clock") - col("opposite.clock")
    return matched.filter(elapsed_micros <= within_minutes * MICROS_PER_MINUTE)


def _get_carryover_candidates(asof_rows: DataFrame) -> DataFrame:
    """For each block, return the candidates from earlier blocks that can match it (at most two).

    Applies the same as-of scan to the latest candidates of the last two editors in each block.
    """
    block_keys = [*_TRANSITION_KEYS, "block"]
    by_editor = asof_rows.filter("is_offer").groupBy(*block_keys, "is_offer", "editor")
    latest_first = [desc("clock"), asc("editor")]
    block_tails = top_per_group(
        by_editor.agg(F.max("clock").alias("clock")), block_keys, latest_first, 2
    )
    block_starts = asof_rows.groupBy(*block_keys).agg(
        F.min("clock").alias("clock"), lit(False).alias("is_offer")
    )
    probes = _with_prior_candidates(
        block_tails.unionByName(block_starts, allowMissingColumns=True),
        _TRANSITION_KEYS,
    )
    carryover = inline(array_compact(array("latest", "displaced")))
    return probes.select(*block_keys, carryover, lit(True).alias("is_offer"))


def _with_prior_candidates(
    asof_rows: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Return the probe rows with two prior candidates from their window partition.

    ``latest`` is the most recent candidate, and ``displaced`` is the most recent one whose editor
    differs from that of ``latest``.
    """
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy("clock", "is_offer", desc("editor"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def last_candidate_value(value: Column) -> Column:
        return last(when(col("is_offer"), value), ignorenulls=True).over(
            preceding_window
        )

    with_latest = asof_rows.withColumn(
        "latest", last_candidate_value(struct("clock", "editor"))
    )
    return with_latest.withColumn(
        "displaced", last_candidate_value(_latest_if_other_editor())
    ).filter("NOT is_offer")


def _latest_if_other_editor() -> Column:
    return when(col("latest.editor") != col("editor"), col("latest"))
