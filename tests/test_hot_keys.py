"""Data skew tests: work must be distributed across tasks even when all rows share one key."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, unix_micros, unix_seconds

from editpulse.operators.enrich import PAGE_KEYS
from editpulse.operators.new_pages import (
    select_creation_frames,
    select_creations_and_edits,
    followups,
    aggregate_by_slot,
)
from editpulse.operators.reverts import (
    find_edit_wars,
    assign_revert_roles,
    find_reverting_edits,
)
from editpulse.operators.skew import with_group_totals
from editpulse.operators.windows import (
    split_into_range_blocks,
    shared_windows,
    sliding_runs,
    with_running_extreme,
    with_trailing_sums,
    with_multiple_values_flag,
)
from editpulse.session import configured
from tests.comparison import collect_tuples

# Disable AQE coalescing and broadcast joins so each row stays in the partition that processed it.
FIXED_PARTITIONS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}

OPERATORS = {
    "group_totals": lambda df: with_group_totals(
        df, ["key"], "minute", n=(F.sum, "edits")
    ),
    "trailing_sums": lambda df: with_trailing_sums(df, ["key"], n=("edits", 10)),
    "sliding_runs": lambda df: sliding_runs(df, ["key"], 10),
    "shared_windows": lambda df: shared_windows(df, ["key"], "project", 10),
    "varied": lambda df: with_multiple_values_flag(df, ["key"], "project", 9).filter(
        "varied"
    ),
    "running": lambda df: with_running_extreme(
        df, "n", F.max, col("edits"), keys=["key"], order=col("minute"), block_size=60
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_partitions(spark, name):
    skewed_df = spark.range(100_000).selectExpr(
        "'hot' || left(string(id), 0) AS key",
        "id AS minute",
        "id % 2 AS project",
        "1L AS edits",
    )
    assert_evenly_distributed(spark, lambda: OPERATORS[name](skewed_df))


def assert_evenly_distributed(spark, build_df):
    with configured(spark, FIXED_PARTITIONS):
        partition_ids = [
            partition_id
            for partition_id, _ in collect_tuples(
                build_df().select(spark_partition_id(), F.hash("*"))
            )
        ]
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 5


def make_revert_burst(spark, n_edits):
    """Build ten minutes of edits to one page, each by a new editor reverting the previous edit."""
    return spark.range(n_edits).selectExpr(
        "'hot' || left(string(id), 0) AS project",
        "'Page' || left(string(id), 0) AS page_title",
        f"timestamp_micros(600000000 + id * {600_000_000 // n_edits}) AS ts",
        "string(id) AS user",
        "named_struct('old', int(id % 2), 'new', int(1 - id % 2)) AS length",
        "if(id % 3 = 0, 'new', 'edit') AS type",
    )


def test_previous_edit_lookup_on_hot_page_is_distributed(spark):
    def build_previous_edits():
        ts_micros = unix_micros("ts")
        blocks = split_into_range_blocks(
            make_revert_burst(spark, 20_000), PAGE_KEYS, ts_micros
        )
        return with_running_extreme(
            blocks, "previous", F.max, ts_micros, keys=PAGE_KEYS, order=ts_micros
        )

    assert_evenly_distributed(spark, build_previous_edits)


def test_followup_counting_on_creation_burst_is_distributed(spark):
    frames = select_creation_frames(
        aggregate_by_slot(select_creations_and_edits(make_revert_burst(spark, 6_000)))
    )
    assert_evenly_distributed(spark, lambda: followups(frames))
    counts = sorted(
        collect_tuples(followups(frames).select("followups", "other_editors"))
    )
    assert counts == [(n, n) for n in range(2, 4_001, 2)]


def test_revert_matching_on_hot_page_is_distributed(spark):
    with configured(spark, FIXED_PARTITIONS | {"spark.sql.shuffle.partitions": "32"}):
        partition_ids = collect_tuples(
            find_reverting_edits(make_revert_burst(spark, 20_000)).select(
                spark_partition_id()
            )
        )
    assert len(partition_ids) == 19_999
    assert max(map(partition_ids.count, set(partition_ids))) <= len(partition_ids) / 5


def test_reverts_across_blocks_match_brute_force(spark):
    # One editor makes most edits and many share a timestamp, so matches span blocks and often tie.
    rng = random.Random(1)
    rows = {
        (rng.randrange(300), rng.choice("m" * 30 + "az"), n % 2) for n in range(300)
    }
    edits = spark.createDataFrame(
        sorted(rows), "second long, user string, old int"
    ).selectExpr(
        *(
            "'hot' AS project",
            "'Page' AS page_title",
            "timestamp_seconds(second) AS ts",
            "user",
        ),
        "named_struct('old', old, 'new', 1 - old) AS length",
    )
    pairs = [
        (later, earlier)
        for later in rows
        for earlier in rows
        if 0 < later[0] - earlier[0] <= 60
        and later[1] != earlier[1]
        and later[2] != earlier[2]
    ]
    nearest_matches = dict(
        sorted(pairs, key=lambda pair: (-pair[1][0], pair[1][1]), reverse=True)
    )
    reverted = {earlier for _, earlier in pairs}
    edit_cols = unix_seconds("ts"), "editor", "length_old"
    with configured(spark, FIXED_PARTITIONS):
        reverted_cols = unix_seconds("reverted_ts"), "reverted_editor"
        actual = collect_tuples(
            find_reverting_edits(edits, 1).select(*edit_cols, *reverted_cols)
        )
        roles = collect_tuples(
            assign_revert_roles(edits, 1).select(*edit_cols, "reverting", "reverted")
        )
    assert sorted(actual) == sorted(
        later + earlier[:2] for later, earlier in nearest_matches.items()
    )
    matched_edits = sorted(reverted | nearest_matches.keys())
    assert sorted(roles) == [
        (*row, row in nearest_matches, row in reverted) for row in matched_edits
    ]


def test_large_burst_of_one_way_reverts_yields_no_edit_wars(spark):
    assert find_edit_wars(make_revert_burst(spark, 100_000)).count() == 0
