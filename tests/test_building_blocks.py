"""Test the block-partitioned and salted operators against brute-force implementations."""

from collections import Counter, defaultdict

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, least, lit

from editpulse.operators.sites import with_site
from editpulse.operators.skew import with_group_totals
from editpulse.operators.windows import (
    shared_windows,
    count_sliding_edits,
    with_running_extreme,
    with_trailing_sums,
)
from editpulse.session import configured
from editpulse.sources.captures import read_edits, read_table
from tests.comparison import collect_sorted, get_physical_plan, collect_tuples

# Generate minutes near block boundaries: the epoch and the ends of an hour and a day.
MINUTES = st.tuples(st.sampled_from([0, 60, 1440]), st.integers(-12, 12)).map(sum)
KEYS = st.sampled_from(["a", "b", None])
COUNTS = st.dictionaries(
    st.tuples(KEYS, MINUTES), st.integers(1, 9), min_size=15, max_size=60
)
LENGTHS = st.sampled_from([10, 1, 3, 75, 1500])

few_examples = settings(
    max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate]
)


def make_counts_df(spark, counts):
    rows = [(*key, edits) for key, edits in counts.items()]
    return spark.createDataFrame(rows, "key string, minute long, edits long").coalesce(
        2
    )


@few_examples
@given(counts=COUNTS, length=LENGTHS)
def test_sliding_edits(spark, counts, length):
    expected = Counter()
    for (key, minute), edits in counts.items():
        expected.update({(key, minute - offset): edits for offset in range(length)})
    actual = count_sliding_edits(make_counts_df(spark, counts), ["key"], length)
    assert collect_sorted(actual) == collect_sorted(
        [(*window, edits) for window, edits in expected.items()]
    )


@few_examples
@given(counts=COUNTS, length=LENGTHS)
def test_trailing_sums(spark, counts, length):
    expected = [
        (
            key,
            minute,
            edits,
            sum(counts.get((key, minute - offset), 0) for offset in range(length)),
        )
        for (key, minute), edits in counts.items()
    ]
    actual = with_trailing_sums(
        make_counts_df(spark, counts), ["key"], total=("edits", length)
    )
    assert collect_sorted(actual) == collect_sorted(expected)


@few_examples
@given(counts=COUNTS, length=LENGTHS)
def test_shared_windows(spark, counts, length):
    windows = defaultdict(Counter)
    for (key, minute), edits in counts.items():
        for offset in range(length):
            windows[minute - offset][key] += edits
    expected = [
        (start, ["a", "b"], edits_by_key.total())
        for start, edits_by_key in windows.items()
        if edits_by_key["a"] and edits_by_key["b"]
    ]
    actual = shared_windows(
        make_counts_df(spark, counts), [], "key", length, total=F.sum("edits")
    )
    assert collect_sorted(actual) == collect_sorted(expected)


@few_examples
@given(counts=COUNTS, block_size=LENGTHS)
def test_running_extremes_propagate_across_empty_blocks(spark, counts, block_size):
    def get_preceding_counts(key, minute):
        return [
            n
            for (other_key, m), n in counts.items()
            if other_key == key and m // 2 < minute // 2
        ]

    expected = [
        (*key, edits, max(get_preceding_counts(*key), default=None))
        for key, edits in counts.items()
    ]
    actual = with_running_extreme(
        make_counts_df(spark, counts),
        "record",
        F.max,
        col("edits"),
        keys=["key"],
        order=floor(col("minute") / 2),
        block_size=block_size,
    )
    assert collect_sorted(actual) == collect_sorted(expected)


def test_group_totals_with_hot_key(spark):
    skewed_df = spark.range(3_000).withColumn("key", least("id", lit(2)))
    totals_df = with_group_totals(
        skewed_df, ["key"], "id", size=(F.sum, lit(1)), top=(F.max, "id")
    )
    summary = totals_df.groupBy("key", "size", "top").count()
    assert sorted(collect_tuples(summary)) == [
        (0, 1, 0, 1),
        (1, 1, 1, 1),
        (2, 2_998, 2_999, 2_998),
    ]


def test_salted_site_join_matches_broadcast_join(spark, awkward):
    edits = read_edits(spark, awkward)
    site_directory = read_table(spark, awkward, "site_directory")
    columns = ["ts", "server_name", "wiki", "site", "lang", "family"]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast = with_site(edits, site_directory).select(columns)
        salted = with_site(edits, site_directory, max_broadcast_bytes=0).select(columns)
        assert "Broadcast" in get_physical_plan(broadcast)
        assert "Broadcast" not in get_physical_plan(salted)
        assert collect_sorted(salted) == collect_sorted(broadcast)
    assert salted.count() == edits.count()
