"""Test vector bin packing: shard selection, load balancing and edge-case rows."""

import random

import numpy as np
import pyarrow.parquet as pq

from editpulse.llm.queries import balanced_shards
from editpulse.llm.sharding import assign_shards, choose_shard, write_shards
from tests.comparison import collect_sorted
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
)


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_chooses_highest_dot_product_among_shards_with_byte_capacity():
    remaining_capacity = np.array(
        [[0.9, 0.1, 0.1], [0.5, 0.5, 0.5], [0.1, 0.9, 0.9], [0.5, 0.5, 0.5]]
    )
    loads = [[0.4, 0, 0], [0.1, 0.3, 0.3], [0.2, 0.3, 0.3], [2, 9, 9]]
    assert [choose_shard(remaining_capacity, np.array(load)) for load in loads] == [
        0,
        2,
        1,
        0,
    ]


def test_balances_bytes_tokens_and_rows_with_many_lanes_and_splits_hot_group(spark):
    rng = random.Random(1)
    hot_text = generate_text(0, 40)
    texts = [
        generate_text(n, int(rng.lognormvariate(3, 0.8)) + 5) for n in range(1, 3000)
    ]
    texts = [text.replace(" ", "", rng.choice([0, 0, 30])) for text in texts]
    rows = list(enumerate(texts + rng.choices(texts[:100], k=500) + [hot_text] * 1700))
    assigned_df = assign_shards(documents(spark, rows), 8, lane_groups=700)
    assignments = assigned_df.toPandas().assign(
        tokens=lambda pdf: pdf["text"].str.split().str.len(), rows=1
    )
    loads = assignments.groupby("shard")[["size", "tokens", "rows"]].sum()
    assert len(assignments) == len(rows) and list(loads.index) == list(range(8))
    assert (loads.max() / loads.min() < [1.01, 1.15, 1.15]).all()
    shards_per_text = assignments.groupby("text")["shard"].nunique()
    assert shards_per_text.pop(hot_text) > 2 and shards_per_text.max() == 1
    assert_contiguous_slots(assignments)

    reassigned_df = assign_shards(documents(spark, rows[::-1], 5), 8, lane_groups=700)
    columns = "doc_id", "shard", "slot"
    assert collect_sorted(reassigned_df.select(*columns)) == collect_sorted(
        assigned_df.select(*columns)
    )


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = make_edge_case_rows()
    path = tmp_path / "shards"
    write_shards(assign_shards(documents(spark, rows), 3), str(path))
    written = pq.read_table(path)
    expected = [(id_, text, len((text or "").encode()) + 16) for id_, text in rows]
    assert collect_sorted(written.select(["doc_id", "text", "size"])) == collect_sorted(
        expected
    )
    assert all(
        set(written[name].to_pylist()) == {name}
        for name in CONFLICTING_COLUMNS
        if name != "size"
    )
    for shard_dir in path.glob("shard=*"):
        slots = pq.read_table(sorted(shard_dir.glob("*.parquet")))["slot"].to_pylist()
        assert slots == list(range(len(slots)))


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_report_produces_forty_balanced_shards(spark, recorded):
    assignments = balanced_shards(spark, recorded).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(40)) and sizes.max() / sizes.min() < 1.02
    assert assignments["doc_id"].is_unique
    assert_contiguous_slots(assignments)
