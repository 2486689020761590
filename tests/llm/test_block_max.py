"""Test block-max search against brute-force scoring."""

import random

import duckdb
import numpy as np
from pyspark.sql.functions import col

from editpulse.llm.block_max import BlockIndex, quantize, search_top_k
from editpulse.llm.queries import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from tests.comparison import assert_same_rows, collect_sorted, collect_tuples
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, row)), id_)
            for id_, row in rows
            if id_ != query_id
        ]
        for rank, (neg_score, id_) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, id_, -neg_score


def test_nearest_embeddings_matches_reference_sql(spark, recorded):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{recorded}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    assert_same_rows(nearest_embeddings(spark, recorded), expected)


def test_search_handles_ties_duplicates_and_ragged_vectors_across_tiles(spark):
    rng = random.Random(1)
    rows = [
        (id_, [rng.randint(-2, 2) for _ in range(rng.randint(0, 4))])
        for id_ in range(150)
    ]
    rows += [(500, [3, 3, 3])] * 7 + [(id_, [1, -1, 2]) for id_ in range(200, 270)]
    rows += [(600, [2**31 + 1, 1]), (601, [2**31 + 1, 2])]
    invalid_rows = [(700, None), (701, [9, None]), (None, [9, 9])]
    queries = rows[:150:3] + [(800, [2**30 + 1, 1])]
    actual = search_top_k(
        make_vectors_df(spark, rows + invalid_rows),
        make_vectors_df(spark, queries + queries[:2] + invalid_rows),
        k=5,
        skip_own_id=True,
        block_rows=4,
        tile_rows=40,
    )
    assert collect_sorted(actual) == collect_sorted(
        list(brute_force_top_k(rows, queries, 5))
    )


def test_search_handles_fewer_than_k_rows_and_empty_input(spark):
    df = make_vectors_df(spark, [(1, [2]), (2, [-3])])
    assert collect_sorted(search_top_k(df, df, k=5, skip_own_id=True)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert search_top_k(make_vectors_df(spark, []), df, k=5).count() == 0


def test_search_prunes_most_blocks_when_rows_are_clustered():
    rng = np.random.default_rng(1)
    rows = np.repeat(np.eye(50) * 100, 64, axis=0) + rng.integers(-1, 2, (3200, 50))
    index = BlockIndex(np.arange(3200), rows, block_rows=32)
    scores, _ = index.search(rows[::100], k=5)
    np.testing.assert_array_equal(scores, -np.sort(-rows[::100] @ rows.T)[:, :5])
    assert index.blocks_scored == 2 * 32


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    rows = [[0.5, -0.001], [], None, [None], [float("nan")], [1.0, float("-inf")]]
    df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    assert (
        collect_tuples(df.select(quantize(col("v"), 256)))
        == [([128, -1],), ([],)] + [(None,)] * 4
    )
