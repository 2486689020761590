"""Exact top-k inner-product search with block-max pruning.

Rows are sorted by id and split into small blocks. A block's maximum and minimum weight in each
dimension give an upper bound on the score of every row in it. A query visits blocks in descending
order of these bounds, scores them through their forward index, and stops at the first bound below
its k-th best score (Mallia, Suel and Tonellotto, 2024).

Spark partitions the rows into id ranges and the queries into batches, both of bounded size. Each
task searches one range for one batch and emits up to k rows per query.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from editpulse.lineage import materialize_as_table
from editpulse.llm.arrays import expand_indices, run_offsets
from editpulse.operators.ranking import top_per_group

_QUERY_BATCH_SIZE = 1024
_MAX_WAVE_ROWS = 2048
_HITS_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "variant", "vec_id", "score"], pa.int64())
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``; return null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    is_valid = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_valid, transform(doubles, lambda x: floor(x * scale)))


def search_top_k(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = False,
    block_rows: int = 32,
    tile_rows: int = 32_768,
) -> DataFrame:
    """Return the ``k`` rows with the highest integer inner product for each query.

    Both inputs have ``vec_id`` and ``vector``, an array of integers. Returns ``query_id``, a
    1-based ``rank``, ``vec_id`` and ``score``. A task holds about ``tile_rows`` rows of each input.

    Ties are broken by ascending id. Rows with a null id, vector or component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows are ranked separately, while
    queries are deduplicated. Scores saturate at the int64 limits. Other columns are ignored, and
    an empty input gives an empty result.
    """
    if min(k, block_rows, tile_rows) < 1:
        raise ValueError("k, block_rows and tile_rows must be positive")
    counts_df = _filter_valid_vectors(rows).groupBy("vec_id", "vector").count()
    partitioned_df = counts_df.repartitionByRange(
        rows.count() // tile_rows + 1, "vec_id", F.hash("vector")
    )
    segments_df = materialize_as_table(
        partitioned_df.withColumn("segment", spark_partition_id())
    )
    last_segment = segments_df.agg(F.max("segment")).first()[0] or 0
    queries = materialize_as_table(_filter_valid_vectors(queries).distinct())
    last_batch = queries.count() // tile_rows

    # At most k copies of a row can appear in the top k.
    copies = explode(sequence(lit(1), least("count", lit(k))))
    index_df = segments_df.withColumn("copy", copies).withColumn(
        "batch", _explode_range(last_batch)
    )
    tiled_queries_df = queries.select(
        "*",
        xxhash64("vector").alias("variant"),
        pmod(F.hash("vec_id", "vector"), lit(last_batch + 1)).alias("batch"),
        _explode_range(last_segment).alias("segment"),
    )
    search_fn = partial(
        _search_tile, k=k, skip_own_id=skip_own_id, block_rows=block_rows
    )
    tiles = index_df.groupBy("segment", "batch").cogroup(
        tiled_queries_df.groupBy("segment", "batch")
    )
    hits_df = tiles.applyInArrow(
        search_fn, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
    )
    top_k_df = top_per_group(
        hits_df, ["query_id", "variant"], [desc("score"), asc("vec_id")], k
    )
    return top_k_df.select("query_id", col("pos").alias("rank"), "vec_id", "score")


class BlockIndex:
    """Block-max index holding each block's forward index and per-dimension min and max weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        self.n_rows = len(ids)
        self.places = np.arange(self.n_rows + -self.n_rows % block_rows).reshape(
            -1, block_rows
        )
        padded_idx = np.minimum(self.places, self.n_rows - 1)
        self.ids = ids[padded_idx]
        self.forward = vectors[padded_idx]
        self.highest, self.lowest = self.forward.max(axis=1), self.forward.min(axis=1)
        self.blocks_scored = 0

    def search(
        self, queries: np.ndarray, k: int, exclude_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k scores and row indices. Unfilled slots score ``-inf``.

        All queries advance in lockstep through batches of blocks that double in size up to a cap.
        """
        bounds = (
            np.maximum(queries, 0) @ self.highest.T
            + np.minimum(queries, 0) @ self.lowest.T
        )
        block_order = np.argsort(-bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(bounds, block_order, axis=1)
        top_scores = np.full((len(queries), k), -np.inf, queries.dtype)
        top_idx = np.zeros(top_scores.shape, np.int64)
        for block_span in self._waves():
            query_idx, offsets = np.nonzero(bounds[:, block_span] >= top_scores[:, -1:])
            if not len(query_idx):
                break
            block_idx = block_order[query_idx, block_span.start + offsets]
            scores = self._score(queries, query_idx, block_idx)
            row_idx = self.places[block_idx]
            kth_score = top_scores[query_idx, -1:]
            kth_idx = top_idx[query_idx, -1:]
            is_better = (scores > kth_score) | (
                (scores == kth_score) & (row_idx < kth_idx)
            )
            is_better &= row_idx < self.n_rows
            if exclude_ids is not None:
                is_better &= self.ids[block_idx] != exclude_ids[query_idx, None]
            hit_query_idx = query_idx[np.nonzero(is_better)[0]]
            top_scores, top_idx = _merge_top_k(
                top_scores,
                top_idx,
                hit_query_idx,
                scores[is_better],
                row_idx[is_better],
            )
        return top_scores, top_idx

    def _waves(self) -> Iterator[slice]:
        n_blocks, block_rows = self.places.shape
        start = 0
        while start < n_blocks:
            length = max(1, min(start, _MAX_WAVE_ROWS // block_rows))
            yield slice(start, start + length)
            start += length

    def _score(
        self, queries: np.ndarray, query_idx: np.ndarray, block_idx: np.ndarray
    ) -> np.ndarray:
        """Score (query, block) pairs with one matrix multiplication per distinct block."""
        self.blocks_scored += len(block_idx)
        scores = np.empty((len(block_idx), self.places.shape[1]), queries.dtype)
        by_block = np.argsort(block_idx)
        for start, stop in pairwise(run_offsets(block_idx[by_block])):
            pair_idx = by_block[start:stop]
            scores[pair_idx] = (
                queries[query_idx[pair_idx]] @ self.forward[block_idx[pair_idx[0]]].T
            )
        return scores


def _merge_top_k(
    top_scores: np.ndarray,
    top_idx: np.ndarray,
    query_idx: np.ndarray,
    scores: np.ndarray,
    row_idx: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    n_queries, k = top_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    scores = np.concatenate([top_scores.ravel(), scores])
    row_idx = np.concatenate([top_idx.ravel(), row_idx])
    order = np.lexsort((row_idx, -scores, query_idx))
    selected_idx = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
    return scores[selected_idx], row_idx[selected_idx]


def _search_tile(
    rows: pa.Table, queries: pa.Table, *, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    if not len(rows) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    rows = rows.sort_by("vec_id")
    vectors, query_vectors = _to_exact_float_matrices(rows["vector"], queries["vector"])
    ids = rows["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    index = BlockIndex(ids, vectors, block_rows)
    batches = [
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(query_vectors), _QUERY_BATCH_SIZE)
    ]
    results = [
        index.search(query_vectors[batch], k, query_ids[batch] if skip_own_id else None)
        for batch in batches
    ]
    scores, row_idx = map(np.concatenate, zip(*results))
    is_hit = np.isfinite(scores)
    limits = np.iinfo(np.int64)
    query_idx = np.nonzero(is_hit)[0]
    scores = np.clip(scores[is_hit], limits.min, limits.max).astype(np.int64)
    variants = queries["variant"].to_numpy()
    return pa.table(
        [query_ids[query_idx], variants[query_idx], ids[row_idx[is_hit]], scores],
        schema=_HITS_SCHEMA,
    )


def _to_exact_float_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Return zero-padded, equal-width matrices in a float dtype that keeps inner products exact."""
    list_arrays = [column.combine_chunks() for column in columns]
    lengths = [arr.value_lengths().to_numpy() for arr in list_arrays]
    values = [arr.flatten().to_numpy() for arr in list_arrays]
    width = max(int(arr.max()) for arr in lengths)
    score_bound = width * np.prod(
        [np.abs(arr.astype(float)).max(initial=0) for arr in values]
    )
    dtype = np.float64 if score_bound < 2**53 else np.longdouble
    matrices = [np.zeros((len(arr), width), dtype) for arr in list_arrays]
    for matrix, row_lengths, flat_values in zip(matrices, lengths, values):
        matrix[expand_indices(row_lengths)] = flat_values
    return matrices


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _explode_range(last: int) -> Column:
    return explode(sequence(lit(0), lit(last)))
