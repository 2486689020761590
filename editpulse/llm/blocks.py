"""Corpus-wide counts, and per-document sums over tables that are too large to broadcast.

Joining every occurrence of a word or byte context to a table would shuffle many times the size of
the corpus. Instead, the corpus is split into blocks of bounded size, and each block sends only its
distinct keys, as serialized messages, to the shards that own them. A shard either sums their counts
or looks up their values. A hot key thus costs one entry per block, however often it occurs.

A shard keeps only its own distinct keys in memory and streams the incoming messages. The shard
count therefore need not grow with the block count, which would make the messages ever smaller.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from editpulse.lineage import materialize_as_table
from editpulse.llm.arrays import (
    RaggedArray,
    mix64,
    run_offsets,
    iter_text_slices,
    iter_batch_spans,
    to_utf8_bytes,
)
from editpulse.operators.ranking import top_per_group

# Extracts the signed 64-bit keys of each text. Every text must have at least one.
KeyExtractor = Callable[[pa.Array], RaggedArray]

BLOCK_BYTES = 16 << 20
SHARD_KEYS = 500_000

# Below this many keys, a message's serialization overhead starts to outweigh its payload.
KEYS_PER_MESSAGE = 256

# A bottom-k sketch of this size estimates the distinct key count to within about six percent.
_SKETCH_HASHES = 256

# Keys are taken modulo this prime first, so that all of their bits affect the shard assignment.
_PRIME = 2_147_483_629
_DOCUMENTS = "documents"
_BLOCK_SCHEMA = pa.schema(
    dict.fromkeys(["task", "number", "n_rows"], pa.int64())
    | {"kind": pa.string(), "packed": pa.binary(), "lowest": pa.list_(pa.float64())}
)


class BlockedCorpus:
    """Documents stored in blocks, with per-block counts for one or more kinds of key.

    ``docs`` must have a non-null ``text`` column and a non-null boolean ``train`` column. Keys are
    extracted from all texts but counted only in training texts. ``sums`` passes through any
    additional columns.
    """

    def __init__(
        self,
        docs: DataFrame,
        kinds: Mapping[str, KeyExtractor],
        block_bytes: int = BLOCK_BYTES,
        shard_keys: int = SHARD_KEYS,
    ) -> None:
        self._kinds = dict(kinds)
        self._carried = docs.drop("text").schema.fields
        build_blocks = partial(
            _build_blocks, kinds=self._kinds, block_bytes=block_bytes
        )
        blocks_df = materialize_as_table(
            docs.mapInArrow(build_blocks, from_arrow_schema(_BLOCK_SCHEMA))
        )
        max_ids = blocks_df.agg(F.max("task"), F.max("number")).first()
        max_task_id, max_block_index = (value or 0 for value in max_ids)
        self._stored = blocks_df.withColumn(
            "block", col("number") * (max_task_id + 1) + col("task")
        )
        self._n_blocks = (max_task_id + 1) * (max_block_index + 1)
        self._shard_keys = shard_keys
        self.n_shards = dict.fromkeys(kinds, 1) | _estimate_shard_counts(
            blocks_df, shard_keys
        )

    def counts(self, kind: str) -> DataFrame:
        """Return each distinct ``key`` with its ``count`` in the training texts, which may be 0."""
        sharded_df = _repartition_by_index(
            self._parcels(kind, ["key", "count"]), "shard", self.n_shards[kind]
        )
        sum_counts = partial(_sum_shard_counts, max_pending=self._shard_keys)
        return sharded_df.mapInArrow(sum_counts, "key long, count long")

    def sums(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Sum every value column over all key occurrences in each document.

        Each lookup table must have one row for every ``key`` of its kind, and numeric value columns.
        """
        responses_df = reduce(
            DataFrame.union, (self._answers(*item) for item in tables.items())
        )
        blocks_df = self._stored.where(col("kind") == _DOCUMENTS).select(
            "block", "packed"
        )
        value_fields = [
            field
            for lookup_df in tables.values()
            for field in lookup_df.drop("key").schema
        ]
        sum_values = partial(
            _sum_per_document, kinds={kind: self._kinds[kind] for kind in tables}
        )
        blocks_df, responses_df = (
            _repartition_by_index(df, "block", self._n_blocks)
            for df in (blocks_df, responses_df)
        )
        cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
        return cogrouped.applyInArrow(
            sum_values, StructType([*self._carried, *value_fields])
        )

    def _parcels(self, kind: str, columns: list[str]) -> DataFrame:
        split_by_shard = partial(
            _split_by_shard, columns=columns, n_shards=self.n_shards[kind]
        )
        block_keys_df = self._stored.where(col("kind") == kind).select(
            "block", "packed"
        )
        return block_keys_df.mapInArrow(
            split_by_shard, "shard long, block long, packed binary"
        )

    def _answers(self, kind: str, lookup_df: DataFrame) -> DataFrame:
        sharded_lookup_df = lookup_df.withColumn(
            "shard", pmod("key", lit(_PRIME)) % self.n_shards[kind]
        )
        combined_df = sharded_lookup_df.unionByName(
            self._parcels(kind, ["key"]), allowMissingColumns=True
        )
        partitioned_df = _repartition_by_index(
            combined_df, "shard", self.n_shards[kind]
        )
        lookup_first_df = partitioned_df.sortWithinPartitions(col("block").isNotNull())
        responses_df = lookup_first_df.mapInArrow(
            _lookup_shard_keys, "block long, packed binary"
        )
        return responses_df.withColumn("kind", lit(kind))


def _estimate_shard_counts(blocks_df: DataFrame, shard_keys: int) -> dict[str, int]:
    """Estimate shards per kind: enough for the distinct keys, or more if messages stay large enough."""
    block_keys_df = blocks_df.where(col("kind") != _DOCUMENTS)
    hashes_df = block_keys_df.select("kind", explode("lowest").alias("hash")).distinct()
    sketch_df = top_per_group(hashes_df, ["kind"], [asc("hash")], _SKETCH_HASHES)
    sampled_fraction = when(count("*") == _SKETCH_HASHES, F.max("hash")).otherwise(1)
    capacity_df = sketch_df.groupBy("kind").agg(
        (count("*") / sampled_fraction / shard_keys).alias("n")
    )
    parallelism = least(F.sum("n_rows") / shard_keys, avg("n_rows") / KEYS_PER_MESSAGE)
    estimates_df = capacity_df.union(block_keys_df.groupBy("kind").agg(parallelism))
    return dict(estimates_df.groupBy("kind").agg(floor(F.max("n")) + 1).collect())


def _repartition_by_index(
    df: DataFrame, index_col: str, n_partitions: int
) -> DataFrame:
    """Repartition by a dense index. Hash partitioning so few groups would skew the tasks."""
    indexed_df = df.withColumn(index_col, col(index_col).cast("int"))
    return indexed_df.repartitionById(n_partitions, col(index_col))


def _build_blocks(
    batches: Iterator[pa.RecordBatch],
    kinds: Mapping[str, KeyExtractor],
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    for block_index, docs in enumerate(_iter_blocks(batches, block_bytes)):
        block_id = {"task": TaskContext.get().partitionId(), "number": block_index}
        counts_by_kind = {
            kind: _count_keys(docs, extract_keys)
            for kind, extract_keys in kinds.items()
        }
        for kind, table in {**counts_by_kind, _DOCUMENTS: docs}.items():
            row = {
                **block_id,
                "kind": kind,
                "n_rows": len(table),
                "packed": _serialize_table(table),
            }
            sketch = (
                None
                if kind == _DOCUMENTS
                else _bottom_k_hashes(table["key"].to_numpy())
            )
            yield pa.RecordBatch.from_pylist([{**row, "lowest": sketch}], _BLOCK_SCHEMA)


def _bottom_k_hashes(keys: np.ndarray) -> np.ndarray:
    return np.sort(mix64(keys.view(np.uint64)))[:_SKETCH_HASHES] / 2.0**64


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        for span in iter_batch_spans(
            to_utf8_bytes(batch["text"]).offsets, block_bytes // 8
        ):
            pending.append(batch[span])
            pending_bytes += pending[-1].nbytes
            if pending_bytes >= block_bytes:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _count_keys(docs: pa.Table, extract_keys: KeyExtractor) -> pa.Table:
    partial_counts = []
    for batch in docs.to_batches():
        for is_train in (True, False):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["train"], is_train))
            ):
                keys = np.sort(extract_keys(texts).values)
                run_bounds = run_offsets(keys)
                partial_counts.append(
                    pa.table(
                        {
                            "key": keys[run_bounds[:-1]],
                            "count": np.diff(run_bounds) * is_train,
                        }
                    )
                )
        partial_counts = [_sum_counts_by_key(pa.concat_tables(partial_counts))]
    return partial_counts[0]


def _sum_counts_by_key(counts: pa.Table) -> pa.Table:
    keys = counts["key"].to_numpy()
    order = np.argsort(keys, kind="stable")
    run_starts = run_offsets(keys[order])[:-1]
    totals = np.add.reduceat(counts["count"].to_numpy()[order], run_starts)
    return pa.table({"key": keys[order[run_starts]], "count": totals})


def _split_by_shard(
    batches: Iterator[pa.RecordBatch], columns: list[str], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["packed"]):
            key_table = _deserialize_table(packed).select(columns)
            shard_ids = key_table["key"].to_numpy() % _PRIME % n_shards
            order = np.argsort(shard_ids, kind="stable")
            run_bounds, key_table = run_offsets(shard_ids[order]), key_table.take(order)
            messages = [
                _serialize_table(key_table[start:stop])
                for start, stop in pairwise(run_bounds)
            ]
            target_shards = shard_ids[order[run_bounds[:-1]]]
            yield pa.record_batch(
                {
                    "shard": target_shards,
                    "block": np.full_like(target_shards, block_id),
                    "packed": messages,
                }
            )


def _sum_shard_counts(
    batches: Iterator[pa.RecordBatch], max_pending: int
) -> Iterator[pa.RecordBatch]:
    partial_counts, n_pending = [], 0
    for packed in (packed for batch in batches for packed in batch["packed"]):
        if n_pending > max_pending:
            partial_counts = [_sum_counts_by_key(pa.concat_tables(partial_counts))]
            n_pending = 0
        partial_counts.append(_deserialize_table(packed))
        n_pending += len(partial_counts[-1])
    if partial_counts:
        yield from _sum_counts_by_key(pa.concat_tables(partial_counts)).to_batches()


def _lookup_shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the requested keys. Lookup table rows (null ``block``) must precede all requests."""
    lookup_batches, lookup_table, key_index = [], None, None
    for batch in batches:
        n_lookup_rows = batch["block"].null_count
        if n_lookup_rows:
            lookup_batches.append(
                batch[:n_lookup_rows].drop_columns(["shard", "block", "packed"])
            )
        if not len(requests := batch[n_lookup_rows:]):
            continue
        if lookup_table is None:
            lookup_table, lookup_batches = (
                pa.Table.from_batches(lookup_batches).combine_chunks(),
                [],
            )
            key_index = pd.Index(lookup_table["key"].to_numpy())
        requested_keys = (
            _deserialize_table(packed)["key"].to_numpy()
            for packed in requests["packed"]
        )
        responses = [
            _serialize_table(lookup_table.take(key_index.get_indexer(keys)))
            for keys in requested_keys
        ]
        yield pa.record_batch({"block": requests["block"], "packed": responses})


def _sum_per_document(
    block: pa.Table, answers: pa.Table, *, kinds: Mapping[str, KeyExtractor]
) -> pa.Table:
    docs = _deserialize_table(block["packed"][0])
    result = docs.drop_columns("text")
    for kind, extract_keys in kinds.items():
        responses = answers["packed"].filter(pc.equal(answers["kind"], kind))
        lookup_table = pa.concat_tables(map(_deserialize_table, responses))
        key_index = pd.Index(lookup_table["key"].to_numpy())
        values = {
            name: lookup_table[name].to_numpy()
            for name in lookup_table.column_names
            if name != "key"
        }
        sums = {name: [] for name in values}
        for texts in (
            texts for chunk in docs["text"].chunks for texts in iter_text_slices(chunk)
        ):
            keys, offsets = extract_keys(texts)
            row_indices = key_index.get_indexer(keys)
            for name, column in values.items():
                sums[name].append(np.add.reduceat(column[row_indices], offsets[:-1]))
        for name, slice_sums in sums.items():
            result = result.append_column(name, pa.array(np.concatenate(slice_sums)))
    return result


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_buffer(), options=options).read_all()
