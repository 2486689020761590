"""Shard assignment that jointly balances bytes, tokens and rows using vector bin packing.

Each group of rows is a vector of these three loads, normalized by the target shard capacity.
Groups are assigned largest first, each to the shard whose remaining capacity has the highest dot
product with its load (Panigrahy et al., 2011). Bytes take priority: only shards with enough
remaining byte capacity are candidates.

Bin packing is sequential, so the work is partitioned. The few heavy groups are assigned first. The
rest are hash-partitioned into lanes, and each lane packs its groups into an equal share of every
shard's remaining capacity. Packing uses only digests and loads; the full rows are shuffled once, at
the end.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from editpulse.lineage import Materializer, materialize_as_table, step_tables
from editpulse.llm.columns import unique_column_name, text_digest, word_count
from editpulse.operators.skew import SALT_BUCKETS

# Storage overhead per row, in addition to its text.
ROW_OVERHEAD_BYTES = 16

LOADS = "n_bytes", "n_tokens", "n_rows"

# A part is one lane's share of a shard. A group is heavy if this many groups of its size would fill
# a part in any load dimension. That allows at most 3 * 4 heavy groups for each of at most 100,000
# parts.
_LIGHT_GROUPS_PER_PART = 4
_MAX_PARTS = 100_000

# A group that exceeds the shard capacity is split into pieces, sized so that this many fill a shard.
_PIECES_PER_SHARD = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    token_count: Column | None = None,
    lane_groups: int = 20_000,
) -> DataFrame:
    """Add ``size``, a zero-based ``shard`` and a contiguous zero-based ``slot`` within the shard.

    ``token_count`` is the number of tokens per text and defaults to the word count. Rows with
    identical text form a group and get consecutive slots in one shard. Groups that exceed a shard's
    target byte size are split into pieces. A single text is never split, regardless of length.

    Null and empty texts form one group. Null ids and duplicate rows get slots like any other row.
    Ties go to the lower shard, and the result is independent of input partitioning. Existing
    ``size``, ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty
    input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    size = zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES
    token_count = zeroifnull(
        (word_count() if token_count is None else token_count).cast("long")
    )
    # Number rows within salted slices of each group, so a large group is not sent to a single task.
    salt = pmod(xxhash64("doc_id"), lit(max(SALT_BUCKETS, n_shards)))
    row_loads = docs.select(text_digest(), salt, size, token_count)
    with step_tables(docs.sparkSession) as materialize:
        slices = materialize(
            _compute_slice_offsets(row_loads.toDF("digest", "salt", "size", "tokens"))
        )
        groups = _assign_groups_to_shards(
            slices.filter("before = 0"), n_shards, lane_groups, materialize
        )
        plan = struct("before", "piece_rows", "pieces").alias("plan")
        plans = materialize_as_table(
            slices.join(groups, "digest").select("digest", "salt", plan)
        )

    temp_cols = [
        unique_column_name(docs, name) for name in ("digest", "salt", "plan", "number")
    ]
    join_keys, (plan, row_index) = temp_cols[:2], map(col, temp_cols[2:])
    index_in_slice = (
        row_number().over(Window.partitionBy(*join_keys).orderBy("doc_id")) - 1
    )
    keyed = docs.withColumns(dict(zip(join_keys, [text_digest(), salt])))
    joined = keyed.withColumn(temp_cols[3], index_in_slice).join(
        plans.toDF(*temp_cols[:3]), join_keys
    )
    index_in_group = plan["before"] + row_index
    piece = plan["pieces"][floor(index_in_group / plan["piece_rows"]).cast("int")]
    slot = piece["first_slot"] + index_in_group % plan["piece_rows"]
    return joined.withColumns(
        {"size": size, "shard": piece["shard"], "slot": slot}
    ).drop(*temp_cols)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard.

    A shard may span multiple files. Reading them in filename order yields ascending slots.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def choose_shard(free_capacity: np.ndarray, load: np.ndarray) -> int:
    """Choose a shard for a load, given each shard's free capacity. Bytes are the first column."""
    fits = free_capacity[:, 0] >= load[0]
    best_shard = np.where(fits, free_capacity @ load, -np.inf).argmax()
    return best_shard if fits[best_shard] else free_capacity[:, 0].argmax()


def _compute_slice_offsets(row_loads: DataFrame) -> DataFrame:
    """Compute each slice's row offset (``before``) and its group's row and token totals."""
    slices = row_loads.groupBy("digest", "salt", "size").agg(
        count("*").alias("n_rows"), F.sum("tokens").alias("n_tokens")
    )
    group_window = Window.partitionBy("digest")
    return slices.select(
        *("digest", "salt", "size"),
        (F.sum("n_rows").over(group_window.orderBy("salt")) - col("n_rows")).alias(
            "before"
        ),
        F.sum("n_rows").over(group_window).alias("group_rows"),
        F.sum("n_tokens").over(group_window).alias("group_tokens"),
    )


def _assign_groups_to_shards(
    groups: DataFrame, n_shards: int, lane_groups: int, materialize: Materializer
) -> DataFrame:
    """Return each group's rows per piece and the ``shard`` and ``first_slot`` of its ``pieces``."""
    group_bytes = col("size") * col("group_rows")
    n_groups, *totals = groups.agg(
        count("*"), F.sum(group_bytes), F.sum("group_tokens"), F.sum("group_rows")
    ).first()
    capacity = np.array([total or 1 for total in totals]) / n_shards
    n_lanes = max(1, min(n_groups // lane_groups, _MAX_PARTS // n_shards))

    pieces = _split_groups(groups, capacity[0])
    normalized_loads = [
        col(name) / float(target) for name, target in zip(LOADS, capacity)
    ]
    pieces = pieces.withColumn("bulk", sum(normalized_loads))
    is_heavy = greatest(*normalized_loads) > 1 / (n_lanes * _LIGHT_GROUPS_PER_PART)
    free_capacity = np.ones((n_shards, len(LOADS)))
    heavy = materialize(
        _bin_pack_pieces(pieces.filter(is_heavy), lit(-1), 1, free_capacity, capacity)
    )
    for shard, *load in heavy.groupBy("shard").sum(*LOADS).collect():
        free_capacity[shard] -= load / capacity
    lane = pmod(F.hash("digest", "piece"), lit(n_lanes))
    light = materialize(
        _bin_pack_pieces(
            pieces.filter(~is_heavy), lane, n_lanes, free_capacity / n_lanes, capacity
        )
    )

    assigned = heavy.union(light)
    parts = assigned.groupBy("shard", "lane").agg(F.sum("n_rows").alias("total"))
    running_total = F.sum("total").over(Window.partitionBy("shard").orderBy("lane"))
    parts = parts.select(
        "shard", "lane", (running_total - col("total")).alias("part_start")
    )
    assignment = struct(
        "piece", "shard", (col("part_start") + col("start")).alias("first_slot")
    )
    by_group = assigned.join(parts, ["shard", "lane"]).groupBy("digest", "piece_rows")
    return by_group.agg(sort_array(collect_list(assignment)).alias("pieces"))


def _split_groups(groups: DataFrame, shard_bytes: float) -> DataFrame:
    size, group_rows, piece_rows = map(col, ("size", "group_rows", "piece_rows"))
    rows_per_split = greatest(
        floor(float(shard_bytes) / _PIECES_PER_SHARD / size), lit(1)
    )
    fits_in_shard = size * group_rows <= float(shard_bytes)
    pieces = groups.withColumn(
        "piece_rows", when(fits_in_shard, group_rows).otherwise(rows_per_split)
    )
    last_piece = floor((group_rows - 1) / piece_rows)
    pieces = pieces.withColumn("piece", explode(sequence(lit(0), last_piece)))
    n_rows = least(piece_rows, group_rows - col("piece") * piece_rows)
    return pieces.select(
        *("digest", "piece", "piece_rows"),
        (size * n_rows).alias("n_bytes"),
        floor(col("group_tokens") * (n_rows / group_rows)).alias("n_tokens"),
        n_rows.alias("n_rows"),
    )


def _bin_pack_pieces(
    pieces: DataFrame,
    lane: Column,
    n_lanes: int,
    free_capacity: np.ndarray,
    capacity: np.ndarray,
) -> DataFrame:
    """Add each piece's ``shard`` and row offset (``start``) in its lane's part of that shard."""
    lanes = pieces.withColumn("lane", lane).repartition(2 * n_lanes, "lane")
    ordered = lanes.sortWithinPartitions("lane", desc("bulk"), "digest", "piece")
    pack = partial(_bin_pack_lanes, first_room=free_capacity.copy(), capacity=capacity)
    return ordered.mapInArrow(pack, f"{ordered.schema.toDDL()}, shard int, start long")


def _bin_pack_lanes(
    batches: Iterator[pa.RecordBatch], first_room: np.ndarray, capacity: np.ndarray
) -> Iterator[pa.RecordBatch]:
    current_lane = None
    for batch in batches:
        loads = np.column_stack([batch[name].to_numpy() for name in LOADS]) / capacity
        shards = np.zeros(len(batch), np.int32)
        starts = np.zeros(len(batch), np.int64)
        pieces = zip(batch["lane"].to_pylist(), batch["n_rows"].to_pylist(), loads)
        for i, (lane, n_rows, load) in enumerate(pieces):
            if lane != current_lane:
                current_lane = lane
                free_capacity = first_room.copy()
                row_counts = [0] * len(first_room)
            shard = choose_shard(free_capacity, load)
            shards[i], starts[i] = shard, row_counts[shard]
            free_capacity[shard] -= load
            row_counts[shard] += n_rows
        yield batch.append_column("shard", shards).append_column("start", starts)
