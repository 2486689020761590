"""Time-window utilities for batch jobs.

Two techniques limit shuffle size and skew. Events are first counted per minute with map-side
partial aggregation, so an event is never shuffled once per window and a hot key is reduced to one
row per minute. Each key's history is then split into time blocks that tasks process independently,
with boundary rows replicated into the neighbouring blocks that their windows overlap.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from editpulse.functions.clock import (
    MINUTES_PER_DAY,
    MINUTES_PER_HOUR,
    epoch_hour,
    epoch_minute,
    floor_div,
)
from editpulse.lineage import materialize_as_table

# The most per-minute rows one task should sort, and the fewest that justify another task and file.
MAX_TASK_COUNTS = 200_000
MIN_ROWS_PER_TASK = 20_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate how many tasks are needed to keep the per-minute rows in each task bounded.

    Spark sizes partitions by compressed bytes and is capped at the session's shuffle partitions.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
    )
    return max(math.ceil(n_rows / MAX_TASK_COUNTS), parallelism, 1)


def aggregate_per_minute(
    edits: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the ``edits`` count and the named aggregates per key and epoch ``minute``."""
    grouped = edits.groupBy(
        *keys, _mark_non_nullable(epoch_minute("ts")).alias("minute")
    )
    return grouped.agg(count("*").alias("edits"), *alias_columns(aggregates))


def aggregate_per_hour(
    edits: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the ``edits`` count and the named aggregates per key and epoch ``hour`` (UTC)."""
    grouped = edits.groupBy(*keys, epoch_hour("ts").alias("hour"))
    return grouped.agg(count("*").alias("edits"), *alias_columns(aggregates))


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its dictionary key."""
    return [column.alias(name) for name, column in columns.items()]


def with_trailing_sums(
    counts: DataFrame,
    keys: Sequence[str],
    step: str = "minute",
    **sums: tuple[Column | str, int],
) -> DataFrame:
    """Add trailing sums, given as ``name=(value, length)``, that include each row's own step.

    ``counts`` must have at most one row per key and step. Missing steps count as zero.
    """
    max_lookback = max(length for _, length in sums.values()) - 1
    source_block = floor_div(step, MINUTES_PER_DAY)
    last_block = floor_div(col(step) + max_lookback, MINUTES_PER_DAY)
    window_spec = Window.partitionBy("_digest", "_block", *keys).orderBy(step)
    sum_columns = {
        name: F.sum(value).over(window_spec.rangeBetween(1 - length, 0))
        for name, (value, length) in sums.items()
    }
    replicated = counts.withColumn(
        "_block", explode(sequence(source_block, last_block))
    )
    trailing_sums = _with_key_hash(replicated, [*keys, "_block"]).withColumns(
        sum_columns
    )
    return trailing_sums.filter(col("_block") == source_block).drop("_digest", "_block")


def with_window_spans(
    counts: DataFrame, window_minutes: int, block_minutes: int
) -> DataFrame:
    """Add the range of start minutes, per ``block``, of the windows containing each row's ``minute``.

    The range runs from ``first_start`` to ``last_start``. A row appears once for each block in
    which any of its windows start.
    """
    earliest_start = col("minute") - (window_minutes - 1)
    latest_start = col("minute")
    blocks = sequence(
        floor_div(earliest_start, block_minutes), floor_div(latest_start, block_minutes)
    )
    block_start = col("block") * block_minutes
    return counts.withColumn("block", explode(blocks)).withColumns(
        {
            "first_start": greatest(earliest_start, block_start),
            "last_start": least(latest_start, block_start + (block_minutes - 1)),
        }
    )


def count_sliding_edits(
    counts: DataFrame,
    keys: Sequence[str],
    window_minutes: int,
    grouped_by_date: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Count ``edits`` per key and non-empty sliding window, identified by ``start_minute``."""
    return explode_windows(
        sliding_runs(counts, keys, window_minutes, grouped_by_date, tasks), keys
    )


def sliding_runs(
    counts: DataFrame,
    keys: Sequence[str],
    window_minutes: int,
    grouped_by_date: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return each key's runs of windows with equal ``edits``, from ``first_start`` to ``last_start``.

    This is a sweep line: the sum changes only when a minute enters or leaves the window, so a
    running sum over two change points per minute avoids hashing or shuffling the far more numerous
    windows. With ``grouped_by_date``, rows are evenly range-partitioned by date, so the windows can
    be written by date without another shuffle. If ``tasks`` is omitted, Spark picks the task count.
    """
    edits = col("edits")
    entry_delta = struct(col("first_start").alias("point"), edits.alias("change"))
    exit_delta = struct(
        (col("last_start") + 1).alias("point"), (-edits).alias("change")
    )
    spans = _with_key_hash(
        with_window_spans(counts, window_minutes, MINUTES_PER_DAY), [*keys, "block"]
    )
    repartition = spans.repartitionByRange if grouped_by_date else spans.repartition
    partition_keys = ["_digest", "block", *keys]
    partitioned = (
        repartition(tasks, "block", "_digest")
        if tasks
        else repartition("block", "_digest")
    )
    change_points = partitioned.select(
        *partition_keys, inline(array(entry_delta, exit_delta))
    )

    window_spec = Window.partitionBy(*partition_keys).orderBy("point")
    return change_points.select(
        *keys,
        col("point").alias("first_start"),
        (lead("point").over(window_spec) - 1).alias("last_start"),
        F.sum("change")
        .over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        .alias("edits"),
    ).filter("edits > 0 AND last_start >= first_start")


def explode_windows(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the output of ``sliding_runs`` into one row per window."""
    window_starts = explode(sequence("first_start", "last_start"))
    return runs.select(*keys, window_starts.alias("start_minute"), "edits")


def shared_windows(
    counts: DataFrame,
    keys: Sequence[str],
    value_column: str,
    window_minutes: int,
    tasks: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Aggregate sliding windows where a key has multiple distinct non-null ``value_column`` values.

    Returns the keys, ``start_minute``, the sorted array ``members`` of those values, and the
    named aggregates. ``value_column`` must have low cardinality, as projects do. Most keys have a
    single value in any hour, and those are filtered out before windows are generated.
    If ``tasks`` is omitted, Spark picks the task count.
    """
    partition_keys = ["_digest", "block", *keys]
    window_spec = Window.partitionBy(*partition_keys)
    spans = _with_key_hash(
        with_window_spans(counts, window_minutes, MINUTES_PER_HOUR), [*keys, "block"]
    )
    if tasks:
        spans = spans.repartition(tasks, *partition_keys)
    window_starts = explode(sequence("first_start", "last_start"))
    windows = (
        spans.withColumn(
            "varied",
            F.min(value_column).over(window_spec)
            != F.max(value_column).over(window_spec),
        )
        .filter("varied")
        .withColumn("start_minute", window_starts)
        .groupBy(*partition_keys, "start_minute")
        .agg(
            sort_array(collect_set(value_column)).alias("members"),
            *alias_columns(aggregates),
        )
    )
    return windows.filter(size("members") >= 2).drop("_digest", "block")


def with_multiple_values_flag(
    counts: DataFrame, keys: Sequence[str], value_column: str, radius: int
) -> DataFrame:
    """Add ``varied``: whether a key has multiple distinct non-null values within ``radius`` minutes."""
    first_block, source_block, last_block = (
        floor_div(col("minute") + n, MINUTES_PER_DAY) for n in (-radius, 0, radius)
    )
    window_spec = Window.partitionBy("_digest", "_block", *keys).orderBy("minute")
    min_value, max_value = (
        agg_fn(value_column).over(window_spec.rangeBetween(-radius, radius))
        for agg_fn in (F.min, F.max)
    )
    replicated = counts.withColumn("_block", explode(sequence(first_block, last_block)))
    flagged = _with_key_hash(replicated, [*keys, "_block"]).withColumn(
        "varied", ~min_value.eqNullSafe(max_value)
    )
    return flagged.filter(col("_block") == source_block).drop("_digest", "_block")


def with_running_extreme(
    df: DataFrame,
    output_column: str,
    agg_fn: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Column,
    block_size: int | None = None,
) -> DataFrame:
    """Add the ``F.min`` or ``F.max`` of ``value`` over the key's rows with strictly lower ``order``.

    This is an as-of lookup with unbounded lookback that never sorts a whole key in one task. Each
    block of ``block_size`` units of the integer ``order`` is scanned independently, starting from a
    seed row that aggregates the preceding blocks. If ``block_size`` is omitted, ``df`` must come
    from ``split_into_range_blocks``, whose blocks stay small however dense a key's rows are.
    """
    block = col("block") if block_size is None else floor_div(order, block_size)
    block_rows = df.withColumns({"_order": order, "_block": block, "_value": value})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(agg_fn("_value").alias("_value"), (F.min("_order") - 1).alias("_order"))
        .withColumns(
            {"_value": agg_fn("_value").over(preceding_blocks), "_seed": lit(True)}
        )
        .filter(col("_value").isNotNull())
    )
    preceding_rows = (
        Window.partitionBy("_digest", "_block", *keys)
        .orderBy("_order")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_key_hash(
            block_rows.unionByName(seed_rows, allowMissingColumns=True),
            [*keys, "_block"],
        )
        .withColumn(output_column, agg_fn("_value").over(preceding_rows))
        .filter(col("_seed").isNull())
        .select(*df.columns, output_column)
    )


def split_into_range_blocks(
    df: DataFrame, keys: Sequence[str], order: Column
) -> DataFrame:
    """Materialize rows in similarly sized blocks. Within a key, ``block`` increases with ``order``."""
    partitioned = df.repartitionByRange(xxhash64(*keys), order)
    return materialize_as_table(partitioned.withColumn("block", spark_partition_id()))


def _with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a hash of the keys as a leading sort key, which avoids most string comparisons."""
    return df.withColumn("_digest", xxhash64(*keys))


def _mark_non_nullable(column: Column) -> Column:
    """Mark a numeric column non-nullable so joins infer no null filter that blocks exchange reuse."""
    return coalesce(column, lit(0))
