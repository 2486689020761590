"""Cross-project metrics: co-activity, activity correlation and leader-follower ranking."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    signum,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from editpulse.functions.clock import (
    MINUTES_PER_HOUR,
    epoch_day,
    epoch_minute,
    floor_div,
    minute_start,
)
from editpulse.lineage import materialize
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.operators.graphs import page_rank
from editpulse.operators.windows import aggregate_per_minute, with_window_spans
from editpulse.schemas import DOUBLE, LONG, STRING, struct_of
from editpulse.settings import DEFAULT_RULES, GoldRules

PAIR_KEYS = ["project_a", "project_b"]

# Each matrix multiplication covers about 2 * TILE_PROJECTS projects over TILE_MINUTES minutes.
TILE_PROJECTS = 512
TILE_MINUTES = 360

_PRODUCTS_SCHEMA = struct_of(
    project_a=STRING, project_b=STRING, shared_minutes=LONG, product=DOUBLE
)


def compute_pair_coactivity(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Count co-occurrences of each project pair on the same title in the same sliding window.

    To avoid self-joining edits or windows, a project's activity on a title is encoded as one
    bitmask per hour of window starts. One bitwise AND finds a pair's co-occurrences in that hour.
    """
    minutes = filter_not_null(edits, *PAGE_KEYS).select(
        *PAGE_KEYS, epoch_minute("ts").alias("minute")
    )
    spans = with_window_spans(minutes, rules.window_minutes, MINUTES_PER_HOUR)
    block_start = col("block") * MINUTES_PER_HOUR
    first_bit, last_bit = (
        col(name) - block_start for name in ("first_start", "last_start")
    )
    span_mask = _bit_mask(last_bit + 1) - _bit_mask(first_bit)
    masks = spans.groupBy("page_title", "block", "project").agg(bit_or(span_mask))

    overlap_mask = col("mask_a").bitwiseAND(col("mask_b"))
    overlaps = (
        masks.toDF("page_title", "block", "project_a", "mask_a")
        .join(
            masks.toDF("page_title", "block", "project_b", "mask_b"),
            ["page_title", "block"],
        )
        .where((col("project_a") < col("project_b")) & (overlap_mask != 0))
    )
    highest_bit = length(F.bin(overlap_mask)) - 1
    return overlaps.groupBy(*PAIR_KEYS).agg(
        F.sum(bit_count(overlap_mask)).alias("n_meetings"),
        count_distinct("page_title").alias("n_titles"),
        minute_start(F.max(block_start + highest_bit)).alias("last_window"),
    )


def compute_activity_correlation(
    edits: DataFrame, tile_projects: int = TILE_PROJECTS
) -> DataFrame:
    """Compute the Pearson correlation of each project pair over all minutes with any edit.

    Dot products are computed by matrix multiplication over project tiles and time buckets, so
    each pair produces one row per time bucket instead of one per shared minute.
    """
    counts = materialize(
        aggregate_per_minute(filter_not_null(edits, "project"), ["project"])
    )
    n_minutes, n_projects = counts.agg(
        count_distinct("minute"), count_distinct("project")
    ).first()
    n_tiles = n_projects // tile_projects + 1

    value = col("edits").cast("double")
    is_constant = (count("*") == n_minutes) & (F.min("edits") == F.max("edits"))
    scaled_stddev = sqrt(n_minutes * F.sum(value * value) - F.sum(value) ** 2)
    project_stats = counts.groupBy("project").agg(
        F.sum(value), when(~is_constant, scaled_stddev)
    )

    # Pad with a zero-edit time bucket to include pairs that are never active together.
    padding = project_stats.select(
        "project", lit(0).alias("minute"), lit(0).alias("edits")
    )
    tiled = (
        counts.withColumn("stretch", floor_div("minute", TILE_MINUTES))
        .unionByName(padding, allowMissingColumns=True)
        .withColumn("tile", pmod(xxhash64("project"), n_tiles))
        .withColumn("partner", explode(sequence(lit(0), lit(n_tiles - 1))))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
    )
    pairs = (
        tiled.groupBy("stretch", "low", "high")
        .applyInPandas(_compute_tile_products, _PRODUCTS_SCHEMA)
        .groupBy(
            least(*PAIR_KEYS).alias("project_a"),
            greatest(*PAIR_KEYS).alias("project_b"),
        )
        .agg(
            F.sum("shared_minutes").alias("shared_minutes"),
            F.sum("product").alias("product"),
        )
    )
    for side in "ab":
        side_stats = project_stats.toDF(
            f"project_{side}", f"sum_{side}", f"spread_{side}"
        )
        pairs = pairs.join(side_stats, f"project_{side}")
    scaled_covariance = n_minutes * col("product") - col("sum_a") * col("sum_b")
    unclamped = try_divide(scaled_covariance, col("spread_a") * col("spread_b"))
    correlation = when(F.abs(unclamped) > 1, signum(unclamped)).otherwise(unclamped)
    return pairs.select(*PAIR_KEYS, "shared_minutes", correlation.alias("correlation"))


def lead_rank(
    edits: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank projects by PageRank, linking followers to the first to edit a title each UTC day."""
    first_edits = (
        filter_not_null(edits, *PAGE_KEYS)
        .groupBy("page_title", epoch_day("ts").alias("day"), "project")
        .agg(F.min("ts").alias("first_ts"))
    )
    title_day_window = Window.partitionBy("page_title", "day").orderBy(
        "first_ts", "project"
    )
    follow_counts = materialize(
        first_edits.withColumn("target", first("project").over(title_day_window))
        .groupBy(col("project").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    nodes = follow_counts.select(col("source").alias("node")).distinct()
    edges = follow_counts.where(col("source") != col("target"))
    followers = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("followers")
    )
    ranks = page_rank(nodes, edges, iterations, damping)
    return ranks.join(followers, "node", "left").select(
        col("node").alias("project"),
        coalesce("followers", lit(0)).alias("followers"),
        col("rank").alias("lead_rank"),
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _compute_tile_products(cells: pd.DataFrame) -> pd.DataFrame:
    """Compute shared minutes and dot products for project pairs across two tiles or within one."""
    row_idx, projects = pd.factorize(cells["project"])
    col_idx, minutes = pd.factorize(cells["minute"])
    matrix = np.zeros((len(projects), len(minutes)))
    matrix[row_idx, col_idx] = cells["edits"]
    active = np.sign(matrix)
    tile_ids = np.empty(len(projects), dtype=np.int64)
    tile_ids[row_idx] = cells["tile"]

    a, b = np.triu_indices(len(projects), k=1)
    if cells["low"].iat[0] != cells["high"].iat[0]:
        is_cross_tile = tile_ids[a] != tile_ids[b]
        a, b = a[is_cross_tile], b[is_cross_tile]
    return pd.DataFrame(
        {
            "project_a": projects[a],
            "project_b": projects[b],
            "shared_minutes": (active @ active.T)[a, b].astype(np.int64),
            "product": (matrix @ matrix.T)[a, b],
        }
    )
