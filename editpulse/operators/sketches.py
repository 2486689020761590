"""Approximate aggregations using mergeable, bounded-size sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from editpulse.functions.clock import (
    MINUTES_PER_HOUR,
    epoch_hour,
    minute_start,
    rollup_periods,
    seconds_between,
)
from editpulse.operators.enrich import filter_not_null, is_human
from editpulse.operators.windows import aggregate_per_minute

# 4,096 HyperLogLog registers: a standard error of 1.6% in at most about 4 KB.
SKETCH_LOG_SIZE = 12

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# At most 1/8 of a stage's counters reach the threshold: a false positive rate of about 1 / 8 ** 4.
_FILTER_STAGES = 4
_COUNTERS_PER_HEAVY_TITLE = 8

# Caps the filter at 320,000 counters.
_MIN_SUPPORTED_SHARE = 1e-4


def build_page_sketches(edits: DataFrame) -> DataFrame:
    """Return the edit count and an HLL sketch of distinct titles per minute and project."""
    return aggregate_per_minute(
        edits, ["project"], titles=_distinct_sketch("page_title")
    ).select(minute_start("minute").alias("window_start"), "project", "edits", "titles")


def roll_up_unique_pages(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_page_sketches`` output to hourly, daily and all-time grains.

    Returns edit counts and approximate distinct page counts per project.
    """
    aggregates = [
        F.sum("edits").alias("edits"),
        hll_union_agg("titles").alias("titles"),
    ]
    hourly = sketches.groupBy(epoch_hour("window_start").alias("hour"), "project").agg(
        *aggregates
    )
    return (
        hourly.select("*", inline(rollup_periods("hour")))
        .groupBy("grain", "period_start", "project")
        .agg(*aggregates)
        .withColumn("unique_pages", hll_sketch_estimate("titles"))
        .drop("titles")
    )


def active_editors(
    edits: DataFrame, window_minutes: int = MINUTES_PER_HOUR
) -> DataFrame:
    """Count human edits and estimate distinct editors per sliding window across all projects.

    Each edit is added to a single per-minute sketch. The sketches are then merged per window.
    """
    human_edits = filter_not_null(edits.filter(is_human()), "user")
    minute_sketches = aggregate_per_minute(
        human_edits, [], editors=_distinct_sketch("user")
    )
    window_starts = explode(sequence(col("minute") - (window_minutes - 1), "minute"))
    return (
        minute_sketches.withColumn("start_minute", window_starts)
        .groupBy(minute_start("start_minute").alias("window_start"))
        .agg(
            F.sum("edits").alias("edits"),
            hll_sketch_estimate(hll_union_agg("editors")).alias("active_editors"),
        )
    )


def estimate_arrival_lag_quantiles(edits: DataFrame) -> DataFrame:
    """Estimate the p50, p95 and p99 arrival lag in seconds for each project."""
    lag = seconds_between("ts", "received_at")
    quantiles = {"lag_p50": 0.5, "lag_p95": 0.95, "lag_p99": 0.99}
    estimates = percentile_approx(lag, list(quantiles.values()), QUANTILE_ACCURACY)
    return edits.groupBy("project").agg(
        F.count("*").alias("n_rows"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(lag).alias("max_lag"),
    )


def find_heavy_hitter_titles(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find titles that account for at least ``min_share`` of events with a non-null title.

    A multistage filter (Estan and Varghese, 2002) adds each event to one hashed counter per stage.
    The counters are sums that merge in parallel, and their number depends only on ``min_share``.
    All of a heavy hitter's counters reach the threshold, so a second pass computes exact counts
    only for titles that pass every stage.
    """
    if not _MIN_SUPPORTED_SHARE <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {_MIN_SUPPORTED_SHARE} and 1, not {min_share}"
        )
    titles = filter_not_null(events, "title").select(col("title").alias("page_title"))
    width = math.ceil(_COUNTERS_PER_HEAVY_TITLE / min_share)
    counter_ids = [
        stage * width + pmod(xxhash64("page_title", lit(stage)), lit(width))
        for stage in range(_FILTER_STAGES)
    ]
    hits = titles.select(explode(array(*counter_ids)).alias("counter"))
    counter_values = dict(hits.groupBy("counter").count().collect())
    total = sum(counter_values.values()) // _FILTER_STAGES
    heavy_counter_ids = [
        counter_id
        for counter_id, count in counter_values.items()
        if count / total >= min_share
    ]
    for counter_id in counter_ids:
        titles = titles.filter(counter_id.isin(heavy_counter_ids))
    counts = titles.groupBy("page_title").agg(
        F.count("*").alias("edits_estimate"),
        lit(total).cast("long").alias("total_edits"),
    )
    return counts.filter(try_divide("edits_estimate", "total_edits") >= min_share)


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of non-null values, hashing first so empty strings are not skipped."""
    hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
    return hll_sketch_agg(hashed, SKETCH_LOG_SIZE)
