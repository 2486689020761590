"""Broadcast and salting helpers for joins on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, pmod, xxhash64

SALT_BUCKETS = 256

# Maximum number of rows to broadcast, assuming a few fixed-width columns per row.
BROADCAST_ROWS = 500_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is at most ``BROADCAST_ROWS``.

    Triggers a count. The input should be materialized and have narrow rows.
    """
    return broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def salt(*cols: Column | str) -> Column:
    """Return a salt in ``[0, SALT_BUCKETS)`` that is deterministic across task retries."""
    return pmod(xxhash64(*cols), SALT_BUCKETS)


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to each row, given as ``name=(F.sum, F.min or F.max, value)``.

    A window partitioned by the keys would send an entire group to one task. Instead, partial
    aggregates are computed per salt bucket, merged, and joined back on the salted key. The keys
    must not be null.
    """
    salted = rows.withColumn("_salt", salt(salt_col))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    totals = {
        name: agg_fn(name).over(group_window)
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(totals), [*keys, "_salt"]).drop("_salt")
