"""Per-group and global top-N queries. Both apply the limit per partition before shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc


def top_pages_order() -> list[Column]:
    """Return the sort order for pages: edits descending, with deterministic tie-breakers."""
    return [desc("edits"), asc_nulls_last("project"), asc_nulls_last("page_title")]


def top_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``pos``."""
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return df.withColumn("pos", row_number).filter(col("pos") <= limit)


def get_global_top_n(df: DataFrame, order: Sequence[Column], limit: int) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based row number in ``pos``.

    The limit is applied first, so only those rows reach the single-partition window.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(row_number.alias("pos"), "*")
