"""Enrich batch or streaming events with metadata from the site directory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
)

from editpulse.operators.skew import SALT_BUCKETS, salt

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 64


def with_site(
    edits: DataFrame,
    directory: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``site`` (the site code), ``lang`` and ``family``, which are null for unmatched events.

    The join key is the host name, falling back to the site code only when the host name is null.
    The directory is broadcast if its estimated size is within ``max_broadcast_bytes``. Otherwise
    the join is salted to handle skew, since one site may produce a large share of all events.
    """
    lookup = _build_site_lookup(directory)
    keyed = edits.withColumn("_address", coalesce(*_site_join_keys()))
    if _estimate_size_bytes(directory) <= max_broadcast_bytes:
        return keyed.join(broadcast(lookup), "_address", "left").drop("_address")
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(SALT_BUCKETS - 1)))
    )
    salted = keyed.withColumn("_salt", salt("ts", "page_title"))
    return salted.join(replicated_lookup, ["_address", "_salt"], "left").drop(
        "_address", "_salt"
    )


def _site_join_keys() -> list[Column]:
    return [concat(lit("host:"), "server_name"), concat(lit("code:"), "wiki")]


def _build_site_lookup(directory: DataFrame) -> DataFrame:
    """Return one site per join key, keeping the smallest code when sites share a host name."""
    site = struct(col("wiki").alias("site"), "lang", "family")
    keyed = directory.withColumn("_address", explode(array(*_site_join_keys())))
    deduplicated = keyed.groupBy("_address").agg(F.min(site).alias("entry"))
    return deduplicated.select("_address", "entry.*")


def _estimate_size_bytes(directory: DataFrame) -> int:
    text = concat_ws("", "wiki", "server_name", "lang", "family")
    bytes_per_site = len(_site_join_keys()) * (octet_length(text) + _ROW_OVERHEAD_BYTES)
    return directory.agg(F.sum(bytes_per_site)).first()[0] or 0
