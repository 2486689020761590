"""Maintain each page's current state with upserts that tolerate late events.

A typical delivery touches pages across the whole table, so copy-on-write would rewrite every file.
States combine by sum, min and max, which are order-independent, so the table uses merge-on-read:
an upsert only appends the delivery's states as deltas, and a read merges them into the base layer.
Deltas are compacted once they outnumber the base rows, which keeps the amortized cost of a delivery
roughly proportional to its size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from editpulse.operators.enrich import PAGE_KEYS, filter_not_null
from editpulse.schemas import INT, LONG, STRING, TIMESTAMP, struct_of
from editpulse.sources.published import BatchId, VersionedTable

# Sort columns that determine the latest edit, in order of precedence. Nulls sort lowest.
_LATEST_COLUMNS = ("last_ts", "last_received_at", "last_length", "last_editor")

_STATE_SCHEMA = struct_of(
    project=STRING,
    page_title=STRING,
    edits=LONG,
    first_ts=TIMESTAMP,
    last_ts=TIMESTAMP,
    last_received_at=TIMESTAMP,
    last_length=INT,
    last_editor=STRING,
    layer=STRING,
)


class PageTable:
    """One row per page, stored as a base layer (``settled``) and a delta layer (``recent``)."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._layers = VersionedTable(spark, path, "layer", _STATE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the current state of every page, merging only the pages that have deltas."""
        base_df, delta_df = self._read_layers()
        changed_keys_df = delta_df.select(*PAGE_KEYS)
        merged_df = _merge_page_states(
            base_df.join(changed_keys_df, PAGE_KEYS, "semi").unionByName(delta_df)
        )
        return base_df.join(changed_keys_df, PAGE_KEYS, "anti").unionByName(merged_df)

    def upsert(self, edits_df: DataFrame, delivery_id: str) -> None:
        """Upsert a delivery of edits, skipping it if ``delivery_id`` was already merged."""
        batch_id = BatchId(delivery_id)
        if self._layers.holds(batch_id):
            return
        states_df = filter_not_null(edits_df, *PAGE_KEYS).select(
            *PAGE_KEYS,
            lit(1).alias("edits"),
            col("ts").alias("first_ts"),
            col("ts").alias("last_ts"),
            col("received_at").alias("last_received_at"),
            col("length.new").alias("last_length"),
            col("user").alias("last_editor"),
        )
        layer = "recent" if self._layers.partitions() else "settled"
        self._layers.append(
            _merge_page_states(states_df).withColumn("layer", lit(layer)), batch_id
        )
        base_df, delta_df = self._read_layers()
        if layer == "recent" and delta_df.count() > base_df.count():
            compacted_df = _merge_page_states(base_df.unionByName(delta_df))
            self._layers.replace(compacted_df.withColumn("layer", lit("settled")))

    def _read_layers(self) -> list[DataFrame]:
        version = self._layers.current()
        return [
            self._layers.read([name], version).drop("layer")
            for name in ("settled", "recent")
        ]


def _merge_page_states(states_df: DataFrame) -> DataFrame:
    return (
        states_df.groupBy("page_title", "project")
        .agg(
            F.sum("edits").alias("edits"),
            F.min("first_ts").alias("first_ts"),
            F.max(struct(*_LATEST_COLUMNS)).alias("latest"),
        )
        .select(*PAGE_KEYS, "edits", "first_ts", "latest.*")
    )
