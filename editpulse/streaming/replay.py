"""Replay recorded events as a stream, in batches grouped by arrival time."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from editpulse.functions.clock import SECONDS_PER_HOUR, epoch_period
from editpulse.session import (
    TIMESTAMP_MICROS_CONFIG,
    CONCURRENT_WRITERS_CONFIG,
    preferring,
)
from editpulse.sources.folders import Folder
from editpulse.sources.workspace import scratch_folder

_DELIVERY_PREFIX = "delivery="


@contextmanager
def deliveries(rows: DataFrame, hours: int) -> Iterator[dict[int, Folder]]:
    """Partition rows in one pass by UTC intervals of ``received_at``, staged until the context exits.

    Yields a mapping from each interval's index since the epoch to its Parquet folder, oldest first.
    """
    batched_rows = rows.withColumn(
        "delivery", epoch_period("received_at", hours * SECONDS_PER_HOUR)
    )
    with scratch_folder(rows.sparkSession, "deliveries") as staging_dir:
        with preferring(
            rows.sparkSession, CONCURRENT_WRITERS_CONFIG | TIMESTAMP_MICROS_CONFIG
        ):
            batched_rows.write.parquet(staging_dir.path, partitionBy="delivery")
        partition_names = [
            name for name in staging_dir.names() if name.startswith(_DELIVERY_PREFIX)
        ]
        delivery_ids = sorted(
            int(name.removeprefix(_DELIVERY_PREFIX)) for name in partition_names
        )
        yield {
            delivery_id: staging_dir / f"{_DELIVERY_PREFIX}{delivery_id}"
            for delivery_id in delivery_ids
        }


@contextmanager
def inbox(
    rows: DataFrame, hours: int
) -> Iterator[tuple[DataFrame, dict[int, Callable[[], None]]]]:
    """Yield an empty stream and callbacks that each add one complete batch from ``deliveries`` to it."""
    spark = rows.sparkSession
    with scratch_folder(spark, "inbox") as input_dir, deliveries(
        rows, hours
    ) as folders:
        reader = spark.readStream.schema(rows.schema)
        stream = reader.parquet(input_dir.create().path, recursiveFileLookup=True)
        yield stream, {
            n: partial(folders[n].move, "", f"{input_dir.path}/{n}") for n in folders
        }


def replay(rows: DataFrame, hours: int, job: Callable[[DataFrame], None]) -> None:
    """Add batches to a stream one at a time, running ``job`` on the stream after each.

    ``job`` must process all available data and then stop. Each batch is therefore read as a single
    micro-batch, and state from earlier batches is restored only from the job's checkpoints.
    """
    with inbox(rows, hours) as (stream, pending):
        for add_batch in pending.values():
            add_batch()
            job(stream)
