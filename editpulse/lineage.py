"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from editpulse.session import configured, is_local
from editpulse.sources.folders import OwnedFolder

Materializer = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR = "spark.checkpoint.dir"
_ADAPTIVE_PARTITIONING_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, setting it on the context if needed.

    If none is configured, local mode falls back to a temporary directory and other modes raise.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="editpulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame and truncate its lineage with a checkpoint that survives executor loss."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so the planner gets accurate size statistics.

    A checkpoint inherits the size estimate of its plan. With iterative self-joins, that estimate
    is squared on every iteration until planning stalls.
    """
    return _written(rows, f"{get_shared_root(rows.sparkSession)}/editpulse")


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``materialize_as_table`` whose tables are deleted on context exit."""
    with OwnedFolder(spark, f"{get_shared_root(spark)}/editpulse", "steps") as folder:
        yield partial(_written, parent=folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for a ``with`` block, preserving lineage to recover from executor loss."""
    with configured(rows.sparkSession, _ADAPTIVE_PARTITIONING_CONF):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _written(rows: DataFrame, parent: str) -> DataFrame:
    path = f"{parent}/step-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
