"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging

from pyspark.sql import SparkSession

from editpulse.lineage import get_shared_root
from editpulse.sources.folders import OwnedFolder

_log = logging.getLogger(__name__)


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Return a scratch folder in shared storage that is unique to this run."""
    return OwnedFolder(spark, f"{get_shared_root(spark)}/editpulse", purpose)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a new scratch path for a run's output, and log it so the output can be found later."""
    path = scratch_folder(spark, purpose).path
    _log.info("writing %s to %s", purpose, path)
    return path
