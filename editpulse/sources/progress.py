"""Read streaming progress from commit and offset logs, so that any process can inspect it."""

import json

from pyspark.sql import SparkSession

from editpulse.sources.folders import Folder

# Directory where Spark's file sink records the output files of each committed batch.
COMMIT_LOG = "_spark_metadata"


def last_committed_batch(sink: Folder) -> int | None:
    """Return the ID of the latest batch committed to the sink, or None if there is none."""
    batch_ids = (name.partition(".")[0] for name in (sink / COMMIT_LOG).names())
    return max(map(int, filter(str.isdigit, batch_ids)), default=None)


def read_batch_watermark(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return a batch's watermark in epoch seconds: the cutoff for window ends emitted so far."""
    _, metadata, *_ = (
        Folder(spark, f"{checkpoint}/offsets").read_text(str(batch_id)).splitlines()
    )
    return json.loads(metadata)["batchWatermarkMs"] // 1000
