"""Event-time watermarks and end-of-input signalling for streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds, unix_seconds

from editpulse.settings import StreamSettings
from editpulse.sources.folders import Folder

# The year 10001, later than any event time with a four-digit year.
_END_OF_TIME_SECONDS = 253_433_923_200


class EndOfInput:
    """A file-based signal that makes a stream flush all open windows.

    A window closes only when later events arrive, so the last windows of a bounded or retired feed
    would never be written. Sending the signal advances the watermark past all of them. This is
    irreversible: for that checkpoint, every subsequent row is late.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path).create()

    def send(self) -> None:
        """Signal that all input has been delivered."""
        if not self._folder.exists("ended"):
            self._folder.write_text("ended", "ended\n")

    def marker(self) -> DataFrame:
        """Return a stream that emits one far-future sentinel row once the signal is sent."""
        signals = self._folder.spark.readStream.text(self._folder.path)
        return signals.select(timestamp_seconds(lit(_END_OF_TIME_SECONDS)).alias("ts"))


def with_watermark(
    edits: DataFrame, settings: StreamSettings, end: EndOfInput | None = None
) -> DataFrame:
    """Add a watermark on ``ts`` with the configured delay.

    Filter rows before this step, not after it: Spark pushes predicates on columns other than ``ts``
    below the watermark, where they would drop rows that should advance it.
    """
    delay = f"{settings.delay_minutes} minutes"
    if end is None:
        return edits.withWatermark("ts", delay)
    with_sentinel = edits.unionByName(end.marker(), allowMissingColumns=True)
    return with_sentinel.withWatermark("ts", delay).filter(
        unix_seconds("ts") < _END_OF_TIME_SECONDS
    )
