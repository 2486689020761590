"""Generate throttled notifications from spike alerts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from editpulse.functions.clock import epoch_minute, minute_start
from editpulse.schemas import LONG, STRING, TIMESTAMP, struct_of
from editpulse.settings import BACKLOG_SETTINGS, StreamSettings
from editpulse.streaming.runner import tune_for_small_state, start_parquet_sink

COOLDOWN_MINUTES = 10

OUTBOX_SCHEMA = struct_of(
    project=STRING, window_start=TIMESTAMP, edits_1m=LONG, suppressed_before=LONG
)

_NOTIFICATION_SCHEMA = struct_of(
    project=STRING, minute=LONG, edits_1m=LONG, suppressed_before=LONG
)
_THROTTLE_STATE_SCHEMA = struct_of(notified_minute=LONG, suppressed=LONG)


def start_spike_notifications(
    spikes: DataFrame,
    outbox_dir: str,
    checkpoint: str,
    quiet_minutes: int = COOLDOWN_MINUTES,
    settings: StreamSettings = BACKLOG_SETTINGS,
) -> StreamingQuery:
    """Emit spike notifications, with a per-project cooldown of ``quiet_minutes`` after each one.

    ``spikes`` is a streaming read of the gold table of that name, which yields windows in the order
    they closed. Each project has at most one row per minute, and its state is two integers.
    """
    spike_minutes = spikes.select(
        "project", epoch_minute("window.start").alias("minute"), "edits_1m"
    )
    notifications = spike_minutes.groupBy("project").applyInPandasWithState(
        partial(_throttle_notifications, quiet_minutes=quiet_minutes),
        _NOTIFICATION_SCHEMA,
        _THROTTLE_STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    rows = notifications.withColumn("window_start", minute_start("minute")).select(
        *OUTBOX_SCHEMA.names
    )
    return start_parquet_sink(
        rows, outbox_dir, checkpoint, tune_for_small_state(rows.sparkSession, settings)
    )


def _throttle_notifications(
    key: tuple[str],
    batches: Iterator[pd.DataFrame],
    wait: GroupState,
    quiet_minutes: int,
) -> Iterator[pd.DataFrame]:
    last_notified_minute, suppressed_count = wait.get if wait.exists else (None, 0)
    spikes = np.concatenate(
        [batch[["minute", "edits_1m"]].to_numpy(np.int64) for batch in batches]
    )
    notifications = []
    for minute, edit_count in sorted(spikes.tolist()):
        if (
            last_notified_minute is None
            or minute - last_notified_minute >= quiet_minutes
        ):
            notifications.append((*key, minute, edit_count, suppressed_count))
            last_notified_minute, suppressed_count = minute, 0
        else:
            suppressed_count += 1
    wait.update((last_notified_minute, suppressed_count))
    yield pd.DataFrame(notifications, columns=_NOTIFICATION_SCHEMA.names)
