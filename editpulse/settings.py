"""Defaults and validated settings shared by the batch jobs, streaming jobs and CLI."""

from dataclasses import dataclass

# Ingestion filter: keep only edits and page creations in the article namespace.
ADMITTED_TYPES = ("edit", "new")
ARTICLE_NAMESPACE = 0

# Runtime defaults for the collector, streaming jobs and dashboard.
EVENTS_PER_FILE = 50
FEED_TIMEOUT_SECONDS = 30
WINDOW_MINUTES = 10
DELAY_MINUTES = 20
MAX_LEAD_MINUTES = 20
TIMELINE_MINUTES = 60
REFRESH_SECONDS = 5
MIN_REFRESH_SECONDS = 2
MAX_REFRESH_SECONDS = 30
PANEL_ROWS = 30
MIN_PANEL_ROWS = 10
MAX_PANEL_ROWS = 200

# Gold tables written by the main streaming job and shown on the dashboard.
DASHBOARD_TABLES = ("by_project", "top_pages", "spikes", "crosslang")


def require_at_least(minimum: float, **values: float | None) -> None:
    """Raise ValueError for the first named value below ``minimum``, ignoring None."""
    for name, value in values.items():
        if value is not None and value < minimum:
            raise ValueError(f"{name} must be at least {minimum}, not {value}")


@dataclass(frozen=True)
class GoldRules:
    """Business rules for the gold tables. The same rules give the same rows in batch and streaming.

    Attributes:
        window_minutes: Duration of the sliding windows, which start every minute on the minute.
        spike_min_edits: Minimum edits in a window for its last minute to qualify as a spike.
        spike_min_ratio: Minimum ratio of a minute's edits to the window mean for a spike.
        min_projects: Minimum projects editing a title in one window for it to be cross-language.
    """

    window_minutes: int = WINDOW_MINUTES
    spike_min_edits: int = 5
    spike_min_ratio: float = 2.0
    min_projects: int = 2

    def __post_init__(self) -> None:
        require_at_least(1, window_minutes=self.window_minutes)
        require_at_least(1, spike_min_edits=self.spike_min_edits)
        require_at_least(1, spike_min_ratio=self.spike_min_ratio)
        require_at_least(2, min_projects=self.min_projects)


@dataclass(frozen=True)
class StreamSettings:
    """Runtime settings for a streaming query.

    Attributes:
        delay_minutes: Watermark delay, i.e. how long a window accepts late rows after it ends.
        trigger_seconds: Micro-batch trigger interval. None processes the backlog and stops.
        state_partitions: Number of state store partitions, fixed when the stream first starts.
            None uses the session's shuffle partitions. State keyed by project uses fewer.
    """

    delay_minutes: int = DELAY_MINUTES
    trigger_seconds: int | None = None
    state_partitions: int | None = None

    def __post_init__(self) -> None:
        require_at_least(0, delay_minutes=self.delay_minutes)
        require_at_least(0, trigger_seconds=self.trigger_seconds)
        require_at_least(1, state_partitions=self.state_partitions)


DEFAULT_RULES = GoldRules()
BACKLOG_SETTINGS = StreamSettings()
