"""Spike detection rule shared by batch and streaming jobs.

``recent`` is the edit count for one minute, and ``baseline`` is the count for the trailing window
including that minute. The mean always divides by the full window length, even when less history
is available.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, sqrt

from editpulse.settings import GoldRules


def is_spike(recent: str, baseline: str, rules: GoldRules) -> Column:
    """Check that the window meets the edit threshold and its last minute the ratio threshold."""
    has_min_edits = col(baseline) >= rules.spike_min_edits
    return has_min_edits & (
        col(recent) * rules.window_minutes >= col(baseline) * rules.spike_min_ratio
    )


def spike_ratio(recent: str, baseline: str, rules: GoldRules) -> Column:
    """Return the minute's ratio to the mean, dividing only once so equal ratios compare equal."""
    return col(recent) * rules.window_minutes / col(baseline)


def spike_score(recent: str, baseline: str, rules: GoldRules) -> Column:
    """Return the minute's Poisson z-score, with the standard deviation floored at 1."""
    mean = col(baseline) / rules.window_minutes
    return (col(recent) - mean) / sqrt(greatest(mean, lit(1.0)))
