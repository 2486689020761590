"""Edit spike detection, attribution and threshold tuning."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    session_window,
    size,
    sqrt,
    struct,
    when,
)

from editpulse.functions.clock import minute_start, make_window
from editpulse.functions.spike_rule import is_spike, spike_ratio, spike_score
from editpulse.operators.enrich import PAGE_KEYS, filter_not_null, is_human
from editpulse.operators.ranking import top_per_group
from editpulse.operators.windows import (
    aggregate_per_minute,
    shared_windows,
    with_trailing_sums,
)
from editpulse.settings import DEFAULT_RULES, GoldRules


def score_minutes(
    counts: DataFrame, keys: Sequence[str], rules: GoldRules
) -> DataFrame:
    """Score each row of per-minute ``counts`` against the trailing window that includes it."""
    trailing_sums = with_trailing_sums(
        counts, keys, edits_10m=("edits", rules.window_minutes)
    )
    return trailing_sums.withColumnRenamed("edits", "edits_1m").withColumns(
        {
            "ratio": spike_ratio("edits_1m", "edits_10m", rules),
            "score": spike_score("edits_1m", "edits_10m", rules),
            "is_spike": is_spike("edits_1m", "edits_10m", rules),
        }
    )


def score_project_minutes(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return counts, ``ratio``, ``score`` and ``is_spike`` per non-null project and active minute."""
    return score_minutes(_count_project_minutes(edits), ["project"], rules)


def find_spike_minutes(edits: DataFrame, rules: GoldRules = DEFAULT_RULES) -> DataFrame:
    """Return the rows of ``score_project_minutes`` that are flagged as spikes."""
    return score_project_minutes(edits, rules).filter("is_spike")


def build_spike_alerts(scores: DataFrame) -> DataFrame:
    """Build the rows of the gold table ``spikes`` from the output of ``score_project_minutes``."""
    return scores.filter("is_spike").select(
        make_window("minute", 1), "project", "edits_1m", "edits_10m", "ratio", "score"
    )


def find_spike_episodes(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Group each project's consecutive spike minutes into episodes, with total and peak edits."""
    spikes = find_spike_minutes(edits, rules).withColumn(
        "started", minute_start("minute")
    )
    peak_order = struct(-col("edits_1m"), "started")
    episodes = spikes.groupBy(
        "project", session_window("started", "1 minute").alias("run")
    ).agg(
        count("*").alias("n_minutes"),
        F.sum("edits_1m").alias("edits"),
        F.max("edits_1m").alias("peak_edits"),
        min_by("started", peak_order).alias("peak_minute"),
    )
    return episodes.select(
        "project",
        col("run.start").alias("episode_start"),
        col("run.end").alias("episode_end"),
        "n_minutes",
        "edits",
        "peak_edits",
        "peak_minute",
    )


def spike_top_pages(
    edits: DataFrame, limit: int = 3, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Return the titles that contributed most to each spike. Null titles form one group."""
    return _get_top_spike_titles(edits, find_spike_minutes(edits, rules), limit).select(
        minute_start("minute").alias("window_start"),
        "project",
        "pos",
        "page_title",
        col("edits").alias("page_edits"),
        "edits_1m",
        (col("edits") / col("edits_1m")).alias("page_share"),
    )


def find_breaking_stories(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Find titles that rank first in spikes of multiple projects within one sliding window."""
    top_titles = _get_top_spike_titles(
        filter_not_null(edits, "page_title"), find_spike_minutes(edits, rules), limit=1
    )
    windows = shared_windows(
        top_titles,
        ["page_title"],
        "project",
        rules.window_minutes,
        n_spikes=count("*"),
        lead_edits=F.sum("edits"),
    )
    return windows.select(
        minute_start("start_minute").alias("window_start"),
        "page_title",
        "n_spikes",
        size("members").alias("n_projects"),
        "lead_edits",
    ).filter(col("n_projects") >= rules.min_projects)


def find_page_spikes(edits: DataFrame, rules: GoldRules = DEFAULT_RULES) -> DataFrame:
    """Find page-level spikes and count the distinct editors in each spike's window.

    Including the minute in the join key spreads a hot page across partitions, and each editor
    row matches at most ``rules.window_minutes`` alerts.
    """
    editor_counts = aggregate_per_minute(
        filter_not_null(edits, *PAGE_KEYS), [*PAGE_KEYS, "user"]
    )
    page_counts = editor_counts.groupBy(*PAGE_KEYS, "minute").agg(
        F.sum("edits").alias("edits")
    )
    alerts = score_minutes(page_counts, PAGE_KEYS, rules).filter("is_spike")
    minutes_in_window = sequence(col("minute") - (rules.window_minutes - 1), "minute")
    alert_columns = ["window_start", *PAGE_KEYS, "edits_1m", "ratio"]
    alert_minutes = alerts.withColumn("window_start", minute_start("minute")).select(
        *alert_columns, explode(minutes_in_window).alias("minute")
    )
    return (
        editor_counts.join(alert_minutes, [*PAGE_KEYS, "minute"])
        .groupBy(*alert_columns)
        .agg(
            F.sum("edits").alias("edits_10m"),
            count_distinct("user").alias("editors_10m"),
        )
        .select(
            "window_start", *PAGE_KEYS, "edits_1m", "edits_10m", "ratio", "editors_10m"
        )
    )


def compute_bot_attribution(
    edits: DataFrame, rules: GoldRules = DEFAULT_RULES
) -> DataFrame:
    """Classify minutes that spike in all edits (``bot_driven``), human edits (``masked``) or both."""
    counts = aggregate_per_minute(
        filter_not_null(edits, "project"), ["project"], human_1m=count_if(is_human())
    )
    trailing_sums = with_trailing_sums(
        counts.withColumnRenamed("edits", "edits_1m"),
        ["project"],
        edits_10m=("edits_1m", rules.window_minutes),
        human_10m=("human_1m", rules.window_minutes),
    )
    is_overall_spike = is_spike("edits_1m", "edits_10m", rules)
    is_human_spike = is_spike("human_1m", "human_10m", rules)
    verdict = (
        when(is_overall_spike & is_human_spike, "human")
        .when(is_overall_spike, "bot_driven")
        .otherwise("masked")
    )
    return trailing_sums.filter(is_overall_spike | is_human_spike).select(
        minute_start("minute").alias("window_start"),
        "project",
        "edits_1m",
        "edits_10m",
        "human_1m",
        "human_10m",
        verdict.alias("verdict"),
    )


def sweep_thresholds(
    edits: DataFrame,
    baseline_minutes: Sequence[int] = (10, 30, 60),
    min_edits: Sequence[int] = (5, 20),
    min_ratios: Sequence[float] = (2, 3, 5),
) -> DataFrame:
    """Count alerts and alerted projects for each combination of settings in a single pass."""
    rule_grid = [
        GoldRules(*values)
        for values in product(baseline_minutes, min_edits, min_ratios)
    ]
    baselines = {f"last_{length}": ("edits", length) for length in baseline_minutes}
    trailing_sums = with_trailing_sums(
        _count_project_minutes(edits), ["project"], **baselines
    )
    alerts_per_project = trailing_sums.groupBy("project").agg(
        *(
            count_if(is_spike("edits", f"last_{rules.window_minutes}", rules)).alias(
                f"rule_{i}"
            )
            for i, rules in enumerate(rule_grid)
        )
    )
    outcomes = (
        struct(
            lit(rules.window_minutes).alias("baseline_minutes"),
            lit(rules.spike_min_edits).alias("min_edits"),
            lit(rules.spike_min_ratio).alias("min_ratio"),
            coalesce(F.sum(f"rule_{i}"), lit(0)).alias("alerts"),
            count_if(col(f"rule_{i}") > 0).alias("n_projects"),
        )
        for i, rules in enumerate(rule_grid)
    )
    return alerts_per_project.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def score_against_prior_baseline(
    edits: DataFrame, baseline_minutes: int = 60
) -> DataFrame:
    """Compute each project minute's z-score against prior minutes, counting idle ones as zero."""
    current_edits = col("edits")
    current_squared = current_edits.cast("double") * current_edits
    trailing_sums = with_trailing_sums(
        _count_project_minutes(edits),
        ["project"],
        total=(current_edits, baseline_minutes + 1),
        squares=(current_squared, baseline_minutes + 1),
    )
    prior_sum = (col("total") - current_edits).cast("double")
    prior_sum_sq = col("squares") - current_squared
    mean = prior_sum / baseline_minutes
    scaled_stddev = sqrt(
        greatest(baseline_minutes * prior_sum_sq - prior_sum * prior_sum, lit(0.0))
    )
    stddev = scaled_stddev / baseline_minutes
    return trailing_sums.select(
        minute_start("minute").alias("window_start"),
        "project",
        "edits",
        mean.alias("base_mean"),
        stddev.alias("base_sd"),
        ((current_edits - mean) / greatest(stddev, lit(1.0))).alias("z_score"),
    )


def _count_project_minutes(edits: DataFrame) -> DataFrame:
    return aggregate_per_minute(filter_not_null(edits, "project"), ["project"])


def _get_top_spike_titles(edits: DataFrame, spikes: DataFrame, limit: int) -> DataFrame:
    """Return each spike's top titles. Ranking first caps the join at ``limit`` rows per spike."""
    counts = aggregate_per_minute(filter_not_null(edits, "project"), PAGE_KEYS)
    order = [desc("edits"), asc_nulls_last("page_title")]
    top_titles = top_per_group(counts, ["minute", "project"], order, limit)
    return top_titles.join(
        spikes.select("minute", "project", "edits_1m"), ["minute", "project"]
    )
