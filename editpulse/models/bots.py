"""Detect unflagged automated editing with a classifier trained on flagged bots."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    log,
    log1p,
    stddev_pop,
)

from editpulse.functions.clock import epoch_day, epoch_minute
from editpulse.models.fitting import feature_vector, fit_classifier, with_probability
from editpulse.operators.enrich import filter_not_null
from editpulse.operators.windows import alias_columns

# Tool summaries usually start with a fixed word and a colon; section edits start with "/*".
_TOOL_SUMMARY = r"^\S+: "
_SECTION_SUMMARY = "/*"


def build_editor_day_examples(events: DataFrame) -> DataFrame:
    """Build one example per ``editor`` and UTC epoch ``day`` of arrival.

    ``is_bot`` is true if most of the group's events are flagged. ``features`` describe behaviour
    only: they exclude both the bot flag and the editor's name.
    """
    comment = coalesce("comment", lit(""))
    log_size_delta = log1p(F.abs(col("length.new").cast("long") - col("length.old")))
    aggregations = {
        "edits": count("*"),
        "flagged": count_if("bot"),
        "minor": count_if("minor"),
        "created": count_if(col("type") == "new"),
        "uncommented": count_if(comment == ""),
        "tool_summaries": count_if(comment.rlike(_TOOL_SUMMARY)),
        "section_summaries": count_if(comment.startswith(_SECTION_SUMMARY)),
        "mean_size": avg(log_size_delta),
        "size_spread": stddev_pop(log_size_delta),
        "mean_comment": avg(log1p(length(comment))),
        "comment_variety": _approx_cardinality(comment),
        "minute_variety": _approx_cardinality(epoch_minute("received_at")),
    }
    by_editor_day = filter_not_null(events, "user").groupBy(
        col("user").alias("editor"), epoch_day("received_at").alias("day")
    )
    is_bot = (2 * col("flagged") > col("edits")).alias("is_bot")
    daily_stats = by_editor_day.agg(*alias_columns(aggregations))
    return daily_stats.select(
        "editor", "day", "edits", is_bot, feature_vector(_feature_columns())
    )


def train_bot_model(examples: DataFrame) -> LogisticRegressionModel:
    """Train the bot classifier on the output of ``build_editor_day_examples``."""
    return fit_classifier(examples, "is_bot", len(_feature_columns()))


def score_editors(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``bot_score`` in [0, 1] to the output of ``build_editor_day_examples``."""
    return with_probability(examples, model, "bot_score")


def _feature_columns() -> list[Column]:
    edits = col("edits")
    count_columns = (
        "minor",
        "created",
        "uncommented",
        "tool_summaries",
        "section_summaries",
    )
    return [
        log(edits),
        *(col(name) / (edits + 1) for name in count_columns),
        *(col(name) for name in ("mean_size", "size_spread", "mean_comment")),
        *(log(name) for name in ("comment_variety", "minute_variety")),
    ]


def _approx_cardinality(value: Column) -> Column:
    """Estimate the distinct count. Only its logarithm is used, so 10% error is acceptable."""
    return approx_count_distinct(value, rsd=0.1)
