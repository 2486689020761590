"""Predict which edits will be reverted within minutes, so patrollers can prioritize them."""

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, log

from editpulse.models.fitting import feature_vector, fit_classifier, with_probability
from editpulse.operators.reverts import (
    CHANGE_KEYS,
    assign_revert_roles,
    get_distinct_size_changes,
)

# Anonymous editors are identified by an IPv4 or IPv6 address.
_IP_ADDRESS_PATTERN = (
    r"^(\d{1,3}(\.\d{1,3}){3}|\p{XDigit}{0,4}(:\p{XDigit}{0,4}){2,7})$"
)

# Byte thresholds that let the model weight larger size changes differently from smaller ones.
_SIZE_THRESHOLDS = (1, 100, 1_000)


def build_edit_examples(edits: DataFrame) -> DataFrame:
    """Return each distinct size change with its ``reverted`` label and point-in-time features."""
    changes = get_distinct_size_changes(
        edits,
        bot=bool_or("bot"),
        minor=bool_or("minor"),
        commented=bool_or(col("comment") != ""),
    )
    labelled = changes.join(assign_revert_roles(edits), CHANGE_KEYS, "left").fillna(
        False
    )
    return labelled.select(*CHANGE_KEYS, "reverted", feature_vector(_feature_columns()))


def train_risk_model(examples: DataFrame) -> LogisticRegressionModel:
    """Train the revert risk classifier on the output of ``build_edit_examples``."""
    return fit_classifier(examples, "reverted", len(_feature_columns()))


def score_edits(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add a ``risk`` score in [0, 1] to the output of ``build_edit_examples``."""
    return with_probability(examples, model, "risk")


def _feature_columns() -> list[Column]:
    old_length = col("length_old").cast("double")
    new_length = col("length_new").cast("double")
    is_anonymous = col("editor").rlike(_IP_ADDRESS_PATTERN)
    size_features = (
        log(greatest(delta / threshold, lit(1.0)))
        for delta in (new_length - old_length, old_length - new_length)
        for threshold in _SIZE_THRESHOLDS
    )
    return [
        is_anonymous,
        is_anonymous & col("commented"),
        *(col(name) for name in ("bot", "minor", "commented", "reverting")),
        *size_features,
        F.abs(new_length - old_length) / (F.abs(new_length) + F.abs(old_length)),
    ]
