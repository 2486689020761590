"""Filter feed messages for ingestion into bronze. Supports batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json, when
from pyspark.sql.types import VariantType

from editpulse.functions.strict_json import (
    as_json_line,
    is_well_formed,
    with_json_object,
)
from editpulse.schemas import STRING, struct_of
from editpulse.settings import ADMITTED_TYPES, ARTICLE_NAMESPACE

ADMITTED = "admitted"

# VariantType distinguishes values that a typed read would conflate: missing, null, "0" and 0.
_ADMISSION_SCHEMA = struct_of(type=STRING, namespace=VariantType())


def is_message() -> Column:
    """Return whether a feed row is a change message rather than a ping or an error."""
    return col("event").eqNullSafe("message")


def with_outcome(
    feed: DataFrame,
    allowed_types: Sequence[str] = ADMITTED_TYPES,
    namespace: int = ARTICLE_NAMESPACE,
) -> DataFrame:
    """Add ``outcome`` to ``(event, data)`` rows: the first rejection reason, or ``admitted``."""
    data, change = col("data"), col("change")
    outcome = (
        when(~is_message(), "not_message")
        .when(data.isNull() | (data == ""), "empty")
        .when(
            change.isNull(),
            when(is_well_formed(data), "not_object").otherwise("malformed"),
        )
        .when(~change["type"].isin(*allowed_types).eqNullSafe(True), "wrong_type")
        .when(
            ~_parse_namespace(change["namespace"]).eqNullSafe(namespace),
            "wrong_namespace",
        )
        .otherwise(ADMITTED)
    )
    parsed = with_json_object(feed, "data", _ADMISSION_SCHEMA, "change")
    return parsed.withColumn("outcome", outcome).drop("change")


def select_admitted_lines(
    feed: DataFrame,
    allowed_types: Sequence[str] = ADMITTED_TYPES,
    namespace: int = ARTICLE_NAMESPACE,
) -> DataFrame:
    """Return the full JSON payload of each admitted message as a bronze ``line``."""
    classified = with_outcome(feed.filter(is_message()), allowed_types, namespace)
    admitted = classified.filter(col("outcome") == ADMITTED)
    return admitted.select(as_json_line(col("data")).alias("line"))


def _parse_namespace(value: Column) -> Column:
    """Parse a namespace as a number: 0 if missing or false, null if otherwise non-numeric."""
    json_text = to_json(value)
    return when(value.isNull() | (json_text == "false"), 0.0).otherwise(
        json_text.try_cast("double")
    )
