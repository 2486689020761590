"""Data quality profiling for bronze files. Operators expect raw text in a ``line`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    from_json,
    inline,
    max_by,
    posexplode_outer,
    struct,
    try_variant_get,
    when,
)

from editpulse.functions.clock import parse_event_time
from editpulse.functions.evaluation import with_column_once
from editpulse.functions.strict_json import (
    STRICT_JSON_OPTIONS,
    is_blank,
    json_kind,
    with_json_object,
)
from editpulse.schemas import EVENT_SCHEMA, STRING, leaf_paths, struct_of

_JSON_OBJECT_TYPE = "map<string, variant>"


def with_line_time(lines: DataFrame) -> DataFrame:
    """Add ``is_object`` and the event time ``ts`` without extracting any other fields."""
    parsed = with_json_object(
        lines, "line", struct_of(meta=struct_of(dt=STRING)), "event"
    )
    timestamped = with_column_once(parsed, "ts", parse_event_time("event.meta.dt"))
    return timestamped.withColumn("is_object", col("event").isNotNull()).drop("event")


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Summarize each file: line counts by category, event time range and a truncation flag."""
    is_blank_line = is_blank(col("line"))
    is_malformed = ~col("is_object") & ~is_blank_line
    return (
        with_line_time(lines)
        .groupBy("file_path")
        .agg(
            count("*").alias("n_lines"),
            count_if(is_blank_line).alias("n_blank"),
            count_if(is_malformed).alias("n_broken"),
            count_if(col("is_object") & col("ts").isNull()).alias("n_untimed"),
            count("ts").alias("n_usable"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            max_by(is_malformed, "line_no").alias("cut_off"),
        )
    )


def profile_field_types(lines: DataFrame) -> DataFrame:
    """Count the JSON types of each field, two levels deep, with first and last seen times."""
    parsed = with_json_object(lines, "line", struct_of(type=STRING), "event")
    fields = parsed.filter(col("event").isNotNull()).select(
        "written_at",
        explode(from_json("line", _JSON_OBJECT_TYPE, STRICT_JSON_OPTIONS)).alias(
            "name", "value"
        ),
    )
    children = try_variant_get("value", "$", _JSON_OBJECT_TYPE)
    nested_fields = fields.select(
        "*", posexplode_outer(children).alias("index", "child", "inner")
    )

    # Emit a path for each child. Emit the parent's path only on its first row to count it once.
    parent = struct(
        col("name").alias("member_path"), json_kind(col("value")).alias("json_kind")
    )
    child = struct(
        concat_ws(".", "name", "child").alias("member_path"),
        json_kind(col("inner")).alias("json_kind"),
    )
    paths = (
        when(col("index").isNull(), array(parent))
        .when(col("index") == 0, array(parent, child))
        .otherwise(array(child))
    )
    declared_paths = {*EVENT_SCHEMA.names, *leaf_paths(EVENT_SCHEMA)}
    return (
        nested_fields.select("written_at", inline(paths))
        .groupBy("member_path", "json_kind")
        .agg(
            count("*").alias("n_lines"),
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
        )
        .withColumn("declared", col("member_path").isin(sorted(declared_paths)))
    )
