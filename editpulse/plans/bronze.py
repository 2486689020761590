"""Plans that read, audit and compact bronze files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from editpulse.jobs.compaction import compact_bronze
from editpulse.operators.bronze_audit import build_file_manifest, profile_field_types
from editpulse.plans.definitions import event_time_sql, json_object_sql
from editpulse.sources.bronze import read_bronze
from editpulse.sources.captures import read_table, restore_bronze
from editpulse.sources.published import publish
from editpulse.sources.workspace import scratch_path

_LINE_CTES = rf"""
parsed AS (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at),
        regexp_full_match(line, '[\s\pZ]*') AS blank, {json_object_sql("line")} AS doc
    FROM bronze_lines
),
lines AS (SELECT *, {event_time_sql("(doc ->> '$.meta.dt')")} AS ts FROM parsed)"""


def bronze_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze files into typed events, tolerating malformed lines and field type mismatches."""
    return read_bronze(spark, restore_bronze(spark, data_dir)).select(
        "meta.dt",
        "meta.uri",
        "server_name",
        "wiki",
        "title",
        col("user").alias("editor"),
        "bot",
        "minor",
        col("type").alias("change_type"),
        col("length.old").alias("length_old"),
        col("length.new").alias("length_new"),
        col("comment").alias("edit_comment"),
        "namespace",
    )


def _typed_field_sql(path: str, json_type_pattern: str, sql_type: str) -> str:
    cast_expr = f"TRY_CAST(doc ->> '$.{path}' AS {sql_type})"
    return f"CASE WHEN json_type(doc, '$.{path}') LIKE '{json_type_pattern}' THEN {cast_expr} END"


TYPED_EVENTS_SQL = f"""
WITH {_LINE_CTES}
SELECT doc ->> '$.meta.dt' AS dt, doc ->> '$.meta.uri' AS uri,
    doc ->> 'server_name' AS server_name, doc ->> 'wiki' AS wiki, doc ->> 'title' AS title,
    doc ->> 'user' AS editor,
    {_typed_field_sql("bot", "BOOLEAN", "BOOLEAN")} AS bot,
    {_typed_field_sql("minor", "BOOLEAN", "BOOLEAN")} AS minor,
    doc ->> 'type' AS change_type,
    {_typed_field_sql("length.old", "%BIGINT", "INT")} AS length_old,
    {_typed_field_sql("length.new", "%BIGINT", "INT")} AS length_new,
    doc ->> 'comment' AS edit_comment,
    {_typed_field_sql("namespace", "%BIGINT", "INT")} AS namespace
FROM lines WHERE NOT blank
"""


def bronze_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest that flags truncated bronze files and gives each file's event-time range."""
    manifest = build_file_manifest(read_table(spark, data_dir, "bronze_lines"))
    return publish(manifest, scratch_path(spark, "manifest"))


FILE_MANIFEST_SQL = f"""
WITH {_LINE_CTES}
SELECT file_path, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (doc IS NULL AND NOT blank) AS n_broken,
    count(*) FILTER (doc IS NOT NULL AND ts IS NULL) AS n_untimed, count(ts) AS n_usable,
    min(ts) AS first_ts, max(ts) AS last_ts,
    arg_max(doc IS NULL AND NOT blank, line_no) AS cut_off
FROM lines GROUP BY ALL
"""


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in bronze, including fields the schema does not declare."""
    return profile_field_types(read_table(spark, data_dir, "bronze_lines"))


FIELD_TYPES_SQL = f"""
WITH {_LINE_CTES},
members AS (
    SELECT written_at, unnest(json_keys(doc)) AS member_path, unnest(doc -> '$.*') AS content
    FROM lines
),
paths AS (
    FROM members
    UNION ALL
    SELECT written_at, member_path || '.' || unnest(json_keys(content)), unnest(content -> '$.*')
    FROM members WHERE json_type(content) = 'OBJECT'
)
SELECT member_path,
    CASE
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(coalesce(json_type(content), 'NULL'))
    END AS json_kind,
    count(*) AS n_lines, min(written_at) AS first_seen, max(written_at) AS last_seen,
    member_path IN (
        'meta', 'meta.dt', 'meta.uri', 'server_name', 'wiki', 'title', 'user', 'bot', 'minor',
        'type', 'length', 'length.old', 'length.new', 'comment', 'namespace'
    ) AS declared
FROM paths GROUP BY ALL
"""


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact small bronze files into large ones per event hour, preserving every line."""
    lines = read_table(spark, data_dir, "bronze_lines")
    return compact_bronze(lines, scratch_path(spark, "compacted-bronze"))


LINES_PER_HOUR_SQL = f"""
WITH {_LINE_CTES}
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_lines,
    sum(strlen(line))::BIGINT AS n_bytes, count(DISTINCT file_path) AS source_files
FROM lines GROUP BY ALL
"""
