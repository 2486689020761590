"""Explicit schemas for the inputs and gold tables. Input schemas are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_of(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by the named, nullable ``fields``."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# Change event fields known to the analytics, named as in the source feed.
EVENT_SCHEMA = struct_of(
    meta=struct_of(dt=STRING, uri=STRING),
    server_name=STRING,
    wiki=STRING,
    title=STRING,
    user=STRING,
    bot=BOOLEAN,
    minor=BOOLEAN,
    type=STRING,
    length=struct_of(old=INT, new=INT),
    comment=STRING,
    namespace=INT,
)

# Fields required by enrichment and the gold tables. The JSON parser can skip the rest.
GOLD_INPUT_FIELDS = ("meta", "server_name", "wiki", "title", "bot", "length")

# Schemas of the tables in a capture directory.
CAPTURE_SCHEMAS = {
    "edit_events": struct_of(struct_of(received_at=TIMESTAMP), EVENT_SCHEMA),
    "clock_fault_events": struct_of(struct_of(received_at=TIMESTAMP), EVENT_SCHEMA),
    "feed_messages": struct_of(
        msg_id=LONG, received_at=TIMESTAMP, event=STRING, data=STRING
    ),
    "bronze_lines": struct_of(
        file_path=STRING, line_no=INT, written_at=TIMESTAMP, line=STRING
    ),
    "site_directory": struct_of(
        wiki=STRING, server_name=STRING, lang=STRING, family=STRING
    ),
}

WINDOW_SCHEMA = struct_of(start=TIMESTAMP, end=TIMESTAMP)

GOLD_SCHEMAS = {
    "by_project": struct_of(
        window=WINDOW_SCHEMA,
        project=STRING,
        edits=LONG,
        unique_pages=LONG,
        bots_share=DOUBLE,
    ),
    "top_pages": struct_of(
        window=WINDOW_SCHEMA, project=STRING, page_title=STRING, edits=LONG
    ),
    "spikes": struct_of(
        window=WINDOW_SCHEMA,
        project=STRING,
        edits_1m=LONG,
        edits_10m=LONG,
        ratio=DOUBLE,
        score=DOUBLE,
    ),
    "crosslang": struct_of(
        window=WINDOW_SCHEMA,
        page_title=STRING,
        projects=ArrayType(STRING),
        total_edits=LONG,
        n_projects=INT,
    ),
    "by_language": struct_of(
        window=WINDOW_SCHEMA,
        lang=STRING,
        family=STRING,
        edits=LONG,
        bots_share=DOUBLE,
        fallback_edits=LONG,
    ),
}


def leaf_paths(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct fields in ``schema``, including nested ones."""
    paths = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            paths += [f"{field.name}.{leaf}" for leaf in leaf_paths(field.dataType)]
        else:
            paths.append(field.name)
    return paths
