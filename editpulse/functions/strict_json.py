"""Strict JSON parsing with Spark's built-in parser.

Spark's JSON functions stop after the first value, so two events concatenated by a failed write
would be accepted as one. To detect this, the text is wrapped in an array with its hash appended as
a sentinel. The sentinel is the second element only if the text is exactly one complete value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    decode,
    from_json,
    get,
    lit,
    regexp_extract_all,
    replace,
    schema_of_variant,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from editpulse.functions.evaluation import with_column_once
from editpulse.schemas import LONG, STRING, struct_of

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches an escaped surrogate pair or any other escaped non-ASCII character.
_ESCAPED_CHARACTER = r"(?i)\\ud[89ab]..\\ud[c-f]..|\\u(?!00[0-7]|d[89a-f])...."


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return text.rlike(r"(?U)\A\s*\z")


def is_well_formed(text: Column) -> Column:
    """Check whether the text is exactly one JSON value of any type. Never returns null."""
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    return get(
        from_json(wrapped, ArrayType(STRING), STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(sentinel)


def with_json_object(
    df: DataFrame, input_col: str, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``input_col`` into the struct ``output_col``, or null if not exactly one JSON object.

    Fields not in ``schema`` are ignored, and a field with a type mismatch becomes null without
    affecting the others. Valid rows are parsed once. Rows flagged as corrupt records are parsed
    again to distinguish type mismatches from syntax errors.
    """
    text = col(input_col)
    sentinel = xxhash64(text)
    wrapped = concat(
        lit('{"_items":['), text, lit(',{"_seal":'), sentinel.cast("string"), lit("}]}")
    )
    wrapper_schema = struct_of(
        _items=ArrayType(struct_of(schema, _seal=LONG)), _complaint=STRING
    )
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_complaint"}
    df = with_column_once(df, output_col, from_json(wrapped, wrapper_schema, options))

    items = col(output_col)["_items"]
    corrupt_record = col(output_col)["_complaint"]
    is_valid = when(corrupt_record.isNull(), get(items, 1)["_seal"] == sentinel)
    is_valid = is_valid.otherwise(is_well_formed(text))
    return with_column_once(
        df, output_col, when(is_valid, get(items, 0).dropFields("_seal"))
    )


def as_json_line(text: Column) -> Column:
    """Convert well-formed JSON to a single line and unescape non-ASCII characters.

    Field order, number formatting and escaped lone surrogates are preserved. Line breaks in
    well-formed JSON occur only outside strings, so they can safely be replaced with spaces.
    """

    def unescape(token: Column) -> Column:
        utf16_bytes = unhex(replace(token, lit("\\u")))
        is_escaped = token.startswith("\\u") & (token != "\\u")
        return when(is_escaped, decode(utf16_bytes, "UTF-16BE")).otherwise(token)

    tokens = regexp_extract_all(text, lit(rf"{_ESCAPED_CHARACTER}|\\.|[^\\]+"), 0)
    unescaped = when(text.contains("\\u"), concat_ws("", transform(tokens, unescape)))
    json_text = unescaped.otherwise(text)
    return replace(replace(json_text, lit("\n"), lit(" ")), lit("\r"), lit(" "))


def json_kind(value: Column) -> Column:
    """Return the JSON type of a variant: string, boolean, null, object, array or number."""
    spark_type = substring_index(schema_of_variant(value), "<", 1)
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "VOID": "null",
        "OBJECT": "object",
        "ARRAY": "array",
    }
    lookup = create_map(
        *(lit(type_name) for pair in json_types.items() for type_name in pair)
    )
    return coalesce(try_element_at(lookup, spark_type), lit("number"))
