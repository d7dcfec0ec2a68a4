"""Strict JSON parsing, one nesting level at a time.

A field declared as `string` retains its raw JSON text, so a document can be parsed level by level
and a malformed value does not invalidate the rest. A field declared as `variant` retains its
JSON type, so a number is never mistaken for a string.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr, when, zip_with

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_NUMERIC_TYPE_PATTERN = "BIGINT|DECIMAL|DOUBLE"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'


def decode_utf8(payload: str) -> Column:
    """Decode bytes as UTF-8 and strip the byte-order mark. Return null for invalid UTF-8."""
    return expr(
        rf"regexp_replace(try_validate_utf8(cast({payload} AS string)), r'^\x{{FEFF}}', '')"
    )


def parse_json(text: str, schema: str) -> Column:
    """Parse the JSON value in `text` using the given schema."""
    return expr(f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})")


def parse_document(text: str, schema: str) -> Column:
    """Parse a whole document as a map or array. Return null unless it is exactly one complete value of that type.

    Spark ignores anything after the first value, so the text is wrapped in an array and followed by a
    sentinel. If the sentinel is the next element, the value has no trailing content.
    """
    wrapped = f"""from_json(concat('[', {text}, ',"end"]'), 'array<string>', {_STRICT_JSON_OPTIONS})"""
    return when(
        expr(f"slice({wrapped}, 2, 2) = array('end')"), parse_json(text, schema)
    )


def extract_non_string_values(extract: Callable[[str], Column], text: str) -> Column:
    """Return the array of raw JSON values that `extract` gets from `text`, with JSON strings replaced by null.

    Spark unquotes strings, so a string containing a serialized object would be mistaken for an object. Such a string
    must contain escaped quotes, so any text that has them is parsed again with all string values blanked out.
    """
    blanked = rf"""regexp_replace({text}, r'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', '$1$2$3')"""
    non_strings = zip_with(
        extract(text), extract(blanked), lambda value, masked: when(masked != "", value)
    )
    return when(expr(text).rlike(r'\\("|u0022)'), non_strings).otherwise(extract(text))


def variant_path_sql(variant: str, dotted_path: str) -> str:
    """Build SQL that extracts the variant field at a path such as `info.label.title`, or null if it is missing."""
    bracket_path = "".join(f'["{segment}"]' for segment in dotted_path.split("."))
    escaped_path = bracket_path.replace("\\", "\\\\").replace("'", "\\'")
    return f"try_variant_get({variant}, '${escaped_path}')"


def string_value(variant: str) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return expr(
        f"if(schema_of_variant({variant}) = 'STRING', cast({variant} AS string), NULL)"
    )


def label_value(variant: str) -> Column:
    """Cast a JSON string or number to string. Return null for any other JSON type."""
    return expr(
        f"if(schema_of_variant({variant}) RLIKE '^(STRING|{_NUMERIC_TYPE_PATTERN})', cast({variant} AS string), NULL)"
    )


def number_value(variant: str) -> Column:
    """Cast a JSON number to double. Return null for any other JSON type."""
    return expr(
        f"if(schema_of_variant({variant}) RLIKE '^({_NUMERIC_TYPE_PATTERN})', try_cast({variant} AS double), NULL)"
    )
