"""Decode binary, base64 and JSON payloads. Malformed payloads produce nulls instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?(?=\s*[,}])"
_JSON_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def base64_text(encoded: Column) -> Column:
    """Decode base64 to text, returning null if it is invalid. Whitespace and padding are optional."""
    decoded = F.try_to_binary(encoded, F.lit("base64"))
    # Spark only ignores whitespace before the padding; the slower fallback handles the remaining cases.
    fallback = F.try_to_binary(F.regexp_replace(encoded, r"\s", ""), F.lit("base64"))
    return decode_utf8(F.coalesce(decoded, fallback))


def encode_base64(text: Column) -> Column:
    """Encode UTF-8 text as padded base64, removing the line breaks that Spark inserts into long output."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def is_json_object(text: Column) -> Column:
    return F.from_json(text, "map<string,string>").isNotNull()


def json_skeleton(text: Column) -> Column:
    """Empty the string fields in JSON and truncate numeric fields to one digit. Invalid JSON stays invalid."""
    value_pattern = rf'(?:("){_JSON_CHARACTERS}(")|(?=-?(\d)){_JSON_NUMBER})'
    return F.regexp_replace(
        text,
        rf'\G([^"]*+"{_JSON_CHARACTERS}")(?:\s*(:)\s*{value_pattern})?',
        "$1$2$3$4$5",
    )


def field_types(skeleton: Column) -> Column:
    """Return an array of (field_name, json_type) for a JSON skeleton's top-level fields, or null for a non-object.

    For duplicate field names, only the last occurrence is kept.
    """

    def describe_fields(reversed_fields: Column) -> Column:
        unique_fields = F.filter(
            reversed_fields,
            lambda field, i: F.array_position(reversed_fields.key, field.key) == i + 1,
        )
        return F.transform(unique_fields, _describe_field)

    fields = F.map_entries(F.from_json(skeleton, "map<string,string>"))
    # The single-element array binds the parsed fields to a lambda variable, so the JSON is parsed only once.
    return F.transform(F.array(F.reverse(fields)), describe_fields)[0]


def _describe_field(field: Column) -> Column:
    first_char = F.substring(field.value, 1, 1)
    json_type = (
        F.when(first_char.isNull(), "null")
        .when(first_char == "", "string")
        .when(first_char == "[", "array")
        .when(first_char == "{", "object")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
    return F.struct(field.key.alias("field_name"), json_type.alias("json_type"))
