"""Strict parsing of JSON event payloads. A valid payload is exactly one well-formed JSON object.

Spark's parsers ignore content after the first JSON value, and ``from_json`` returns all-null fields for malformed
input. To detect both cases, the payload is parsed as the first element of a two-element array. The second holds a
random sentinel that clients cannot guess, which the parser reaches only if the payload has no trailing content.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from pantrylens.functions import ColumnOrName, as_column

STRING_MAP_SCHEMA = MapType(StringType(), StringType())

_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Variants support integers of up to 38 digits. A field with a longer integer is stored as an object with this key.
LONG_NUMBER_KEY = "$digits"
_LONG_NUMBER_PATTERN = r":\s*+(-?[1-9]\d{38,999}+)(?![\d.eE])"
_UP_TO_LONG_NUMBER_PATTERN = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|(?!{_LONG_NUMBER_PATTERN})[^"])*+){_LONG_NUMBER_PATTERN}'

# Maps a value's first character to its JSON type, after strings are prefixed. Anything else is a number.
_JSON_TYPES = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
    "n": "null",
}


def build_string_schema(field_names: Iterable[str]) -> StructType:
    """Build a schema that reads the given top-level keys as strings, preserving the digits of integers."""
    return StructType([StructField(name, StringType()) for name in field_names])


def parse_with_sentinel(payload: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse the payload with a trailing sentinel. Pass the result to :func:`extract_payload_object`."""
    return F.from_json(
        _wrap_with_sentinel(payload, {_get_sentinel_key(schema): _SENTINEL}),
        ArrayType(schema),
        _STRICT_JSON_OPTIONS,
    )


def extract_payload_object(
    parsed: ColumnOrName, schema: StructType | MapType
) -> Column:
    """Extract the object from the result of :func:`parse_with_sentinel`; null if the payload is invalid."""
    return F.when(
        F.get(parsed, 1)[_get_sentinel_key(schema)] == _SENTINEL, F.get(parsed, 0)
    )


def parse_variant(payload: ColumnOrName) -> Column:
    """Parse the payload as a variant; null unless it is exactly one valid JSON value of any type."""

    def extract_if_valid(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "string") == _SENTINEL
        return F.when(has_sentinel, F.try_variant_get(parsed, "$[0]", "variant"))

    wrapped = F.regexp_replace(
        payload, _UP_TO_LONG_NUMBER_PATTERN, rf'$1:{{"\{LONG_NUMBER_KEY}":"$3"}}'
    )
    json_text = F.when(as_column(payload).rlike(r"\d{39}"), wrapped).otherwise(
        as_column(payload)
    )
    # Transform a single-element array so the JSON is parsed only once.
    return F.transform(
        F.array(F.try_parse_json(_wrap_with_sentinel(json_text, _SENTINEL))),
        extract_if_valid,
    )[0]


def variant_to_json(variant: ColumnOrName) -> Column:
    """Serialize a variant to a JSON string. Inverse of :func:`parse_variant`."""
    return F.regexp_replace(
        F.to_json(variant), rf'\{{"\{LONG_NUMBER_KEY}":"(-?\d{{39,}})"\}}', "$1"
    )


def prefix_json_strings(payload: ColumnOrName) -> Column:
    """Prefix every key and string value with ``s``, so strings stay identifiable when all values are read as text."""
    return F.regexp_replace(payload, _JSON_STRING_PATTERN, '"s$1')


def untagged(value: Column) -> Column:
    """Strip the prefix added by :func:`prefix_json_strings` from a key or value."""
    return F.regexp_replace(value, "^s", "")


def json_type(value: Column) -> Column:
    """Return the JSON type of a value from a prefixed payload: string, number, boolean, null, object or array."""
    type_map = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(type_map, F.substring(F.coalesce(value, F.lit("null")), 1, 1)),
        F.lit("number"),
    )


def _wrap_with_sentinel(payload: ColumnOrName, sentinel: object) -> Column:
    return F.concat(F.lit("["), payload, F.lit(f",{json.dumps(sentinel)}]"))


def _get_sentinel_key(schema: StructType | MapType) -> str:
    return schema.names[0] if isinstance(schema, StructType) else "marker"
