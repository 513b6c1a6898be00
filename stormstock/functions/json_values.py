"""Type-aware JSON parsing.

``from_json`` coerces the number 5 to the string "5" and cannot distinguish a missing key from null.
Alert validation needs both distinctions, so values remain variants until their type is checked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Falsy JSON values, as serialized by Spark.
_EMPTY_VALUES = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Maps Spark variant types to JSON types. Any unlisted type parsed from JSON is numeric.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse text into ``struct<root: schema>``; return null unless it is exactly one JSON value.

    Any field that doesn't match its type in ``schema`` is null, including ``root``.

    Spark's parser stops after the first value and would accept ``{} junk``. To detect trailing
    content, the text is wrapped in an array with its own hash appended as a sentinel. The
    sentinel is the second element only if the text was one complete value.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    parsed_array = try_parse_json(wrapped_json)

    def extract_root(parsed: Column) -> Column:
        root = try_variant_get(parsed, "$[0]", schema).alias("root")
        return when(try_variant_get(parsed, "$[1]", "bigint") == sentinel, struct(root))

    # A lambda over a single-element array lets the parsed value be used twice but evaluated once.
    return get(transform(array(parsed_array), extract_root), 0)


def json_type(value: Column) -> Column:
    """Return the JSON type name, or SQL null if the value is missing.

    The name is ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``.
    """
    type_map = create_map(*[lit(name) for pair in _JSON_TYPES.items() for name in pair])
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    return when(
        value.isNotNull(),
        coalesce(try_element_at(type_map, variant_type), lit("number")),
    )


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return when(json_type(value) == "number", value.try_cast("double"))


def is_missing(value: Column) -> Column:
    """Check whether the key is missing or its value is JSON null."""
    return value.isNull() | is_variant_null(value)


def is_empty(value: Column) -> Column:
    """Check whether the value is missing, null, false, zero, or an empty string/array/object."""
    return value.isNull() | to_json(value).isin(*_EMPTY_VALUES)
