"""Helpers for JSON values stored as VARIANT, which distinguishes a missing key from an explicit null."""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftree.functions.unicode import escape_unicode, unescape_unicode

JSON_OBJECT = "map<string, variant>"

# Randomly generated so input data cannot spoof it.
_SENTINEL = uuid4().hex


def parse_object(text: Column, fields: str) -> Column:
    """Parse JSON into a struct of `fields`, to be extracted by `unwrap_object`. Mismatched values become null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the input is wrapped in
    an array ending with a sentinel, which is the second element only if the input is exactly one complete value.

    Strings in the result, including keys, must still be passed through `unescape_unicode`.
    """
    envelope = F.try_parse_json(
        F.concat(
            F.lit("["), escape_unicode(text), F.lit(f',{{"_seal":"{_SENTINEL}"}}]')
        )
    )
    return F.try_variant_get(envelope, "$", f"array<struct<{fields}, _seal: string>>")


def unwrap_object(parsed: Column) -> Column:
    """Extract the object from a `parse_object` result. Return null unless the input was exactly one JSON object."""
    return F.when(F.get(parsed, 1)["_seal"] == _SENTINEL, F.get(parsed, 0))


def cast_variant(value: Column, data_type: str) -> Column:
    """Cast a VARIANT to `data_type`. Casting to `string` preserves strings and serializes other values as JSON."""
    return F.try_variant_get(value, "$", data_type)


def json_kind(value: Column) -> Column:
    """Return the JSON type name (null, object, array, string, boolean or number), or SQL null for a missing value."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(cast_variant(value, "struct<>").isNotNull(), "object")
        .when(cast_variant(value, "array<struct<>>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(value.isNotNull(), "number")
    )


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(
        F.schema_of_variant(value) == "STRING",
        unescape_unicode(cast_variant(value, "string")),
    )


def json_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type, including numeric strings."""
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
        cast_variant(value, "double"),
    )
