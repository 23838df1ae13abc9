"""Strict JSON parsing for cases where `from_json` alone is too lenient or lossy."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    regexp_replace,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_LOSSY_NUMBER_PATTERN = r"(?:-0|-?\d++[.eE])"
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'

# Randomly generated in each process so that it does not collide with input text.
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse standard JSON, returning null for values that do not match `schema`."""
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def parse_document(text: Column, fields: str = "") -> Column:
    """Parse `text` as an object with `fields`, for use with `fits_schema` and `get_document_value`.

    `from_json` ignores anything after the first value, so the text is wrapped in an envelope that
    only parses intact if there is no trailing content. The input cannot spoof this envelope.
    """
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    element_fields = ", ".join(filter(None, [fields, f"{_SENTINEL}: boolean"]))
    return from_json(
        envelope,
        f"{_SENTINEL} array<struct<{element_fields}>>, corrupt string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "corrupt"},
    )


def get_document_value(document: Column) -> Column:
    return get(document[_SENTINEL], 0)


def fits_schema(document: Column) -> Column:
    """Check whether the parsed text was exactly one JSON object that fully matched the schema."""
    is_single_object = (
        get(document[_SENTINEL], 1)[_SENTINEL]
        & get_document_value(document).isNotNull()
    )
    return coalesce(document["corrupt"].isNull() & is_single_object, lit(False))


def is_json_object(text: Column) -> Column:
    """Check whether `text` is a single well-formed JSON object with no trailing content."""
    return exists(array(parse_document(text)), fits_schema)


def has_lossy_numbers(text: Column) -> Column:
    """Check whether a field may hold a number that parsing would reformat, e.g. `1.50` to `1.5`."""
    return text.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}")


def protect_numbers(text: Column) -> Column:
    """Quote lossy numbers as sentinel-prefixed strings, leaving existing strings unchanged."""
    skip_pattern = (
        rf'(?:[^":]++|"{_STRING_TAIL_PATTERN}|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+'
    )
    return regexp_replace(
        text, rf"\G({skip_pattern}:\s*+)({_NUMBER_PATTERN})", f'$1"{_SENTINEL}$2"'
    )


def restore_numbers(value: Column) -> Column:
    """Undo `protect_numbers` in a value read as a string, including any nested values."""
    restored = regexp_replace(value, rf'"?{_SENTINEL}([^"]*+)"?', "$1")
    return when(value.contains(_SENTINEL), restored).otherwise(value)


def mask_json_values(text: Column) -> Column:
    """Mask valid JSON: empty strings and truncate numbers to one digit, keeping keys and nesting.

    When read as text, a string containing `{...}` or `true` is indistinguishable from an object or
    boolean. Masking removes that ambiguity and makes objects of the same shape nearly identical.
    """
    key = rf'("{_STRING_TAIL_PATTERN}\s*+:)'
    string = rf'("){_STRING_TAIL_PATTERN}'
    number = r"(\d)[\d.eE+-]*+"
    return regexp_replace(text, f"{key}|{string}|{number}", "$1$2$2$3")


def json_type(masked_value: Column) -> Column:
    """Return the JSON type of a value read as a string from the output of `mask_json_values`."""
    return (
        when(masked_value.isNull(), "null")
        .when(masked_value == "", "string")
        .when(masked_value.startswith("{"), "object")
        .when(masked_value.startswith("["), "array")
        .when(masked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
