"""Parse API responses of the form `{"response": {"total": "57", "data": [record, ...]}}`.

A page is *readable* if its status is 200 and its body is a JSON object. Pages that match the schema
are parsed in one pass. The rest fall back to slower, lenient parsing that recovers the valid parts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from starload.datasets import RECORD_KEYS
from starload.functions.casts import parse_count
from starload.functions.json_text import (
    get_document_value,
    fits_schema,
    has_lossy_numbers,
    is_json_object,
    protect_numbers,
    parse_document,
    parse_strict_json,
    restore_numbers,
    mask_json_values,
)

OK = 200
FORBIDDEN = 403

# Fallback for authentication failures whose body has no error message.
DEFAULT_AUTH_MESSAGE = "Invalid API Key"


def _string_struct_ddl(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'`{name}`: string' for name in names)}>"


_SOURCE_RECORD_SCHEMA = _string_struct_ddl(RECORD_KEYS.values())
_RECORD_SCHEMA = _string_struct_ddl(RECORD_KEYS)


def parse_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract each response's metadata without parsing its records.

    Adds `is_json`, `readable`, `page_records` (0 unless readable), `total` (null unless an integer)
    and `bad_total` (true if the total is present but not an integer).
    """
    return _read_pages(pages, with_records=False)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Like `parse_page_metadata`, but also add `records`: one entry per element of a readable page.

    Each entry holds the six fields as raw strings, or is null if the element is not a JSON object.
    """
    return _read_pages(pages, with_records=True)


def unnest_records(parsed_pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode to one row per record, with `page_columns`, a 0-based `record_no` and the six fields."""
    exploded = parsed_pages.select(
        *page_columns, posexplode("records").alias("record_no", "record")
    )
    return exploded.select(*page_columns, "record_no", "record.*")


def record_texts(body: Column) -> Column:
    """Return the elements of `response.data` as strings, given a body that is a JSON object."""
    return _parse_response_lenient(body)["data"]


def record_skeletons(body: Column) -> Column:
    """Like `record_texts`, but with values masked so that only the JSON structure remains."""
    return record_texts(mask_json_values(body))


def auth_message(body: Column) -> Column:
    """Return the error message from an authentication failure's JSON body, or the default."""
    message = parse_strict_json(body, "error struct<message: string>")["error"][
        "message"
    ]
    return coalesce(message, lit(DEFAULT_AUTH_MESSAGE))


def is_auth_failure() -> Column:
    """Return whether the API itself rejected the key. Requires the page metadata columns."""
    return (col("status") == FORBIDDEN) & col("is_json")


def failure_message() -> Column:
    """Return the authentication error message, or the full body of any other unreadable response.

    Requires the page metadata columns.
    """
    body = col("body")
    has_response = col("status").isNotNull()
    return when(is_auth_failure(), auth_message(body)).when(
        has_response & ~col("readable"), body
    )


def _page_schema(element_type: str) -> str:
    return f"response struct<total: string, data: array<{element_type}>>"


def _parse_response_lenient(body: Column) -> Column:
    return parse_strict_json(body, _page_schema("string"))["response"]


def _read_pages(pages: DataFrame, with_records: bool) -> DataFrame:
    body = col("body")
    is_protected = col("_protected")
    text, document, matches_schema, fallback = map(
        col, ("_text", "_document", "_regular", "_loose")
    )
    is_json = col("_is_json")
    raw_total = col("_total")
    records = col("_records")
    schema = _page_schema(_SOURCE_RECORD_SCHEMA if with_records else "struct<>")
    response = get_document_value(document)["response"]
    is_readable = col("status").eqNullSafe(OK) & is_json

    def if_readable(strict_value: Column, fallback_value: Column) -> Column:
        return when(
            is_readable, when(matches_schema, strict_value).otherwise(fallback_value)
        )

    parsed_pages = (
        pages.withColumn("_protected", lit(with_records) & has_lossy_numbers(body))
        .withColumn("_text", when(is_protected, protect_numbers(body)).otherwise(body))
        .withColumn("_document", parse_document(text, schema))
        .withColumn("_regular", fits_schema(document))
        .withColumn("_is_json", matches_schema | is_json_object(text))
        .withColumn("_loose", when(~matches_schema, _parse_response_lenient(text)))
        .withColumn(
            "_total", restore_numbers(if_readable(response["total"], fallback["total"]))
        )
    )
    record_count = if_readable(
        array_size(response["data"]), array_size(fallback["data"])
    )
    parsed_total = parse_count(raw_total)
    output_columns = [
        is_json.alias("is_json"),
        is_readable.alias("readable"),
        coalesce(record_count, lit(0)).cast("bigint").alias("page_records"),
        parsed_total.alias("total"),
        coalesce((raw_total != "") & parsed_total.isNull(), lit(False)).alias(
            "bad_total"
        ),
    ]
    if with_records:
        source_records = if_readable(
            response["data"], _parse_object_elements(fallback["data"], text)
        )
        parsed_pages = parsed_pages.withColumn(
            "_records", source_records.cast(f"array<{_RECORD_SCHEMA}>")
        )
        restored = when(is_protected, transform(records, _to_raw_record)).otherwise(
            records
        )
        output_columns.append(restored.alias("records"))
    # The `inline` generator blocks predicate pushdown, so downstream filters do not re-parse each body.
    return parsed_pages.select(*pages.columns, inline(array(struct(*output_columns))))


def _to_raw_record(record: Column) -> Column:
    fields = [restore_numbers(record[name]).alias(name) for name in RECORD_KEYS]
    return when(record.isNotNull(), struct(*fields))


def _parse_object_elements(elements: Column, body: Column) -> Column:
    """Parse the elements that are JSON objects; the others become null."""
    return zip_with(
        elements,
        record_skeletons(body),
        lambda element, masked: when(
            masked.startswith("{"), parse_strict_json(element, _SOURCE_RECORD_SCHEMA)
        ),
    )
