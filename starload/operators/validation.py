"""Record-level validation: required keys before casting, and gold table constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    array_size,
    coalesce,
    col,
    concat_ws,
    exists,
    json_object_keys,
    lit,
    struct,
    transform,
    when,
)

from starload.datasets import DATASETS, DatasetSpec
from starload.functions.casts import is_valid_period
from starload.functions.text import exceeds_length
from starload.functions.values import any_of, first_matching_label
from starload.operators.sampling import sample_positions
from starload.sources.pages import failure_message, parse_pages, record_texts

_CHECKED_KEYS = sorted({key for dataset in DATASETS for key in dataset.required_keys})


def validate_pages(pages: DataFrame, sample_rate: float = 1.0) -> DataFrame:
    """Run `parse_pages` and add each page's `rejection`, `fault` and failure `message`."""
    fault = page_fault().alias("fault")
    message = failure_message().alias("message")
    return parse_pages(pages).select("*", page_rejection(sample_rate), fault, message)


def incomplete_records() -> Column:
    """List the records missing a required key in a `parse_pages` row; null or empty if none.

    Each entry has the `record_no` and its `missing_keys`, sorted and comma-separated. A key with a
    null value counts as present, but is indistinguishable from a missing key after parsing. Pages
    with a null required field are therefore parsed again to inspect their JSON keys.
    """
    records = col("records")
    required_by_key = {key: _is_required(key) for key in _CHECKED_KEYS}

    def has_null_required_field(record: Column) -> Column:
        return any_of(
            [
                record[key].isNull() & required
                for key, required in required_by_key.items()
            ]
        )

    def find_missing_keys(record_json: Column, index: Column) -> Column:
        present_keys = when(records[index].isNotNull(), json_object_keys(record_json))
        key_checks = [
            when(required & ~array_contains(present_keys, key).eqNullSafe(True), key)
            for key, required in required_by_key.items()
        ]
        missing_keys = when(
            has_null_required_field(records[index]), concat_ws(",", *key_checks)
        )
        return struct(index.alias("record_no"), missing_keys.alias("missing_keys"))

    checked_records = transform(record_texts(col("body")), find_missing_keys)
    incomplete = F.filter(checked_records, lambda entry: entry["missing_keys"] != "")
    return when(exists(records, has_null_required_field), incomplete)


def count_incomplete(sample_rate: float = 1.0) -> Column:
    """Count the sampled records missing a required key in a `parse_pages` row."""
    invalid_positions = incomplete_records()["record_no"]
    if sample_rate != 1:
        sampled_positions = sample_positions(
            col("response_id"), col("page_records"), sample_rate
        )
        invalid_positions = array_intersect(invalid_positions, sampled_positions)
    return coalesce(array_size(invalid_positions), lit(0)).cast("bigint")


def page_rejection(sample_rate: float = 1.0) -> Column:
    """Return the run's `rejection` if a sampled record in a `parse_pages` row is missing a key."""
    return when(count_incomplete(sample_rate) > 0, "missing_keys").alias("rejection")


def _is_required(key: str) -> Column:
    """Whether the row's dataset requires `key`. An unknown dataset is held to every key."""
    exempt_datasets = [
        dataset.name for dataset in DATASETS if key not in dataset.required_keys
    ]
    return ~col("dataset").isin(exempt_datasets)


def record_faults(
    dataset: DatasetSpec, record: Column | None = None
) -> dict[str, Column]:
    """Map each fault that excludes a record from the gold tables to a non-null predicate.

    Fields are read from the `record` struct if given, otherwise from top-level columns.
    """
    get_field = col if record is None else record.getField
    limits = dataset.max_lengths.items()
    too_long = any_of(
        [exceeds_length(get_field(name), limit) for name, limit in limits]
    )
    return {
        "bad_period": ~is_valid_period(get_field("period")),
        "null_key": any_of([get_field(name).isNull() for name in dataset.id_fields]),
        "too_long": coalesce(too_long, lit(False)),
    }


def record_fault(dataset: DatasetSpec, record: Column | None = None) -> Column:
    """Return the first matching label from `record_faults`, or null if the record is valid."""
    return first_matching_label(record_faults(dataset, record))


def page_fault() -> Column:
    """Return the alphabetically first `record_fault` in a `parse_pages` row, or null if none."""

    def first_fault(dataset: DatasetSpec) -> Column:
        return array_min(
            transform("records", lambda record: record_fault(dataset, record))
        )

    return coalesce(
        *[when(col("dataset") == spec.name, first_fault(spec)) for spec in DATASETS]
    )
