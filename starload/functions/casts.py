"""Strict casts for raw strings. Invalid input yields null regardless of the session's ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

from starload.functions.values import finite_or_null

# Spark's built-in casts are too lenient: they accept '2026-3', '2026-03-01 x', '1d' and 'NaN'.
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_INTEGER_PATTERN = r"\A-?\d++\z"


def parse_period(text: Column) -> Column:
    """Parse `text` as a date in strict yyyy-MM-dd format, returning null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def is_valid_period(text: Column) -> Column:
    """Check whether `parse_period` would return a date. The result is never null."""
    return text.rlike(_ISO_DATE_PATTERN) & text.try_cast("date").isNotNull()


def parse_outage(text: Column) -> Column:
    """Parse a decimal string as a finite double, allowing an exponent and surrounding spaces."""
    # Fast path: most readings are exactly "0" and can skip the regex.
    return when(text == "0", 0.0).when(
        text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_count(text: Column) -> Column:
    """Parse `text` as an integer, clamping to the signed 64-bit range on overflow."""
    clamped = when(text.startswith("-"), -(2**63)).otherwise(2**63 - 1)
    return when(
        text.rlike(_INTEGER_PATTERN), coalesce(text.try_cast("bigint"), clamped)
    )
