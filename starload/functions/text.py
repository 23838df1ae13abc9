"""String length checks and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    rtrim,
    trim,
    when,
)

from starload.functions.values import finite_or_null

# Report formatting for missing names and megawatt values.
MISSING_LABEL = "N/A"
MEGAWATT_FORMAT = "#,##0.###"


def stored_length(text: Column) -> Column:
    """Return the length used for column limits: code points, excluding trailing spaces."""
    return length(rtrim(text))


def exceeds_length(text: Column, max_length: int) -> Column:
    """Check whether `text` is too long for a column of `max_length` characters."""
    # Check the byte length first: it needs no string scan and short-circuits for most values.
    return (octet_length(text) > max_length) & (stored_length(text) > max_length)


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def normalize_text(text: Column) -> Column:
    """Trim and lowercase `text` for comparisons that ignore case and padding."""
    return lower(trim(text))


def label(text: Column) -> Column:
    """Return `text`, or 'N/A' if it is null or empty."""
    return coalesce(null_if_empty(text), lit(MISSING_LABEL))


def megawatt_text(outage: Column) -> Column:
    """Format `outage` with thousands separators and up to three decimals; null if not finite."""
    normalized_outage = when(F.abs(outage) <= 0.0005, 0.0).otherwise(
        finite_or_null(outage)
    )
    return call_function("format_number", normalized_outage, lit(MEGAWATT_FORMAT))
