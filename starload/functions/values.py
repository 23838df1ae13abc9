"""Numeric, date and lookup column expressions."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    from_json,
    lit,
    trunc,
    try_divide,
    when,
)

HOURS_PER_DAY = 24


def is_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null if it is NaN or infinite."""
    return when(is_finite(value), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is zero."""
    return try_divide(numerator, denominator)


def lost_mwh(daily_outage_sum: Column) -> Column:
    """Convert a sum of daily outages in MW to lost energy in MWh."""
    return daily_outage_sum * HOURS_PER_DAY


def date_literal(day: date) -> Column:
    return lit(day.isoformat()).cast("date")


def is_period_in(days: Collection[date]) -> Column:
    """Check whether `period` is in `days`, using a filter that supports predicate pushdown."""
    dates_sql = ", ".join(f"DATE '{day.isoformat()}'" for day in days)
    return expr(f"period IN ({dates_sql})") if days else lit(False)


def month_start(timestamp: Column) -> Column:
    return trunc(timestamp.cast("date"), "month")


def percentile_position(count: Column, percent: int) -> Column:
    """Return the 1-based position of the nearest-rank percentile among `count` sorted values."""
    return call_function("div", count.cast("bigint") * percent + 99, lit(100))


def band(value: Column, bounds: Sequence[float]) -> Column:
    """Return the bucket index: the number of ascending `bounds` less than or equal to `value`."""
    return sum((value >= bound).cast("int") for bound in bounds)


def any_of(conditions: Sequence[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal instead of one literal per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")
