"""Seasonality features for models."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import cos, datediff, sin

from starload.functions.values import date_literal

DAYS_PER_YEAR = 365.25
TIME_ORIGIN = date(2024, 1, 1)


def years_since_origin() -> Column:
    """Return the fractional years from `TIME_ORIGIN` to the row's `period`."""
    return datediff("period", date_literal(TIME_ORIGIN)) / DAYS_PER_YEAR


def fourier_terms(*cycles_per_year: int) -> list[Column]:
    """Return sine and cosine terms of the row's `period` for each frequency.

    Plants refuel in spring and autumn, so the even frequencies capture most of the seasonality.
    """
    angles = [2 * math.pi * cycles * years_since_origin() for cycles in cycles_per_year]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]
