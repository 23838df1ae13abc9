"""Daily time series operators for plants and units.

A fact table has one row per series per day, so a window over one series is bounded by the date
range regardless of table size. This does not hold for a per-plant window over the unit fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    lead,
    row_number,
    unix_date,
    when,
)

from starload.datasets import GENERATOR_KEY
from starload.functions.values import is_finite


def known_readings(fact: DataFrame) -> DataFrame:
    """Return the readings with a finite outage value."""
    return fact.filter(is_finite(col("outage")))


def filter_positive_outages(fact: DataFrame) -> DataFrame:
    """Return the readings with a finite, positive outage value."""
    return known_readings(fact).filter(col("outage") > 0)


def epoch_day() -> Column:
    return unix_date("period")


def daily_window(series_key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*series_key).orderBy("period")


def adjacent_day_outage(series_key: Sequence[str], offset: int) -> Column:
    """Return the previous (`offset` -1) or next (1) calendar day's outage, or null if missing."""
    window = daily_window(series_key)
    is_adjacent = datediff(lead("period", offset).over(window), "period") == offset
    return when(is_adjacent, lead("outage", offset).over(window))


def next_non_null(value: Column, series_key: Sequence[str]) -> Column:
    """Return the first non-null `value` on or after the current day (backward fill)."""
    # A running frame in descending order is linear; an unbounded following frame is quadratic.
    descending_window = Window.partitionBy(*series_key).orderBy(desc("period"))
    return last(value, ignorenulls=True).over(descending_window)


def days_since(event: Column, series_key: Sequence[str]) -> Column:
    """Return the days since `event` was last true: 0 on the day itself, null if there is none."""
    return datediff(
        "period", F.max(when(event, col("period"))).over(daily_window(series_key))
    )


def days_until(event: Column, series_key: Sequence[str]) -> Column:
    """Return the days until `event` is next true: 0 on the day itself, null if there is none."""
    return datediff(next_non_null(when(event, col("period")), series_key), "period")


def stretch_id(series_key: Sequence[str]) -> Column:
    """Return a gaps-and-islands id for each run of consecutive days within a series."""
    return epoch_day() - row_number().over(daily_window(series_key))


def assign_episodes(unit_fact: DataFrame) -> DataFrame:
    """Return positive outage readings with an `episode` id for each run of consecutive days."""
    return filter_positive_outages(unit_fact).withColumn(
        "episode", stretch_id(GENERATOR_KEY)
    )


def summarise_episodes(episode_days: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarise `assign_episodes` output per episode: unit, dates, duration and `extra_aggs`."""
    episodes = episode_days.groupBy(*GENERATOR_KEY, "episode").agg(
        F.min("period").alias("start_period"),
        F.max("period").alias("end_period"),
        count("*").cast("int").alias("outage_days"),
        *extra_aggs,
    )
    return episodes.drop("episode")


def episodes_with_censoring(unit_fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarise episodes, flagging an observed start (`onset_seen`) and end (`recovered`)."""
    # Episodes are maximal, so only the first day can follow an outage-free day, and only the last
    # can precede one.
    flagged = known_readings(unit_fact).withColumns(
        {
            "after_clear": adjacent_day_outage(GENERATOR_KEY, -1) <= 0,
            "before_clear": adjacent_day_outage(GENERATOR_KEY, 1) <= 0,
        }
    )
    return summarise_episodes(
        assign_episodes(flagged),
        (count_if("after_clear") > 0).alias("onset_seen"),
        (count_if("before_clear") > 0).alias("recovered"),
        *extra_aggs,
    )
