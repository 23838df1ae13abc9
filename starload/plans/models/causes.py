"""Infer generator outage causes from outage patterns, as causes and capacities are not reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_max,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_add,
    datediff,
    greatest,
    lag,
    least,
    lit,
    month,
    percentile_approx,
    sort_array,
    when,
)

from starload.datasets import FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import first_matching_label, lost_mwh
from starload.operators.joins import salted_join
from starload.operators.series import (
    daily_window,
    assign_episodes,
    known_readings,
    adjacent_day_outage,
    summarise_episodes,
)
from starload.sources.landed import Landed
from starload.storage.scratch import materialize

REFUELLING = "refuelling"

# A generator counts as shut down when at least this fraction of its capacity is offline.
SHUTDOWN_SHARE = 0.9

# Usual refuelling months, and the minimum length of a refuelling shutdown in and out of season.
REFUELLING_MONTHS = (3, 4, 5, 9, 10, 11)
REFUELLING_DAYS_IN_SEASON = 14
REFUELLING_DAYS_OFF_SEASON = 25

# An outage is treated as continuous across reporting gaps of up to this many days.
MAX_BRIDGED_GAP_DAYS = 14

# Fuel lasts at least this long, so refuellings cannot be closer together.
MIN_CYCLE_DAYS = 300

# Default cycle of eighteen months, used if no generator has refuelled twice yet.
TYPICAL_CYCLE_DAYS = 548

# Lower bound on generator capacity.
MIN_CAPACITY_MW = 20.0

# Minimum capacity of a generator as a fraction of its peer group's median.
_MIN_SHARE = 0.6

# Outage levels underestimate capacity, so use the higher of the two middle values.
_UPPER_MEDIAN = 0.51


def classify_outage_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each episode as 'refuelling', 'forced_trip' or 'derate', with supporting metrics.

    Episodes separated only by a short reporting gap form one `spell` and share its label. A spell
    that never shuts the generator down is a derate. A long shutdown (the threshold is lower in
    spring and autumn) is a refuelling unless the previous one was too recent. Any other shutdown
    is a forced trip.
    """
    outage = col("outage")
    capacity = col("capacity_mw")
    outage_days_df = _with_capacity(
        _assign_spells(Landed(spark, data_dir).read(GENERATOR_FACT))
    )
    shutdown_day = when(outage >= SHUTDOWN_SHARE * capacity, col("period"))
    episodes_df = summarise_episodes(
        outage_days_df,
        F.max(outage).alias("peak_outage"),
        lost_mwh(F.sum(outage)).alias("lost_mwh"),
        F.max(capacity).alias("capacity_mw"),
        F.min(shutdown_day).alias("shutdown_start"),
        F.max(shutdown_day).alias("shutdown_end"),
        F.max("spell").alias("spell"),
    )
    spell_window = Window.partitionBy(*GENERATOR_KEY, "spell")
    shutdown_bounds = {
        "shutdown_start": F.min("shutdown_start").over(spell_window),
        "shutdown_end": F.max("shutdown_end").over(spell_window),
    }
    in_season = month("shutdown_start").isin(*REFUELLING_MONTHS)
    min_refuelling_days = when(in_season, REFUELLING_DAYS_IN_SEASON).otherwise(
        REFUELLING_DAYS_OFF_SEASON
    )
    is_long_shutdown = (
        datediff("shutdown_end", "shutdown_start") + 1 >= min_refuelling_days
    )
    long_shutdown_starts = collect_set(when(is_long_shutdown, col("shutdown_start")))
    refuelling_starts = _filter_by_min_cycle(
        long_shutdown_starts.over(Window.partitionBy(*GENERATOR_KEY))
    )
    cause = first_matching_label(
        {
            "derate": col("shutdown_start").isNull(),
            REFUELLING: array_contains(refuelling_starts, col("shutdown_start")),
            "forced_trip": lit(True),
        }
    )
    return (
        episodes_df.withColumns(shutdown_bounds)
        .drop("spell")
        .withColumn("cause", cause)
    )


def refuelling_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generator's refuellings with the days since the last one and the next due date.

    After a generator's first refuelling, the due date is based on the fleet's median cycle.
    """
    shutdown_start = col("shutdown_start")
    generator_window = Window.partitionBy(*GENERATOR_KEY).orderBy("shutdown_start")
    refuellings_df = materialize(
        classify_outage_causes(spark, data_dir)
        .filter(col("cause") == REFUELLING)
        .groupBy(*GENERATOR_KEY, shutdown_start, "shutdown_end")
        .agg(F.sum("lost_mwh").alias("lost_mwh"))
        .withColumn(
            "cycle_days",
            datediff(shutdown_start, lag(shutdown_start).over(generator_window)),
        ),
        "refuellings",
    )
    fleet_median_cycle = refuellings_df.agg(
        percentile_approx("cycle_days", 0.5)
    ).scalar()
    expected_cycle = coalesce("cycle_days", fleet_median_cycle, lit(TYPICAL_CYCLE_DAYS))
    return refuellings_df.withColumn(
        "next_due", date_add(shutdown_start, expected_cycle)
    )


def _filter_by_min_cycle(start_dates: Column) -> Column:
    """Keep the earliest date and each date at least `MIN_CYCLE_DAYS` after the last one kept."""

    def append_if_cycle_elapsed(acc: Column, start_date: Column) -> Column:
        within_min_cycle = datediff(start_date, array_max(acc)) < MIN_CYCLE_DAYS
        return when(within_min_cycle, acc).otherwise(array_append(acc, start_date))

    return aggregate(
        sort_array(start_dates), array().cast("array<date>"), append_if_cycle_elapsed
    )


def _assign_spells(generator_fact_df: DataFrame) -> DataFrame:
    """Apply `assign_episodes`, then add `spell` and `own_level`, the peak sustained outage.

    A level must hold for two consecutive days, so that a single bad reading cannot set it.
    """
    ordered_window = daily_window(GENERATOR_KEY)
    generator_window = Window.partitionBy(*GENERATOR_KEY)
    outage = col("outage")
    gap_days = datediff("period", lag("period").over(ordered_window)) - 1
    continues_spell = (lag(outage, 1, 0.0).over(ordered_window) > 0) & (
        gap_days <= MAX_BRIDGED_GAP_DAYS
    )
    previous_day_outage = adjacent_day_outage(GENERATOR_KEY, -1)
    peak_level = coalesce(
        F.max("held").over(generator_window), F.max(outage).over(generator_window)
    )
    return (
        assign_episodes(
            known_readings(generator_fact_df).withColumn("goes_on", continues_spell)
        )
        .withColumn("spell", count_if(~col("goes_on")).over(ordered_window))
        .withColumn(
            "held",
            when(previous_day_outage.isNotNull(), least(outage, previous_day_outage)),
        )
        .select(
            *GENERATOR_FACT.columns, "episode", "spell", peak_level.alias("own_level")
        )
    )


def _with_capacity(outage_days_df: DataFrame) -> DataFrame:
    """Add `capacity_mw`: the generator's `own_level`, or a peer-based estimate if that is higher.

    `own_level` underestimates the capacity of a generator that never shut down, so it is compared
    with the other generators at its facility. If there are none and it reached its peak level in
    only one spell, it is compared with the fleet's facilities instead.
    """
    outage_days_df = materialize(outage_days_df, "outage-days")
    peak_level = col("own_level")
    peak_spell_count = count_distinct(
        when(col("outage") >= SHUTDOWN_SHARE * peak_level, col("spell"))
    )
    generator_stats_df = outage_days_df.groupBy(*GENERATOR_KEY, peak_level).agg(
        peak_spell_count.alias("sightings")
    )
    facility_stats_df = generator_stats_df.groupBy("facility_id").agg(
        percentile_approx(peak_level, _UPPER_MEDIAN).alias("median"),
        F.sum("sightings").alias("sightings"),
    )
    facility_stats_df = materialize(facility_stats_df, "plant-sizes")
    fleet_median = facility_stats_df.agg(
        percentile_approx("median", _UPPER_MEDIAN)
    ).scalar()
    peer_median = when(col("sightings") > 1, col("median")).otherwise(fleet_median)
    capacity = greatest(peak_level, _MIN_SHARE * peer_median, lit(MIN_CAPACITY_MW))
    return salted_join(outage_days_df, facility_stats_df, FACILITY_DIM.key).withColumn(
        "capacity_mw", capacity
    )
