"""Rankings by lost energy and day-over-day change, and the outage exceedance curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, when

from starload.datasets import FACILITY_FACT, FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import lost_mwh, month_start, safe_divide
from starload.operators.modelling import with_facility_names
from starload.operators.ordering import (
    sort_into_blocks,
    sum_before,
    top_rows,
    with_running_aggregates,
)
from starload.operators.series import (
    known_readings,
    adjacent_day_outage,
    filter_positive_outages,
)
from starload.sources.landed import Landed

# Round values to their published precision before ranking.
_DECIMALS = 3


def top_plants_by_month(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return each month's top plants by lost energy, with their share of the fleet total."""
    landing_zone = Landed(spark, data_dir)
    monthly_losses = (
        filter_positive_outages(landing_zone.read(FACILITY_FACT))
        .groupBy(month_start(col("period")).alias("month_start"), "facility_id")
        .agg(F.round(lost_mwh(F.sum("outage")), _DECIMALS).alias("lost_mwh"))
    )
    fleet_totals = monthly_losses.groupBy("month_start").agg(
        F.sum("lost_mwh").alias("fleet_mwh")
    )
    top_plants = top_rows(
        monthly_losses,
        ["month_start"],
        [desc("lost_mwh"), "facility_id"],
        count,
        "rank_no",
    )
    return with_facility_names(
        top_plants.join(fleet_totals, "month_start"), landing_zone.read(FACILITY_DIM)
    ).select(
        "month_start",
        "rank_no",
        *FACILITY_DIM.columns,
        "lost_mwh",
        safe_divide(col("lost_mwh"), col("fleet_mwh")).alias("fleet_share"),
    )


def largest_daily_swings(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each day's units with the largest day-over-day outage increases and decreases."""
    landing_zone = Landed(spark, data_dir)
    difference = col("difference")
    change = col("change_mw")
    swings = (
        known_readings(landing_zone.read(GENERATOR_FACT))
        .withColumn(
            "difference", col("outage") - adjacent_day_outage(GENERATOR_KEY, -1)
        )
        .withColumn("change_mw", when(difference != 0, F.round(difference, _DECIMALS)))
        .filter(change != 0)
        .withColumn("direction", when(change > 0, "rise").otherwise("fall"))
    )
    top_swings = top_rows(
        swings,
        ["period", "direction"],
        [F.abs(change).desc(), *GENERATOR_KEY],
        count,
        "rank_no",
    )
    return with_facility_names(top_swings, landing_zone.read(FACILITY_DIM)).select(
        "period", "direction", "rank_no", *GENERATOR_KEY, "plant_name", "outage", change
    )


def outage_exceedance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unit-days and lost energy at or above each observed outage size."""
    outage = col("outage")
    readings = col("readings")
    # Non-positive readings are grouped into one row of size 0, which only adds to the day count.
    histogram = (
        known_readings(Landed(spark, data_dir).read(GENERATOR_FACT))
        .groupBy(greatest(outage, lit(0.0)).alias("outage"))
        .agg(F.count("*").alias("readings"))
    )
    histogram = sort_into_blocks(histogram, [outage.desc()])
    energy = outage * readings
    totals = histogram.agg(
        struct(F.sum(readings).alias("days"), F.sum(energy).alias("energy"))
    )
    running_sums = {
        "days_above": sum_before(readings),
        "energy_above": sum_before(energy),
    }
    curve = with_running_aggregates(histogram, [], ["place_in_block"], **running_sums)
    at_or_above = col("days_above") + readings
    return (
        curve.filter(outage > 0)
        .withColumn("all", totals.scalar())
        .select(
            outage,
            readings,
            at_or_above.alias("at_or_above"),
            (at_or_above / col("all.days")).alias("exceedance"),
            ((col("energy_above") + energy) / col("all.energy")).alias("energy_share"),
        )
    )
