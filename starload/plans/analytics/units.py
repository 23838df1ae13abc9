"""Yearly reliability metrics and current status for each generating unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    last,
    lit,
    max_by,
    when,
    year,
)

from starload.datasets import FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import finite_or_null, first_matching_label, safe_divide
from starload.operators.joins import salted_join
from starload.operators.modelling import with_facility_names
from starload.operators.series import daily_window, known_readings, adjacent_day_outage
from starload.sources.landed import Landed
from starload.storage.scratch import materialize


def unit_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly unit availability, outage starts, available days per start and fleet rank."""
    is_out = col("outage") > 0
    available_days = count_if(~is_out)
    outage_starts = count_if("is_start")
    metrics = (
        known_readings(Landed(spark, data_dir).read(GENERATOR_FACT))
        .withColumn("is_start", is_out & (adjacent_day_outage(GENERATOR_KEY, -1) <= 0))
        .groupBy(*GENERATOR_KEY, year("period").alias("period_year"))
        .agg(
            count("*").cast("int").alias("known_days"),
            count_if(is_out).cast("int").alias("outage_days"),
            (available_days / count("*")).alias("availability"),
            outage_starts.cast("int").alias("outage_starts"),
            safe_divide(available_days, outage_starts).alias("mean_days_between"),
        )
    )
    metrics = materialize(metrics, "scorecards")

    # Rank distinct availability values instead of units. Availability is a fraction of at most
    # 366 days, so each year has about 40,000 possible values regardless of the unit count.
    rank_key = ["period_year", "availability"]
    rank_window = Window.partitionBy("period_year").orderBy(desc("availability"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        metrics.groupBy(*rank_key).count().select(*rank_key, rank.alias("fleet_rank"))
    )
    return salted_join(metrics, ranks, rank_key).select(*metrics.columns, "fleet_rank")


def unit_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's latest known state, the date it began, and its staleness in days."""
    landing_zone = Landed(spark, data_dir)
    fact = landing_zone.read(GENERATOR_FACT)
    is_out, period = col("is_out"), col("period")
    known_period = when(is_out.isNotNull(), period)
    preceding_window = daily_window(GENERATOR_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    units = (
        fact.withColumn("is_out", finite_or_null(col("outage")) > 0)
        .withColumn("was_out", last(is_out, ignorenulls=True).over(preceding_window))
        .groupBy(*GENERATOR_KEY)
        .agg(
            F.max(known_period).alias("last_period"),
            max_by("outage", known_period).alias("last_outage"),
            F.max(when(~is_out.eqNullSafe(col("was_out")), known_period)).alias(
                "state_since"
            ),
        )
    )
    last_outage = col("last_outage")
    state = first_matching_label(
        {"out": last_outage > 0, "clear": last_outage <= 0, "unknown": lit(True)}
    )
    return with_facility_names(units, landing_zone.read(FACILITY_DIM)).select(
        *GENERATOR_KEY,
        "plant_name",
        state.alias("unit_state"),
        "last_period",
        last_outage,
        "state_since",
        datediff(fact.agg(F.max(period)).scalar(), "last_period").alias("stale_days"),
    )
