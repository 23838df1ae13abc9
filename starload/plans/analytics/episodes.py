"""Outage episode analytics. An episode is a unit's run of consecutive known, positive outage days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product, quarter, when

from starload.datasets import FACILITY_FACT, FACILITY_DIM, GENERATOR_KEY, GENERATOR_FACT
from starload.functions.values import lost_mwh
from starload.operators.joins import salted_join
from starload.operators.modelling import with_facility_names
from starload.operators.series import (
    episodes_with_censoring,
    assign_episodes,
    adjacent_day_outage,
    filter_positive_outages,
    summarise_episodes,
)
from starload.sources.landed import Landed

EPISODE_SPAN = (*GENERATOR_KEY, "start_period", "end_period")


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's duration, peak outage, lost energy and whether recovery was observed."""
    landing_zone = Landed(spark, data_dir)
    episodes = episodes_with_censoring(
        landing_zone.read(GENERATOR_FACT),
        F.max("outage").alias("peak_outage"),
        lost_mwh(F.sum("outage")).alias("lost_mwh"),
    )
    return with_facility_names(episodes, landing_zone.read(FACILITY_DIM)).select(
        *EPISODE_SPAN,
        "plant_name",
        "outage_days",
        "peak_outage",
        "lost_mwh",
        "recovered",
    )


def overlapping_unit_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each episode's overlap with episodes of other units at the same plant.

    Avoids an episode self-join: overlapping episodes are either already active on an episode's
    first day or start during it, and both can be derived from two counts per plant and day.
    """
    plant_day_key = list(FACILITY_FACT.key)
    fact = Landed(spark, data_dir).read(GENERATOR_FACT)
    episode_days = assign_episodes(fact).withColumn(
        "is_start", adjacent_day_outage(GENERATOR_KEY, -1).isNull()
    )
    daily_counts = episode_days.groupBy(*plant_day_key).agg(
        count("*").alias("units_out"), count_if("is_start").alias("starts")
    )
    other_units_out = col("units_out") - 1
    active_at_start = F.sum(when(col("is_start"), col("units_out") - col("starts")))
    return summarise_episodes(
        salted_join(
            episode_days,
            daily_counts,
            plant_day_key,
            counted_in=filter_positive_outages(fact),
        ),
        (active_at_start + F.sum("starts") - 1).alias("overlapping_episodes"),
        count_if(other_units_out > 0).cast("int").alias("shared_days"),
        F.max(other_units_out).alias("peak_other_units"),
    ).drop("outage_days")


def outage_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of outage duration, by start quarter.

    Episodes with an unobserved start are excluded; those with an unobserved end are right-censored.
    """
    duration_counts = (
        episodes_with_censoring(Landed(spark, data_dir).read(GENERATOR_FACT))
        .filter("onset_seen")
        .groupBy(quarter("start_period").alias("start_quarter"), "outage_days")
        .agg(count("*").alias("episodes"), count_if("recovered").alias("recovered"))
    )
    quarter_window = Window.partitionBy("start_quarter")
    at_risk = F.sum("episodes").over(quarter_window.orderBy(desc("outage_days")))
    conditional_survival = 1 - col("recovered") / col("at_risk")
    return duration_counts.withColumn("at_risk", at_risk).select(
        "start_quarter",
        "outage_days",
        "at_risk",
        "recovered",
        (col("episodes") - col("recovered")).alias("censored"),
        product(conditional_survival)
        .over(quarter_window.orderBy("outage_days"))
        .alias("survival"),
    )
